from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from spinbook import joins
from spinbook.llm.queries import URL_RULES
from spinbook.llm.url_rules import apply_url_rules, create_rule_table
from tests.llm.corpus import (
    collect_row_counts,
    create_df,
    get_executed_plan,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"


def test_example_urls_match_expected_verdicts(spark):
    # These URLs are synthetic.
    expected = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x/y://example.com/de/http://org/fr/": (
            "example.com",
            "/de/http://org/fr/",
            "example.com/de/",
            "block",
        ),
        "ftp://org/fr/\nmore": ("org", "/fr/\nmore", "org/fr/", "allow"),
        "http://É.net:80/": ("É.net:80", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = apply_url_rules(
        create_df(spark, enumerate(expected), PAGE_SCHEMA),
        create_rule_table(spark, URL_RULES),
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(verdicts_df)
    )
    assert [tuple(row)[1:] for row in sorted(verdicts_df.collect())] == list(
        expected.values()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_colliding_prefixes_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "ba"], k=rng.randint(2, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    expected = Counter()
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(
            ((len(h + p), len(h), v, h + p) for v, h, p in matching_rules),
            default=("block", None),
        )
        expected[page_id, host, path, rule, verdict] += 1

    pages_df = create_df(
        spark,
        enumerate(f"http://{host}{path}" for host, path in url_parts),
        PAGE_SCHEMA,
    )
    assert (
        collect_row_counts(
            apply_url_rules(
                pages_df,
                create_df(spark, rules, RULE_SCHEMA),
                default="block",
                prefix_bytes=1,
            )
        )
        == expected
    )


def test_handles_duplicates_null_ids_long_urls_edge_case_rules_and_conflicting_columns(
    spark,
):
    long_url = "http://" + "a." * 50_000 + "net" + "/b" * 100_000
    rows = [
        (1, "http://x.net/"),
        (1, "http://x.net/"),
        (None, "http://x.org"),
        (None, None),
        (2, long_url),
    ]
    rules = [
        ("block", "NET", None),
        ("block", "net", None),
        (None, "org", ""),
        ("block", None, ""),
        ("block", "", ""),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, PAGE_SCHEMA), "host", "id", "prefix", "verdict"
    )
    verdicts_df = apply_url_rules(
        pages_df, create_df(spark, rules, RULE_SCHEMA)
    ).select("page_id", "rule", "verdict")
    assert collect_row_counts(verdicts_df) == {
        (1, "net", "block"): 2,
        (None, None, "allow"): 2,
        (2, "net", "block"): 1,
    }


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            create_df(spark, [], PAGE_SCHEMA), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    verdicts_df = apply_url_rules(
        create_df(spark, [(1, "http://net/")], PAGE_SCHEMA),
        create_rule_table(spark, []),
    )
    assert collect_row_counts(verdicts_df) == {(1, "net", "/", None, "allow"): 1}
