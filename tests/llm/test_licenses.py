from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from spinbook.llm.license_notices import NOTICES
from spinbook.llm.licenses import (
    ROWS_PER_BAND,
    LicenseScanner,
    min_lsh_bands,
    scan_licenses,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("similarity", [0.15, 0.5, 0.9])
def test_lsh_band_count_is_minimal_for_target_false_negative_rate(similarity):
    num_bands = min_lsh_bands(similarity, 1e-4)
    band_miss_probability = 1 - similarity**ROWS_PER_BAND
    assert (
        band_miss_probability**num_bands
        <= 1e-4
        < band_miss_probability ** (num_bands - 1)
    )


def test_lsh_retrieval_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    scanner = LicenseScanner(NOTICES, 0.8, 1e-4)
    for injected_template in scanner.templates:
        injected_shingles = rng.permutation(injected_template.shingles)[
            : injected_template.required - rng.integers(2)
        ]
        shingles = rng.integers(0, 2**64, 700, np.uint64)
        shingles[
            rng.integers(500)
            + rng.permutation(injected_template.stretch)[: len(injected_shingles)]
        ] = injected_shingles
        expected_templates = set()
        for template in scanner.templates:
            match_mask = np.isin(shingles, template.shingles)
            if match_mask.sum() >= template.required:
                mandatory_mask = np.isin(
                    shingles, np.array(list(template.mandatory), np.uint64)
                )
                match_counts, mandatory_counts = (
                    np.convolve(mask, np.ones(template.stretch))
                    for mask in (match_mask, mandatory_mask)
                )
                if (
                    (match_counts >= template.required)
                    & (mandatory_counts == len(template.mandatory))
                ).any():
                    expected_templates.add(template)
        assert {
            template for template, *_ in scanner.verified(shingles)
        } == expected_templates


def test_detects_every_notice_with_correct_license_and_offsets(spark):
    rng = random.Random(1)
    prefixes = [generate_text(rng, rng.randint(0, 300), "de") + "\n" for _ in NOTICES]
    notices = [text.upper().replace(", ", ",\n * ") for _, text, *_ in NOTICES]
    texts = [
        f"{prefix}{notice}\n{generate_text(rng, 50)}"
        for prefix, notice in zip(prefixes, notices, strict=True)
    ]
    scanned_df = scan_licenses(create_documents_df(spark, texts))
    assert "Exchange" not in get_executed_plan(scanned_df)
    for row in scanned_df.collect():
        start = len(prefixes[row.doc_id])
        expected_match = (
            NOTICES[row.doc_id][0],
            1.0,
            start,
            start + len(notices[row.doc_id].rstrip(".")),
        )
        assert list(map(tuple, row.matches)) == [expected_match]


def test_handles_edited_fragmented_and_repeated_notices_and_long_texts(spark):
    rng = random.Random(2)
    mit_notice = next(
        text for _, text, *_ in NOTICES if text.startswith("Permission is")
    )
    cases = {
        mit_notice.replace("any person", "anyone"): ["MIT"],
        mit_notice.replace(", ", f" {generate_text(rng, 40)} "): [],
        "Some rights are reserved under a license from MIT.": [],
        "All rights reserved. Licensed under CC BY-NC 4.0. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved",
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        generate_text(rng, 300_000) + " Released under the MIT License.": ["MIT"],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    rows = scan_licenses(create_documents_df(spark, cases)).orderBy("doc_id").collect()
    assert [[match.license for match in row.matches] for row in rows] == list(
        cases.values()
    )
    assert [row.licenses for row in rows] == [
        sorted(set(names)) for names in cases.values()
    ]
    assert 0.8 <= rows[0].matches[0].containment < 1


def test_distinguishes_license_names_and_versions(spark):
    gnu_notice = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
        "Public License as published by the Free Software Foundation; {}"
    )
    or_later = "either version {}, or (at your option) any later version."
    apache_notice = next(
        text for _, text, *_ in NOTICES if text.startswith("Licensed under the Apache")
    )
    cases = {
        "GNU Affero General Public License, version 1": ["AGPL-1.0"],
        "GNU Lesser General Public License, version 2": ["LGPL-2.0"],
        "GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
        "GNU General Public License, version 2.5": [],
        gnu_notice.format("", or_later.format(1)): ["GPL-1.0"],
        gnu_notice.format("", or_later.format(7)): [],
        gnu_notice.format("Affero ", or_later.format("2 of the License")): [],
        gnu_notice.format("Library ", or_later.format("2 of the License")): [
            "LGPL-2.0"
        ],
        gnu_notice.format("", "version 2 of the License."): ["GPL-2.0"],
        gnu_notice.format("", "version 3."): ["GPL-3.0"],
        "CC BY-NC 3.0": ["CC-BY-NC-3.0"],
        "Creative Commons Attribution-ShareAlike 3.0 Unported": ["CC-BY-SA-3.0"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 9.0": [],
        apache_notice.replace("2.0", "1.1"): [],
    }
    scanned_df = scan_licenses(create_documents_df(spark, cases))
    assert {row.text: row.licenses for row in scanned_df.collect()} == cases


def test_scan_matches_brute_force(spark):
    def extract_shingles(text: str) -> list[tuple]:
        words = re.findall(r"(?:[0-9]\.(?=[0-9])|[0-9a-z])+", text.lower())
        return list(zip(words, words[1:], words[2:]))

    templates = [
        (
            name,
            extract_shingles(text),
            set().union(*map(extract_shingles, mandatory_phrases)),
        )
        for name, text, *mandatory_phrases in NOTICES
    ]

    def find_licenses_brute_force(text: str) -> list[str]:
        shingles = extract_shingles(text)
        candidates = []
        licenses_by_span = {}
        for template_index, (name, template_shingles, mandatory) in enumerate(
            templates
        ):
            distinct_shingles, min_overlap = set(template_shingles), math.ceil(
                len(set(template_shingles)) * 4 / 5
            )
            positions = [
                position
                for position, shingle in enumerate(shingles)
                if shingle in distinct_shingles
            ]
            for first, last in (
                (a, b)
                for n, a in enumerate(positions)
                for b in positions[n + min_overlap - 1 :]
            ):
                matched_shingles = distinct_shingles.intersection(
                    shingles[first : last + 1]
                )
                if (
                    last - first < int(1.25 * len(template_shingles))
                    and len(matched_shingles) >= min_overlap
                    and mandatory <= matched_shingles
                ):
                    candidates.append(
                        (
                            len(distinct_shingles) - 2 * len(matched_shingles),
                            template_index,
                            last - first,
                            first,
                            last,
                            name,
                        )
                    )
        for *_, first, last, name in sorted(candidates):
            if all(last < start or end < first for start, end in licenses_by_span):
                licenses_by_span[first, last] = name
        return [licenses_by_span[span] for span in sorted(licenses_by_span)]

    def apply_random_edits(text: str) -> str:
        return " ".join(
            rng.choices([word, "", f"{word} 3", "Lesser"], [40, 1, 1, 1])[0]
            for word in text.split()
        )

    rng = random.Random(5)
    notice_texts = [text for _, text, *_ in NOTICES]
    notice_pairs = (
        rng.choices(notice_texts, list(map(len, notice_texts)), k=2) for _ in range(150)
    )
    texts = [
        f"{generate_text(rng, n)} {apply_random_edits(a)} {generate_text(rng, n % 3)} {apply_random_edits(b)}"
        for n, (a, b) in enumerate(notice_pairs)
    ]
    rows = scan_licenses(create_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert [[match.license for match in row.matches] for row in rows] == list(
        map(find_licenses_brute_force, texts)
    )
    assert 100 < sum(len(row.matches) for row in rows) < 290


def test_handles_tied_templates_duplicate_rows_conflicting_columns_and_empty_input(
    spark,
):
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, "free for all")] * 2, DOCUMENT_SCHEMA),
        "matches",
        "licenses",
    )
    scanned_df = scan_licenses(
        docs_df, [("first", "Free for all"), ("second", "free for all!")]
    )
    assert [row.licenses for row in scanned_df.collect()] == [["first"]] * 2
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(docs_df, [("short", "too short")])
