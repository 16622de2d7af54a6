from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from spinbook.llm import mixing
from spinbook.llm.mixing import mix_sources, explode_epochs, with_size_and_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    create_df,
    with_conflicting_columns,
    split_words,
)

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long, quality double"


def compute_reference_targets(
    sizes: dict, weights: dict, total_epochs: float, max_epochs: int
) -> dict:
    capped_targets = {}
    while True:
        uncapped_sources = [source for source in sizes if source not in capped_targets]
        remaining_budget = total_epochs * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped_sources)
            for source in uncapped_sources
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_sources
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["B", "a", "b", "é", "\uffee", "😀", None], [40, 1, 5, 20, 2, 9, 7], k=3000
    )
    return create_df(
        spark,
        [
            (n, source, rng.randint(0, 200), rng.random())
            for n, source in enumerate(sources)
        ],
        SIZED_DOCUMENT_SCHEMA,
    )


def test_targets_are_redistributed_and_met_within_half_a_document(skewed):
    rows = mix_sources(skewed, (3, 1, 2), 1.5, 2).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = compute_reference_targets(
        source_sizes, dict(zip(sorted_sources, (3, 1, 2) * 3, strict=False)), 1.5, 2
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= 2
        assert not row.size or row.copies - int(row.target / row.source_size) in (0, 1)
    assert all(
        abs(sampled_sizes[source] - target) <= 100 for source, target in targets.items()
    )


def test_mix_is_independent_of_partitioning_and_band_size(skewed, monkeypatch):
    expected = collect_row_counts(mix_sources(skewed, (1,), 0.4))
    monkeypatch.setattr(mixing, "BANDS", 0.001)
    assert collect_row_counts(mix_sources(skewed.repartition(5), (1,), 0.4)) == expected
    assert collect_row_counts(mix_sources(skewed, (1,), 0.4, seed=1)) != expected


def test_selection_matches_per_source_cumulative_sum_in_sampling_key_order(skewed):
    mixed_df = mix_sources(skewed, (3, 1, 2), 1.5, 2)
    rows = (
        mixed_df.selectExpr("*", f"pmod(xxhash64(0, doc_id, size), {2**52}) AS draw")
        .where("size > 0")
        .collect()
    )
    cumulative_sizes = Counter()
    for row in sorted(
        rows, key=lambda row: -math.log((row.draw + 0.5) / 2**52) / row.quality
    ):
        full_epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == full_epochs + (
            cumulative_sizes[row.source] + row.size / 2 <= remainder
        )
        cumulative_sizes[row.source] += row.size


def test_exclusion_probability_follows_quality_weights(spark):
    docs_df = create_df(
        spark,
        [(n, "web", 10, 1.0 + 2 * (n % 2)) for n in range(8000)],
        SIZED_DOCUMENT_SCHEMA,
    )
    excluded_counts = Counter(
        row.quality
        for row in mix_sources(docs_df, {"web": 1}, 0.5).where("copies = 0").collect()
    )
    assert excluded_counts.total() == 4000
    assert excluded_counts[3.0] / 4000 == pytest.approx(
        (excluded_counts[1.0] / 4000) ** 3, abs=0.04
    )


def test_handles_nulls_ties_unlisted_sources_and_conflicting_columns(spark):
    rows = [
        (1, "a", 5, 1.0),
        (1, "a", 5, 1.0),
        (2, "a", 10, None),
        (None, None, 10, float("nan")),
    ]
    rows += [(3, "a", None, 1.0), (4, "other", 10, 1.0)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, SIZED_DOCUMENT_SCHEMA),
        "target",
        "key",
        "mix_plan",
        "mix_source",
    )
    mixed_df = mix_sources(docs_df, {"a": 3, None: 1})
    assert collect_row_counts(mixed_df.select("doc_id", "target", "copies")) == {
        (1, 30.0, 2): 2,
        (2, 30.0, 1): 1,
        (3, 30.0, 0): 1,
        (4, 0.0, 0): 1,
        (None, 10.0, 1): 1,
    }
    exploded_df = explode_epochs(mixed_df).select("epoch", "key", "mix_plan")
    assert collect_row_counts(exploded_df) == {
        (0, "mine", "mine"): 4,
        (1, "mine", "mine"): 2,
    }


def test_size_and_quality_on_edge_case_texts_and_mix_on_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    rows = (
        with_size_and_quality(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.size for row in rows] == [len(split_words(text)) for text in texts]
    assert all(0 <= row.quality <= 1 for row in rows)
    assert (
        mix_sources(create_df(spark, [], SIZED_DOCUMENT_SCHEMA), (1,)).collect() == []
    )
