from __future__ import annotations

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from spinbook import joins
from spinbook.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from spinbook.llm.overlap_search import InvertedIndex
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_similarity_join(
    texts: list[str | None], similarity: SimilarityConfig
) -> Counter:
    width = similarity.width
    threshold = similarity.exact_threshold
    words_by_doc = [
        split_words((text or "").translate(ASCII_LOWERCASE_TABLE)) for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in words_by_doc
    ]
    component_ids, degrees = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return Counter(
        (n, len(shingle_sets[n]), component_ids[n], degrees[n])
        for n in range(len(texts))
    )


def generate_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Generate near-duplicates at varying edit distances, a transitive chain, shared-prefix texts and small-vocabulary texts."""
    rng = random.Random(seed)

    def apply_random_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 2)
            ).split()
        return " ".join(words)

    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two words",
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(30)),
    ]
    for cluster_size, length in ((90, 250), (25, 60), (3, 30), (2, 400)):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(original, rng.choice([0, 1, 1, 1, 2, 3, 6]))
            for _ in range(cluster_size)
        ]
    chain_words = generate_text(rng, 200).split()
    shared_prefix = generate_text(rng, 60)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(0, 20))}" for _ in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap():
    rng = np.random.default_rng(0)
    sets = [
        np.flatnonzero(rng.random(60) < np.linspace(0.02, 1, 60)) for _ in range(120)
    ]
    index = InvertedIndex(sets)
    for query in sets[:30]:
        query, eligible = np.append(query, 99), rng.random(len(sets)) < 0.8
        overlaps = np.array(
            [len(np.intersect1d(query, candidate)) for candidate in sets]
        )
        for min_overlap in (
            1,
            len(query) // 2,
            3 * len(query) // 4,
            len(query) - 1,
            len(query),
        ):
            matched_ids, counts = index.search(query, min_overlap, eligible)
            assert (
                matched_ids.tolist()
                == np.flatnonzero(eligible & (overlaps >= min_overlap)).tolist()
            )
            assert counts.tolist() == overlaps[matched_ids].tolist()


@pytest.mark.parametrize(
    ("similarity", "broadcast_bytes"),
    [
        (SimilarityConfig(3, 0.9, block_load=3000), 0),
        (SimilarityConfig(5, 0.8, block_load=6000), joins.BROADCAST_BYTES),
        (SimilarityConfig(1, 0.6), joins.BROADCAST_BYTES),
    ],
)
def test_components_and_degrees_match_brute_force(
    spark, monkeypatch, similarity, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = generate_near_duplicate_corpus(similarity.width)
    assert collect_row_counts(
        jaccard_join(create_documents_df(spark, texts), similarity)
    ) == brute_force_similarity_join(texts, similarity)


def test_deduplication_keeps_first_document_per_component_with_oversized_blocks(spark):
    texts = generate_near_duplicate_corpus(7)
    similarity = SimilarityConfig(block_load=3000)
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, texts), similarity
    ).select("doc_id")
    assert collect_row_counts(deduplicated_df) == Counter(
        {
            (component_id,)
            for _, _, component_id, _ in brute_force_similarity_join(texts, similarity)
        }
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    numbers = [str(n) for n in range(12)]
    long_text = generate_text(rng, 100_000)
    texts = [" ".join(numbers), " ".join(numbers[:11]), " ".join(numbers[2:])]
    texts += [
        long_text,
        f"{long_text} {generate_text(rng, 1000)}",
        f"{long_text} {generate_text(rng, 30_000)}",
    ]
    joined_df = jaccard_join(
        create_documents_df(spark, texts), SimilarityConfig(3, 0.9)
    )
    assert [row.component_id for row in sorted(joined_df.collect())] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (4, "a b"),
        (4, "a b"),
        (None, "A b"),
        (7, "a  b"),
        (4, "other"),
        (None, "alone"),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "row", "digest", "component_id"
    )
    assert collect_row_counts(jaccard_join(docs_df)) == {
        (4, 1, 4, 3): 2,
        (None, 1, 4, 3): 1,
        (7, 1, 4, 3): 1,
        (4, 1, 4, 0): 1,
        (None, 1, None, 0): 1,
        (8, 0, 8, 0): 1,
        (9, 0, 9, 0): 1,
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df.select("doc_id", "text")) == Counter(
        [rows[0], *rows[4:]]
    )


def test_handles_empty_input(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []
