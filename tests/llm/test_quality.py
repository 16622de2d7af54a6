from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from spinbook.llm.quality import (
    LikelihoodRatios,
    fit_likelihood_ratios,
    evaluate_quality,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)

NEUTRAL_RATIOS = LikelihoodRatios((0,))
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "#| ", "\n"], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    text_at_repetition_threshold = (
        "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    )
    texts += [
        *EDGE_CASE_TEXTS,
        text_at_repetition_threshold,
        "x " * 6,
        generate_text(rng, 100_000) + " so it goes on and on" * 5000,
    ]
    evaluated_df = evaluate_quality(create_documents_df(spark, texts), NEUTRAL_RATIOS)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_executed_plan(evaluated_df)
    )
    rows = sorted(evaluated_df.select("doc_id", *METRIC_COLUMNS, "kept").collect())
    assert [tuple(row)[1:-1] for row in rows] == list(map(plain_measures, texts))
    assert all(row.kept != row.base_failed for row in rows)


def test_score_is_mean_smoothed_log_ratio_of_unigrams_and_bigrams(spark):
    texts = ["a b a c", "a b d", "x x x a", "d"]
    ngrams_by_doc = [[*text.split(), *pairwise(text.split())] for text in texts]
    trusted_counts = Counter(ngrams_by_doc[0] + ngrams_by_doc[1])
    raw_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log(
                (trusted_counts[ngram] + 0.5)
                / (raw_counts[ngram] * trusted_fraction + 0.5)
            )
            for ngram in ngrams
        )
        / len(ngrams)
        for ngrams in ngrams_by_doc
    ]

    docs_df = create_documents_df(spark, texts)
    evaluated_df = evaluate_quality(
        docs_df,
        fit_likelihood_ratios(docs_df, docs_df.where("doc_id < 2"), smoothing=0.5),
    )
    assert [
        row.score for row in evaluated_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected, abs=1e-3)


def test_keeps_unlabelled_clean_texts_and_rejects_corrupted_texts(spark):
    rng = random.Random(2)
    clean_texts = [
        generate_text(rng, rng.randint(12, 300), rng.choice(["en", "de"]))
        for _ in range(300)
    ]
    # Deliberately corrupted text.
    corrupted_texts = [
        generate_text(rng, 150).replace(" ", separator)
        for separator in ("!! ", " | ", "$$$ ")
        for _ in range(10)
    ]
    docs_df = create_documents_df(spark, clean_texts + corrupted_texts)
    evaluated_df = evaluate_quality(
        docs_df,
        fit_likelihood_ratios(docs_df, docs_df.where("doc_id < 150"), trusted_rows=100),
    )
    assert {row.doc_id for row in evaluated_df.where("kept").collect()} == set(
        range(300)
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    text = "one two three four five six seven eight nine ten"
    docs_df = with_conflicting_columns(
        create_df(spark, [(1, text), (1, text), (None, None)], DOCUMENT_SCHEMA),
        "kept",
        "score",
        "hash",
        "id",
    )
    empty_df = create_documents_df(spark, [])
    assert set(fit_likelihood_ratios(docs_df, empty_df).by_bucket) == {0}
    evaluated_df = evaluate_quality(
        docs_df, fit_likelihood_ratios(docs_df, docs_df)
    ).select("doc_id", "score", "kept", "hash")
    assert collect_row_counts(evaluated_df) == {
        (1, 0.0, True, "mine"): 2,
        (None, 0.0, False, "mine"): 1,
    }
    assert (
        evaluate_quality(empty_df, fit_likelihood_ratios(empty_df, docs_df)).collect()
        == []
    )
