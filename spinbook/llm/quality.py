"""Quality filtering based on heuristic text metrics and an importance score relative to trusted documents.

The score is the log-likelihood ratio of two multinomials, trusted and raw, over hashed unigrams and bigrams (as in
Xie et al., "Data selection for language models via importance resampling", 2023), divided by the number of n-grams.
Everything uses native Spark functions: one scan counts n-grams, and a second scores each text without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinbook.llm.columns import (
    WORD_PATTERN,
    bind_once,
    constant_array,
    text_or_empty,
    expand_struct,
    extract_words,
)
from spinbook.llm.sampling import bounded_sample

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
# A token is a run of ASCII punctuation or a run of any other non-whitespace characters.
_TOKEN_PATTERN = r"[^\p{Punct}\s]+|\p{Punct}+"
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class LikelihoodRatios:
    """ln(trusted / raw) for each hash bucket, stored as integer thousandths so sums are exact and deterministic."""

    by_bucket: tuple[int, ...]


def fit_likelihood_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 65_536,
    smoothing: float = 4.0,
    trusted_rows: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LikelihoodRatios:
    """Fit ratios from the n-gram counts of all ``docs`` and of those matching up to ``trusted_rows`` ``trusted`` ids.

    Both multinomials are smoothed with the same uniform prior, equivalent to ``smoothing`` trusted n-grams per bucket.
    Sparse buckets therefore stay neutral, as do all buckets if no document is trusted. Null ids are never trusted.
    """
    trusted_ids = bounded_sample(
        trusted.select(F.col(id_column).alias("id")).dropna(), trusted_rows
    )
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    flagged_texts = texts.join(
        F.broadcast(trusted_ids.withColumn("is_trusted", F.lit(True))), "id", "left"
    )
    counts = (
        flagged_texts.select(
            "is_trusted", F.explode(_ngram_hashes(F.col("text"))).alias("hash")
        )
        .groupBy(F.pmod("hash", F.lit(num_buckets)))
        .agg(F.count("is_trusted"), F.count("*"))
        .collect()
    )
    trusted_fraction = sum(row[1] for row in counts) / max(
        sum(row[2] for row in counts), 1
    )
    ratios = [0] * num_buckets
    for bucket, trusted_count, corpus_count in counts:
        ratio = (trusted_count + smoothing) / (
            corpus_count * trusted_fraction + smoothing
        )
        ratios[bucket] = round(_UNITS_PER_NAT * math.log(ratio))
    return LikelihoodRatios(tuple(ratios))


def evaluate_quality(
    docs: DataFrame,
    ratios: LikelihoodRatios,
    min_score: float = -0.4,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    text_column: str = "text",
) -> DataFrame:
    """Add these quality columns, computed over each full text without a shuffle:

    - ``n_words`` and ``word_chars``: the number of words (split on ASCII whitespace) and of code points in them.
    - ``n_symbols``: the number of characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words inside any five-word window that occurs more than once.
    - ``score``: the mean n-gram log-likelihood ratio. Text similar to the trusted documents scores 0 or more.
    - ``base_failed``: true if there are fewer than ``min_words`` words or over ``max_repeat_percent`` of them repeat.
    - ``kept``: true if ``base_failed`` is false and the score is at least ``min_score``.

    Null or empty texts get all-zero metrics and fail. Duplicate rows get identical results, and empty input yields
    empty output. Each text is processed in a single task, so memory use grows linearly with text length.
    """
    text = text_or_empty(text_column)

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            ),
            "n_repeat_words": bind_once(_window_hashes(words), _count_words_in_repeats),
        }
        count_columns = (
            count.cast("long").alias(name) for name, count in counts.items()
        )
        return F.struct(*count_columns, _importance_score(text, ratios).alias("score"))

    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    metrics_df = expand_struct(
        docs.drop("base_failed", "kept"),
        bind_once(extract_words(text), compute_metrics),
    )
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("score") >= min_score)}
    )


def _ngram_hashes(text: Column) -> Column:
    unigrams = F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
        lambda token: F.xxhash64(token),
    )
    return bind_once(unigrams, lambda hashes: F.concat(hashes, _pair_hashes(hashes, 1)))


def _importance_score(text: Column, ratios: LikelihoodRatios) -> Column:
    ratio_lookup = constant_array(ratios.by_bucket)
    num_buckets = F.lit(len(ratios.by_bucket))

    def mean_log_ratio(hashes: Column) -> Column:
        total = F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda acc, h: acc + ratio_lookup[F.pmod(h, num_buckets)],
        )
        return total / F.greatest(F.size(hashes), F.lit(1)) / _UNITS_PER_NAT

    return bind_once(_ngram_hashes(text), mean_log_ratio)


def _pair_hashes(items: Column, offset: int) -> Column:
    """Hash each item together with the item ``offset`` positions after it."""
    count = F.greatest(F.size(items) - offset, F.lit(0))
    return F.zip_with(
        F.slice(items, 1, count),
        F.slice(items, offset + 1, count),
        lambda a, b: F.xxhash64(a, b),
    )


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each sliding window of ``REPEAT_WINDOW`` words by repeatedly doubling the width."""
    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        offset = min(width, REPEAT_WINDOW - width)
        hashes = bind_once(
            hashes, lambda items, offset=offset: _pair_hashes(items, offset)
        )
        width = width + offset
    return hashes


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting by hash makes duplicates adjacent. Each repeated window then contributes the words up to the start of the
    next one, capped at ``REPEAT_WINDOW``.
    """

    def find_repeat_positions(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        span_lengths = F.transform(
            positions,
            lambda pos, i: F.least(F.get(positions, i + 1) - pos, F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, n: acc + n)

    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("place"))
    )
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        bind_once(
            bind_once(F.sort_array(indexed_windows), find_repeat_positions),
            count_covered_words,
        )
    )
