"""Detect and collapse consecutively repeated word sequences, such as repetition loops in generated text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinbook.llm.batches import MEGABYTE, map_texts, lengths_to_offsets, split_words
from spinbook.llm.columns import expand_struct
from spinbook.llm.grammar_runs import RunLimits, find_runs

_SCHEMA = "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def collapse_runs(
    docs: DataFrame, limits: RunLimits = RunLimits(), text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_dropped``, all ``runs`` and the ``collapsed`` text for each full text, without a shuffle.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic span of words, whose smallest
    ``period`` can be any size. Runs may overlap or nest, and are sorted by ``start``, then period. A word is dropped
    if it falls after the first period of any run containing it. The remaining words are joined by single spaces.

    Null and empty texts have no runs and collapse to an empty string. Duplicate rows are processed independently, and
    empty input produces an empty result. Task memory is about 25 times the byte size of the longest text, plus 300
    bytes per word of the longest repetitive span.
    """
    return expand_struct(
        docs,
        map_texts(text_column, partial(_collapse_batch, limits), _SCHEMA, MEGABYTE),
    )


def most_repeated_run(runs: str | Column) -> Column:
    """Return the run with the highest exact length / period ratio (the first on ties), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _collapse_batch(limits: RunLimits, texts: pa.StringArray) -> tuple:
    vocabulary, word_ids, offsets = split_words(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    runs = [[] for _ in range(len(texts))]
    keep_mask = np.ones(len(word_ids), bool)
    for span_start, span_end in _find_compressible_spans(
        rows, word_ids, len(vocabulary), limits.min_words
    ):
        for start, length, period in find_runs(
            word_ids[span_start:span_end].tolist(), limits
        ):
            runs[rows[span_start]].append(
                (span_start + start - offsets[rows[span_start]], length, period)
            )
            keep_mask[span_start + start + period : span_start + start + length] = False

    collapsed_offsets = lengths_to_offsets(keep_mask)[offsets]
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            collapsed_offsets, vocabulary.take(word_ids[keep_mask])
        ),
        " ",
    )
    return np.diff(offsets), np.diff(offsets - collapsed_offsets), runs, collapsed


def _find_compressible_spans(
    rows: np.ndarray, word_ids: np.ndarray, vocab_size: int, min_words: int
) -> Iterator[tuple[int, int]]:
    """Find spans that may contain a run, using Re-Pair's initial bigram count vectorized over the batch.

    A bigram that occurs only once in its text is never replaced and cannot be part of a run, so the text can be split
    there into spans with independent grammars. Return ``(start, end)`` for each span of at least ``min_words`` words.
    """
    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    bigram_keys = (
        rows[bigram_starts] * vocab_size + word_ids[bigram_starts]
    ) * vocab_size + word_ids[bigram_starts + 1]
    bigram_ids = pa.array(bigram_keys).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(word_ids) + 1, bool)
    is_repeated[bigram_starts + 1] = np.bincount(bigram_ids)[bigram_ids] > 1
    first_indices, last_indices = np.flatnonzero(np.diff(is_repeated)).reshape(-1, 2).T
    is_long_enough = last_indices - first_indices + 1 >= min_words
    return zip(
        first_indices[is_long_enough].tolist(),
        (last_indices[is_long_enough] + 1).tolist(),
        strict=True,
    )
