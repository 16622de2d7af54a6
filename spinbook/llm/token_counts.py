"""Count byte-level BPE tokens using vectorized, rank-ordered merges over ragged arrays.

The distinct pre-tokens of a batch are concatenated into one symbol array. In each iteration, every pre-token merges
all occurrences of its lowest-ranked pair. A pre-token with no mergeable pair is removed from the array, and its
remaining symbols are its tokens. The full token sequence of a text is never materialized.

Each iteration scans the whole array, and a long unbroken run of letters needs thousands of iterations. Long pre-tokens
therefore use a doubly linked list and an index of positions by rank, so an iteration only touches the pairs it merges.
"""

from __future__ import annotations

import json
import re
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spinbook.llm.batches import (
    MEGABYTE,
    from_byte_buffer,
    map_texts,
    lengths_to_offsets,
    segment_sums,
    iter_slices,
    to_byte_buffer,
)
from spinbook.llm.columns import expand_struct

LONG_SEQUENCE_THRESHOLD = 256

_NO_POSITION = -1
_NO_MERGE = np.iinfo(np.int32).max
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each row, without a shuffle.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library. Counts match
    that library's when no BOS or EOS tokens are added. A special token within a text counts as one token. The file
    is read only on the driver.

    Null and empty texts count as 0. Duplicate rows are each counted, and empty input returns an empty result. Time
    and memory scale roughly linearly with the longest text, even if it is a single unbroken word.
    """
    counter = TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    return expand_struct(
        docs,
        map_texts(
            text_column, counter.count, "n_bytes long, n_tokens long", 20 * MEGABYTE
        ),
    )


class MergeTable:
    """Applies a vocabulary's ranked BPE merges to a batch of symbol sequences."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self._stride = max(vocabulary.values()) + 1
        self._pairs = pd.Index(
            [
                vocabulary[left] * self._stride + vocabulary[right]
                for left, right in merges
            ]
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the symbol count after merging for each of the non-empty sequences concatenated in ``symbols``."""
        counts = np.zeros(len(lengths), np.int64)
        is_long = lengths > LONG_SEQUENCE_THRESHOLD
        for mask, merge_fn in (
            (~is_long, self._merge_packed),
            (is_long, self._merge_linked),
        ):
            if mask.any():
                counts[mask] = merge_fn(
                    symbols[np.repeat(mask, lengths)], lengths[mask]
                )
        return counts

    def _merge_packed(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(lengths), np.int64)
        sequence_ids = np.arange(len(lengths))
        ranks = np.empty(len(symbols), np.int32)
        changed = np.ones(len(symbols), bool)
        while len(sequence_ids):
            offsets = lengths_to_offsets(lengths)
            stale = np.flatnonzero(changed[:-1] | changed[1:])
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
            ranks[offsets[1:] - 1] = _NO_MERGE

            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            counts[sequence_ids] = lengths

            keep_mask = np.repeat(can_merge, lengths)
            positions = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, lengths))
            )
            positions = _drop_overlapping_pairs(positions, positions + 1)
            symbols[positions] = self._merged[ranks[positions]]
            keep_mask[positions + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[positions] = True

            sequence_ids = sequence_ids[can_merge]
            lengths = segment_sums(keep_mask, offsets)[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            changed = changed[keep_mask]
        return counts

    def _merge_linked(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge pairs in global rank order. The global minimum is also the minimum of every sequence containing it."""
        offsets = lengths_to_offsets(lengths)
        next_pos = np.arange(1, len(symbols) + 1)
        prev_pos = np.arange(-1, len(symbols))
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = _NO_POSITION
        ranks = np.full(len(symbols), _NO_MERGE)
        is_active = np.ones(len(symbols), bool)
        positions_by_rank, rank_heap = {}, []

        def enqueue_pairs(positions: np.ndarray) -> None:
            positions = positions[
                (positions != _NO_POSITION) & (next_pos[positions] != _NO_POSITION)
            ]
            ranks[positions] = pair_ranks = self._ranks(
                symbols[positions], symbols[next_pos[positions]]
            )
            for position, rank in zip(
                positions.tolist(), pair_ranks.tolist(), strict=True
            ):
                if rank in positions_by_rank:
                    positions_by_rank[rank].append(position)
                elif rank != _NO_MERGE:
                    positions_by_rank[rank] = [position]
                    heappush(rank_heap, rank)

        enqueue_pairs(np.arange(len(symbols)))
        while rank_heap:
            rank = heappop(rank_heap)
            positions = np.array(sorted(set(positions_by_rank.pop(rank))))
            if not len(positions := positions[ranks[positions] == rank]):
                continue
            positions = _drop_overlapping_pairs(positions, next_pos[positions])
            right_positions = next_pos[positions]
            symbols[positions], is_active[right_positions] = self._merged[rank], False
            ranks[positions] = ranks[right_positions] = _NO_MERGE
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            enqueue_pairs(np.concatenate([prev_pos[positions], positions]))
        return segment_sums(is_active, offsets)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self._stride + right)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _drop_overlapping_pairs(
    left_positions: np.ndarray, right_positions: np.ndarray
) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting with the first."""
    overlaps = left_positions[1:] == right_positions[:-1]
    if not overlaps.any():
        return left_positions
    indices = np.arange(len(left_positions))
    run_starts = np.maximum.accumulate(np.where(np.r_[False, overlaps], 0, indices))
    return left_positions[(indices - run_starts) % 2 == 0]


class TokenCounter:
    """Counts tokens with a tokenizer's own normalizer and pre-tokenizer, followed by a :class:`MergeTable`."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _require_plain_byte_level_bpe(spec)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._table = MergeTable(vocabulary, merges)
        alphabet = range(max(ord(token) for token in vocabulary if len(token) == 1) + 1)
        self._inner_ids = np.array(
            [vocabulary.get(chr(code), -1) for code in alphabet], np.int32
        )
        self._last_ids = np.array(
            [vocabulary.get(chr(code) + suffix, -1) for code in alphabet], np.int32
        )

        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[
            _UNICODE_SPACE_LEAD_BYTES + [token.encode()[0] for token in special_tokens]
        ] = False

    def count(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte count and token count of each text.

        A space followed by a word always starts a pre-token. Texts are split at those spaces, and each distinct
        chunk in the batch is counted once.
        """
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = (data[:-1] == 0x20) & self._opens_word[
            data[1:]
        ]
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_byte_buffer(data, chunk_offsets).dictionary_encode()
        counts = [
            self._count_chunks(batch.to_pylist())
            for batch in iter_slices(chunks.dictionary, MEGABYTE // 4)
        ]
        tokens_per_chunk = np.concatenate(
            [np.zeros(0, np.int32), *counts], dtype=np.int32
        )[chunks.indices.to_numpy()]
        return np.diff(offsets), segment_sums(
            tokens_per_chunk, chunk_offsets.searchsorted(offsets)
        )

    def _count_chunks(self, chunks: list[str]) -> np.ndarray:
        pre_tokens = []
        chunk_offsets = [0]
        special_counts = []
        for chunk in chunks:
            segments = self._special.split(chunk)
            for segment in segments:
                normalized = (
                    segment
                    if self._normalizer is None
                    else self._normalizer.normalize_str(segment)
                )
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
            chunk_offsets.append(len(pre_tokens))
            special_counts.append(len(segments) - 1)

        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        last_positions = lengths_to_offsets(lengths)[1:] - 1
        symbols = self._inner_ids[code_points]
        symbols[last_positions] = self._last_ids[code_points[last_positions]]
        return (
            segment_sums(
                self._table.surviving_symbols(symbols, lengths), np.array(chunk_offsets)
            )
            + special_counts
        )


def _require_plain_byte_level_bpe(spec: dict) -> None:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if spec["model"].get("type") != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("Only byte-level BPE tokenizers are supported")
    unsupported_options = [
        (last_step, ("add_prefix_space",)),
        (
            spec["model"],
            ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges"),
        ),
        *(
            (token, ("single_word", "lstrip", "rstrip"))
            for token in spec["added_tokens"]
        ),
        *(
            (token, ("normalized",))
            for token in spec["added_tokens"]
            if spec.get("normalizer")
        ),
    ]
    if enabled := sorted(
        {
            name
            for section, names in unsupported_options
            for name in names
            if section.get(name)
        }
    ):
        raise ValueError(f"Unsupported tokenizer options: {', '.join(enabled)}")
