"""Pack documents into training sequences using best-fit decreasing (Ding et al., "Fewer truncations", 2024)."""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain, groupby, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from spinbook.frames import select_columns
from spinbook.joins import broadcast_if_small, unique_column_name
from spinbook.llm.batches import (
    MEGABYTE,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    split_words,
)
from spinbook.operators.chunked import with_row_numbers
from spinbook.workspace import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")
COPIES_PER_SALT = 64

_WORD_END_PATTERN = "([A-Za-z])([.,;:!?])"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split it into ``capacity``-token pieces only if it is longer.

    Each output row has the document id, the ``piece`` index, ``start`` and ``length`` in tokens, and the token ``ids``
    as little-endian uint32 values. ``tokenizer_path`` points to a JSON file in the ``tokenizers`` library format.
    Set ``by_word`` if the tokenizer discards whitespace and splits words at sentence punctuation: each distinct word
    is then encoded only once per batch.

    A null or empty text produces one piece containing ``end_id``. Duplicate rows and rows with null ids each produce
    their own pieces. Other columns are ignored, and empty input produces no pieces. Each text is encoded in a single
    task, so task memory grows linearly with text length.
    """
    encoder = (WordEncoder if by_word else TextEncoder)(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    step = capacity * TOKEN_ID_DTYPE.itemsize

    def tokenize_batch(texts: pa.StringArray) -> tuple[list[list[bytes]]]:
        serialized = (ids.tobytes() + eos_bytes for ids in encoder.encode(texts))
        return (
            [
                [ids[start : start + step] for start in range(0, len(ids), step)]
                for ids in serialized
            ],
        )

    pieces = map_texts(
        text_column, tokenize_batch, "pieces array<binary>", 32 * MEGABYTE
    )["pieces"]
    return docs.select(
        F.col(id_column).alias("id"), F.posexplode(pieces).alias("piece", "ids")
    ).select(
        F.col("id").alias(id_column),
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    tie_columns: Sequence[str] = ("doc_id", "piece"),
    group_pieces: int = 50_000,
    copies_apart: bool = False,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, so that no sequence exceeds ``capacity``.

    Each piece is assigned to a ``pack_group`` of about ``group_pieces`` rows by hashing ``tie_columns``, ``length``
    and, if present, ``ids`` or ``ids_crc32``, so the result is independent of file layout and partitioning. Groups are
    packed independently using only the lengths, at a cost of about one partially filled sequence each. The pieces
    themselves are shuffled once, by group, and :func:`assemble_sequences` reuses that partitioning.

    Pieces of equal length are ordered by ``tie_columns``. Duplicate rows are all packed; with ``copies_apart``, second
    occurrences get their own sequences, as do third occurrences and so on. Pieces whose length is null, below 1 or
    above ``capacity`` get a null ``sequence_id`` and ``offset``. Empty input produces an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset", "pack_group")
    row_id_column = unique_column_name("serial", pieces)
    hash_column = unique_column_name("identity", pieces)
    content_hash = F.xxhash64(
        *tie_columns,
        "length",
        *(name for name in ("ids", "ids_crc32") if name in pieces.columns),
    )
    keyed_df = pieces.withColumns(
        {row_id_column: F.monotonically_increasing_id(), hash_column: content_hash}
    )
    materialized_df = materialize(keyed_df, "pieces", compression="zstd")
    num_groups = max(math.ceil(materialized_df.count() / group_pieces), 1)
    assigned_df = _assign_pack_groups(
        materialized_df, hash_column, row_id_column, num_groups
    )

    tiebreakers = {f"tie_{n}": F.col(column) for n, column in enumerate(tie_columns)}
    valid_df = assigned_df.where(F.col("length").between(1, capacity))
    lengths_df = select_columns(
        valid_df, row_id_column, hash_column, "length", "pack_group", **tiebreakers
    )
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in [*tiebreakers, hash_column]),
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(sort_keys)
        copy_indices = [
            n
            for _, duplicates in groupby(group[hash_column].to_pylist())
            for n, _ in enumerate(duplicates)
        ]
        bins, offsets = np.array(
            pack_best_fit(
                group["length"].to_pylist(),
                capacity,
                copy_indices if copies_apart else None,
            )
        )
        placements = {
            "sequence_id": bins * num_groups + group["pack_group"][0].as_py(),
            "offset": offsets,
        }
        return pa.table(
            {
                row_id_column: group[row_id_column],
                "pack_group": group["pack_group"],
                **placements,
            }
        )

    schema = f"{row_id_column} long, pack_group long, sequence_id long, offset long"
    placements_df = lengths_df.groupBy("pack_group").applyInArrow(pack_group, schema)
    # Sort each placement row just before its piece. A join would shuffle the pieces on more keys than pack_group.
    window = Window.partitionBy("pack_group").orderBy(row_id_column, F.desc("offset"))
    has_placement = F.lag(row_id_column).over(window) == F.col(row_id_column)
    placement_columns = {
        name: F.when(has_placement, F.lag(name).over(window))
        for name in ("sequence_id", "offset")
    }
    is_piece = unique_column_name("is_piece", pieces)
    combined_df = assigned_df.unionByName(
        placements_df, allowMissingColumns=True
    ).withColumns({is_piece: F.isnull("offset"), **placement_columns})
    return combined_df.where(is_piece).select(
        *(f"`{name}`" for name in pieces.columns), *placement_columns, "pack_group"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``lengths``, in offset order."""
    assigned_df = packed_df.where("sequence_id IS NOT NULL")
    grouped_df = assigned_df.groupBy("pack_group", "sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        )
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def pack_best_fit(
    lengths: Sequence[int], capacity: int, layers: Sequence[int] | None = None
) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the best-fitting open bin or a new one. Return the bin ids and offsets.

    Items in different ``layers`` never share a bin.
    """
    open_bins = defaultdict(lambda: BinCapacityTree(capacity))
    num_bins = 0
    bins, offsets = [], []
    for length, layer in zip(lengths, layers or repeat(0), strict=False):
        bin_id, remaining = open_bins[layer].take_tightest(length) or (
            num_bins,
            capacity,
        )
        num_bins = max(num_bins, bin_id + 1)
        bins.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins[layer].add(bin_id, remaining - length)
    return bins, offsets


def _assign_pack_groups(
    pieces: DataFrame, hash_column: str, row_id_column: str, num_groups: int
) -> DataFrame:
    """Add ``pack_group``. Duplicate pieces share a group, except for hot keys, which are salted to limit skew."""

    def with_pack_group(df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn(
            "pack_group",
            F.pmod(F.xxhash64(hash_column, salt.cast("long")), F.lit(num_groups)),
        )

    hot_keys_df = (
        pieces.groupBy(hash_column)
        .count()
        .where(F.col("count") > COPIES_PER_SALT)
        .select(hash_column)
    )
    if (hot_keys_df := materialize(hot_keys_df, "floods")).isEmpty():
        return with_pack_group(pieces, F.lit(0))
    hot_keys_df = broadcast_if_small(hot_keys_df)
    skewed_df = select_columns(
        pieces.join(hot_keys_df, hash_column, "left_semi"),
        hash_column,
        row_id_column,
        piece=F.struct("*"),
    )
    numbered_df = with_row_numbers(skewed_df, [hash_column], row_id_column)
    salt_column = unique_column_name("lot", pieces)
    salted_df = select_columns(
        numbered_df, "piece.*", **{salt_column: f"(position - 1) div {COPIES_PER_SALT}"}
    )
    return with_pack_group(
        pieces.join(hot_keys_df, hash_column, "left_anti"), F.lit(0)
    ).unionByName(with_pack_group(salted_df, F.col(salt_column)).drop(salt_column))


class BinCapacityTree:
    """A segment tree over remaining bin capacities. Each node stores the largest available capacity in its range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest: dict[int, int] = defaultdict(int)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting bin for ``length`` and return its id and remaining capacity, or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


class TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.StringArray):
        """Yield the token ids of each text."""
        for batch in iter_slices(texts, MEGABYTE // 4):
            for encoding in self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            ):
                yield np.array(encoding.ids, TOKEN_ID_DTYPE)


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, handling trailing punctuation separately."""

    def encode(self, texts: pa.StringArray):
        words, indices, offsets = split_words(texts)
        parts, part_indices, part_offsets = split_words(
            pc.replace_substring_regex(words, _WORD_END_PATTERN, r"\1 \2")
        )
        part_ids, starts, lengths = self._encode_each(parts)
        ids = part_ids[concat_ranges(starts[part_indices], lengths[part_indices])]
        word_offsets = lengths_to_offsets(lengths[part_indices])[part_offsets]
        word_lengths = np.diff(word_offsets)
        for word_indices in np.split(indices, offsets[1:-1]):
            yield ids[
                concat_ranges(word_offsets[word_indices], word_lengths[word_indices])
            ]

    def _encode_each(
        self, parts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and each part's start offset and length within it.

        Where possible, words of ASCII letters skip normalization and pre-tokenization, which cost more than the model.
        """
        normalize = self._letter_rule()
        use_fast_path = pc.ascii_is_alpha(parts).to_numpy(False) & (
            normalize is not None
        )
        ascii_words = (normalize or pa.array)(
            parts.filter(use_fast_path)
        ).dictionary_encode()
        ascii_ids, ascii_lengths = _encode_words_separately(
            Tokenizer(self._tokenizer.model), ascii_words.dictionary
        )
        other_ids, other_lengths = _encode_words_separately(
            self._tokenizer, parts.filter(~use_fast_path)
        )

        positions = len(ascii_lengths) + np.cumsum(~use_fast_path) - 1
        positions[use_fast_path] = ascii_words.indices.to_numpy()
        lengths = np.concatenate([ascii_lengths, other_lengths])
        return (
            np.concatenate([ascii_ids, other_ids]),
            lengths_to_offsets(lengths)[positions],
            lengths[positions],
        )

    def _letter_rule(self) -> Callable[[pa.StringArray], pa.StringArray] | None:
        """Return the tokenizer's preprocessing of ASCII letters if it is lowercasing or a no-op, otherwise None."""
        tokenizer = self._tokenizer
        letters = string.ascii_letters
        if any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            return None
        normalized = (
            tokenizer.normalizer.normalize_str(letters)
            if tokenizer.normalizer is not None
            else letters
        )
        splitter = tokenizer.pre_tokenizer
        pieces = (
            [piece for piece, _ in splitter.pre_tokenize_str(normalized)]
            if splitter is not None
            else [normalized]
        )
        return {(letters.lower(),): pc.ascii_lower, (letters,): pa.array}.get(
            tuple(pieces)
        )


def _encode_words_separately(
    tokenizer: Tokenizer, words: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and the token count of each word."""
    # Register the space as a token so that it delimits words in the encoded output.
    tokenizer.add_tokens([AddedToken(" ", normalized=False)])
    lines = (
        " ".join(batch.to_numpy(False)) + " " for batch in iter_slices(words, 4096)
    )
    encodings = (
        tokenizer.encode_batch_fast([line], add_special_tokens=False)[0]
        for line in lines
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
    )
    is_delimiter = ids == tokenizer.token_to_id(" ")
    return ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
