"""Exact counts of all frequent phrases in a corpus, computed by merging counting quotient filters across shards.

Texts are scanned once and dictionary-encoded into blocks, and the frequent words are then assigned global ids.
For each phrase length, every block counts its n-grams into one filter per shard (see
:mod:`spinbook.llm.quotient_filter`), and the filters of each shard are merged. A phrase takes one entry per filter
regardless of its frequency, and the shards stay balanced regardless of language skew.

A phrase cannot be more frequent than its subphrases, so each pass counts only the n-grams whose prefix and suffix
(n-1)-grams both pass a *bitmap filter*: the occupied quotients of the previous pass's frequent phrases. The bitmap
has a bounded size and allows false positives but no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinbook.frames import with_columns, select_columns, aggregate_by
from spinbook.joins import fits_broadcast
from spinbook.llm.batches import (
    MEGABYTE,
    from_byte_buffer,
    iter_slices,
    split_words,
    to_byte_buffer,
)
from spinbook.llm.quotient_filter import (
    FILTER_SCHEMA,
    MIN_HEAD_BITS,
    QuotientFilter,
    KeyCodec,
    KeyCounts,
)
from spinbook.operators.chunked import with_row_numbers
from spinbook.session import temporary_setting
from spinbook.workspace import materialize

# Characters that end a text segment. Phrases never span segments.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_SEGMENT_END_TOKEN = "."
_CASE_FOLD_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_CASE_FOLD_TABLE[list(SEGMENT_DELIMITERS)] = ord(_SEGMENT_END_TOKEN)
_WORD_ID_DTYPE = np.dtype("<u4")
_BLOCK_SCHEMA = """
    places binary, words array<struct<lang: string, word: string, count: long>>,
    totals array<struct<lang: string, n: long>>"""
# Parquet buffers at least 100 rows to write and reads thousands at once, but never reads past a row group's end.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    # Row group min/max statistics would keep entire blocks in memory until the file is closed.
    "parquet.column.statistics.enabled": "false",
}


@dataclass(frozen=True)
class SizingConfig:
    """Partitioning and memory settings. These do not affect the results.

    A block holds up to ``block_bytes`` of text, or a single longer text. There is roughly one shard per
    ``shard_words`` words. A filter's fan-out is at most ``2 ** fan_bits`` per round, so a large corpus is merged in
    several rounds instead of producing many tiny filters. The bitmap filter has at most ``2 ** sieve_bits`` bits.
    """

    block_bytes: int = 8 * MEGABYTE
    shard_words: int = 1 << 20
    fan_bits: int = 9
    sieve_bits: int = 27


@dataclass(frozen=True)
class PhraseCounts:
    """``phrases`` holds each phrase's word ``ids`` and ``count``, plus ``lang`` and ``word`` for unigrams.

    Each id identifies a (language, word) pair. ``totals`` holds the total word count ``n`` per ``lang``.
    """

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    sizing: SizingConfig = SizingConfig(),
) -> PhraseCounts:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    ``texts`` must have non-null ``lang`` and ``text`` columns.
    """
    # An Arrow batch includes the row that exceeds this limit, so leave headroom for that row in the same block.
    batch_bytes = str(math.ceil(0.75 * sizing.block_bytes))
    with temporary_setting(
        texts.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", batch_bytes
    ):
        return _count_in_blocks(texts, min_count, max_words, sizing)


def _count_in_blocks(
    texts: DataFrame, min_count: int, max_words: int, sizing: SizingConfig
) -> PhraseCounts:
    blocks = texts.mapInArrow(
        partial(_split_into_blocks, sizing.block_bytes), _BLOCK_SCHEMA
    )
    blocks = _materialize_blocks(
        with_columns(blocks, block="monotonically_increasing_id()"), "word-blocks"
    )
    totals = materialize(
        aggregate_by(blocks.select(F.inline("totals")), ["lang"], n="sum(n)"),
        "word-totals",
    )
    word_counts = aggregate_by(
        blocks.select(F.inline("words")), ["lang", "word"], count="sum(count)"
    )
    frequent_words = with_columns(
        materialize(word_counts.where(F.col("count") >= min_count), "words"),
        entry="struct(word, lang)",
    )
    vocabulary = select_columns(
        with_row_numbers(frequent_words, [], "entry"),
        "lang",
        "word",
        "count",
        id="position",
    )
    vocabulary = materialize(vocabulary, "vocabulary")

    word_bits = max(vocabulary.count().bit_length(), 1)
    if word_bits > 8 * _WORD_ID_DTYPE.itemsize:
        raise ValueError(
            "There are too many frequent words for 32-bit ids; raise the least count"
        )
    total_words = totals.selectExpr("coalesce(sum(n), 0)").first()[0]
    target_shards = max(
        total_words / sizing.shard_words,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    corpus = _materialize_blocks(_with_corpus_ids(blocks, vocabulary), "word-ids")

    phrases_by_length = [
        select_columns(vocabulary, "lang", "word", "count", ids="array(id)")
    ]
    bitmap = None
    for length in range(2, max_words + 1):
        ngrams = _count_frequent_ngrams(
            corpus,
            KeyCodec(word_bits, length),
            bitmap,
            min_count,
            math.ceil(math.log2(target_shards)),
            sizing.fan_bits,
        )
        ngrams = materialize(ngrams, "phrases")
        phrases_by_length.append(ngrams.drop("leading"))
        if (
            length == max_words
            or (bitmap := _build_bitmap_filter(ngrams, sizing.sieve_bits)) is None
        ):
            break
    return PhraseCounts(
        reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), phrases_by_length
        ),
        totals,
    )


def _materialize_blocks(blocks: DataFrame, label: str) -> DataFrame:
    """Materialize multi-megabyte rows so that a task buffers only one at a time when writing or reading."""
    return materialize(blocks, label, "zstd", **_BLOCK_WRITE_OPTIONS)


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for texts in iter_slices(batch["text"], block_bytes):
            yield _encode_block(
                texts,
                batch["lang"][offset : offset + len(texts)]
                .cast(pa.string())
                .dictionary_encode(),
            )
            offset += len(texts)
        pa.default_memory_pool().release_unused()


def _encode_block(texts: pa.StringArray, langs: pa.DictionaryArray) -> pa.RecordBatch:
    """Dictionary-encode ``texts`` into one row. ``places`` holds 1-based indices into ``words``; 0 ends a segment."""
    data, offsets = to_byte_buffer(texts)
    token_dictionary, tokens, bounds = split_words(
        pc.replace_substring(
            from_byte_buffer(_CASE_FOLD_TABLE[data], offsets),
            _SEGMENT_END_TOKEN,
            f" {_SEGMENT_END_TOKEN} ",
        )
    )
    is_word = tokens != token_dictionary.index(_SEGMENT_END_TOKEN).as_py()
    token_langs = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(bounds))[
        is_word
    ]
    encoded = pa.array(token_langs << 32 | tokens[is_word]).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    word_indices = encoded.indices.to_numpy()
    local_ids = np.zeros(len(tokens), _WORD_ID_DTYPE)
    local_ids[is_word] = word_indices + 1

    def to_struct_list(**fields) -> pa.ListArray:
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays([0, len(structs)], structs)

    word_langs = langs.dictionary.take(distinct_keys >> 32)
    words = token_dictionary.take(distinct_keys & 0xFFFFFFFF)
    return pa.record_batch(
        {
            "places": [np.insert(local_ids, bounds[1:], 0).tobytes()],
            "words": to_struct_list(
                lang=word_langs, word=words, count=np.bincount(word_indices)
            ),
            "totals": to_struct_list(
                lang=langs.dictionary,
                n=np.bincount(token_langs, minlength=len(langs.dictionary)),
            ),
        }
    )


def _with_corpus_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Re-encode each block with global word ``ids``, collapsing each run of segment ends and rare words to one 0.

    The vocabulary is sent to every task if its measured size is small enough to broadcast. Otherwise it is joined to
    the blocks' distinct words. That join has no hot keys, since each word appears at most once per block.
    """

    def remap_ids(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
        local_ids = np.frombuffer(block["places"][0].as_buffer(), _WORD_ID_DTYPE)
        local_to_global = np.zeros(local_ids.max() + 1, _WORD_ID_DTYPE)
        local_to_global[id_mapping["place"].to_numpy() + 1] = id_mapping[
            "id"
        ].to_numpy()
        ids = local_to_global[local_ids]
        return pa.table(
            {
                "block": block["block"],
                "ids": [ids[(ids | np.roll(ids, 1)) > 0].tobytes()],
            }
        )

    def look_up_ids(
        word_ids: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            pa.table(batch[row : row + 1])
            for batch in batches
            for row in range(len(batch))
        ):
            langs, words, _ = block["words"][0].values.flatten()
            block_words = pa.table(
                {"lang": langs, "word": words, "place": np.arange(len(words))}
            )
            id_mapping = block_words.join(
                word_ids, ["lang", "word"], join_type="inner", use_threads=False
            )
            yield from remap_ids(block, id_mapping).to_batches()

    schema = "block long, ids binary"
    word_ids = vocabulary.drop("count")
    if fits_broadcast(word_ids):
        return blocks.drop("totals").mapInArrow(
            partial(look_up_ids, word_ids.toArrow()), schema
        )
    block_words = blocks.select(
        "block", F.posexplode("words").alias("place", "entry")
    ).select("block", "place", "entry.*")
    id_mapping = block_words.join(word_ids, ["lang", "word"]).select(
        "block", "place", "id"
    )
    cogrouped = (
        blocks.select(F.col("block").alias("block"), "places")
        .groupBy("block")
        .cogroup(id_mapping.groupBy("block"))
    )
    return cogrouped.applyInArrow(remap_ids, schema)


def _count_frequent_ngrams(
    corpus: DataFrame,
    codec: KeyCodec,
    bitmap: np.ndarray | None,
    min_count: int,
    shard_bits: int,
    fan_bits: int,
) -> DataFrame:
    """Return the frequent n-grams of one length, with their counts and the ``leading`` bits of their keys.

    Blocks are hashed into as many *source* buckets as there are shards. Each round splits the shards and merges the
    sources by the same factor, so every merge reads about one shard's worth of entries.
    """
    schema = f"source long, {FILTER_SCHEMA}"

    def build_filters(
        bits: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, ids in zip(
                batch["source"].to_pylist(), batch["ids"], strict=True
            ):
                keys = _generate_candidate_keys(
                    np.frombuffer(ids.as_py(), _WORD_ID_DTYPE), codec, bitmap
                )
                yield from _filters_to_table(
                    source, KeyCounts.of(codec, keys).filters(bits)
                ).to_batches()

    def merge_and_split(bits: int, next_bits: int, group: pa.Table) -> pa.Table:
        return _filters_to_table(
            group["source"][0].as_py() >> next_bits - bits,
            _merge(codec, group, bits).filters(next_bits),
        )

    def merge_and_decode(group: pa.Table) -> pa.Table:
        merged = _merge(codec, group, shard_bits)
        keys = merged.keys[:, merged.counts >= min_count]
        counts = merged.counts[merged.counts >= min_count]
        ids = pa.FixedSizeListArray.from_arrays(
            codec.unpack(keys).ravel(), codec.length
        ).cast(pa.list_(pa.int64()))
        return pa.table(
            {"ids": ids, "count": counts, "leading": codec.leading(keys, MIN_HEAD_BITS)}
        )

    def run_merge_round(filters: DataFrame, bits: int, next_bits: int) -> DataFrame:
        return filters.groupBy("shard", "source").applyInArrow(
            lambda group: merge_and_split(bits, next_bits, group), schema
        )

    bits_per_round = [*range(fan_bits, shard_bits, fan_bits), shard_bits]
    sources = select_columns(
        corpus,
        "ids",
        source=f"pmod(xxhash64(block), {1 << shard_bits - bits_per_round[0]})",
    )
    filters = sources.mapInArrow(partial(build_filters, bits_per_round[0]), schema)
    for bits, next_bits in zip(bits_per_round, bits_per_round[1:], strict=False):
        filters = run_merge_round(filters, bits, next_bits)
    return filters.groupBy("shard").applyInArrow(
        merge_and_decode, "ids array<long>, count long, leading long"
    )


def _generate_candidate_keys(
    ids: np.ndarray, codec: KeyCodec, bitmap: np.ndarray | None
) -> np.ndarray:
    """Return keys for a block's n-grams of frequent words, pruning any whose prefix or suffix is not in ``bitmap``."""
    prefix_codec = KeyCodec(codec.word_bits, codec.length - 1)
    starts = np.flatnonzero(
        reduce(
            np.logical_and,
            (np.roll(ids > 0, -offset) for offset in range(prefix_codec.length)),
        )
    )
    if bitmap is not None:
        prefix_keys = prefix_codec.pack(
            [ids[offset:][starts] for offset in range(prefix_codec.length)]
        )
        quotients = prefix_codec.leading(
            prefix_keys, (8 * len(bitmap)).bit_length() - 1
        )
        starts = starts[bitmap[quotients >> 3] >> (quotients & 7) & 1 > 0]
    starts = starts[:-1][np.diff(starts) == 1]
    return codec.pack([ids[offset:][starts] for offset in range(codec.length)])


def _build_bitmap_filter(phrases: DataFrame, max_bits: int) -> np.ndarray | None:
    """Build a bitmap of the quotients of ``phrases``, or return None if there are no phrases.

    The bitmap has at least 64 bits per phrase, unless that would exceed its size limit.
    """
    if not (count := phrases.count()):
        return None
    bits = max(min(count.bit_length() + 6, max_bits, MIN_HEAD_BITS), 6)
    quotients = select_columns(
        phrases, quotient=f"shiftright(`leading`, {MIN_HEAD_BITS - bits})"
    )
    bit_masks = select_columns(
        quotients,
        word="shiftright(quotient, 6)",
        bit="shiftleft(1L, int(quotient & 63))",
    )
    occupied = aggregate_by(bit_masks, ["word"], bits="bit_or(bit)").toArrow()
    bitmap = np.zeros(1 << bits - 6, "<i8")
    bitmap[occupied["word"].to_numpy()] = occupied["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _merge(codec: KeyCodec, group: pa.Table, shard_bits: int) -> KeyCounts:
    return KeyCounts.merged(
        codec,
        (
            QuotientFilter(**row)
            for row in group.select(QuotientFilter._fields).to_pylist()
        ),
        shard_bits,
    )


def _filters_to_table(source: int, filters: Iterable[QuotientFilter]) -> pa.Table:
    return pa.Table.from_pylist([{"source": source, **qf._asdict()} for qf in filters])
