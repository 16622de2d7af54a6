"""Split a corpus into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Rows are ordered by text hash, then id hash, which randomizes the corpus order and keeps duplicate texts adjacent.
Splitters are computed on a narrow table of keys and sizes: each pass counts the exact bytes below a set of probe keys,
then subdivides the bins whose targets have not converged. The full rows are shuffled only once.

Shard boundaries are computed first. Splitters with a looser tolerance then divide the shards into partitions, so that
no task has to sort a whole shard. These only affect which task processes a row, never its shard or slot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinbook.frames import aggregate_by
from spinbook.joins import unique_column_name
from spinbook.llm.columns import constant_array, text_or_empty
from spinbook.workspace import materialize, scratch_scope

# A sort key consists of 42 bits of the text hash followed by 20 bits of the id hash.
KEYS_PER_TEXT = 1 << 20
KEY_UPPER_BOUND = 1 << 62
PROBES_PER_SPLITTER = 16
PART_TOLERANCE = 0.3


@dataclass(frozen=True)
class Splitters:
    """The lower bound of each key range and the number of rows below that bound."""

    keys: np.ndarray
    rows_below: np.ndarray


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.01,
    part_bytes: int = 1 << 30,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` (contiguous 0-based index in the shard).

    Duplicate texts go to the same shard unless their combined size exceeds a shard. Each boundary is within
    ``tolerance`` times the shard size of its target offset, or else at the nearer end of the row or duplicate group
    spanning that offset. Partitions hold at most roughly ``part_bytes``, and their number is at least roughly
    ``spark.sql.shuffle.partitions``.

    Null text is treated as empty. Rows with the same id (including null) and text tie: they get the same shard and
    adjacent slots. Empty input returns an empty result. Long texts are never split and only cost the memory needed
    to hold them.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed")
    spark = docs.sparkSession
    text = text_or_empty(text_column)
    size = F.octet_length(text).cast("long") + 1
    text_key = F.pmod(
        F.xxhash64(F.lit(seed), text), F.lit(KEY_UPPER_BOUND // KEYS_PER_TEXT)
    )
    sort_key = text_key * KEYS_PER_TEXT + F.pmod(
        F.xxhash64(id_column), F.lit(KEYS_PER_TEXT)
    )

    with scratch_scope(spark):
        sizes = materialize(
            docs.select(sort_key.alias("key"), size.alias("size")), "sizes"
        )
        total_bytes = sizes.selectExpr("coalesce(sum(size), 0)").first()[0]
        shard_splitters = find_splitters(
            sizes, num_shards, total_bytes, total_bytes / num_shards, tolerance
        )
        num_parts = max(
            math.ceil(total_bytes / part_bytes),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        part_splitters = find_splitters(
            sizes,
            num_parts,
            total_bytes,
            total_bytes / num_parts,
            PART_TOLERANCE,
            first_probes=2,
        )
    part_keys, unique_indices = np.unique(
        np.r_[shard_splitters.keys, part_splitters.keys], return_index=True
    )
    part_shards = shard_splitters.keys.searchsorted(part_keys, "right") - 1
    first_slots = (
        np.r_[shard_splitters.rows_below, part_splitters.rows_below][unique_indices]
        - shard_splitters.rows_below[part_shards]
    )

    key_column = unique_column_name("key", docs)
    part_column = unique_column_name("part", docs)
    keyed_docs = docs.withColumn(key_column, sort_key).withColumn(
        part_column, _binary_search_floor(part_keys, F.col(key_column))
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(part_column).orderBy(key_column, id_column)
        )
        - 1
    )
    output_columns = {
        "size": size,
        "shard": constant_array(part_shards)[F.col(part_column)].cast("int"),
        "slot": constant_array(first_slots)[F.col(part_column)] + row_index,
    }
    return (
        keyed_docs.repartitionById(len(first_slots), part_column)
        .withColumns(output_columns)
        .drop(key_column, part_column)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory without another shuffle.

    Each shard gets a subdirectory. Reading its files in filename order yields the rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes: DataFrame,
    parts: int,
    total: int,
    largest: float,
    tolerance: float,
    first_probes: int = PROBES_PER_SPLITTER,
) -> Splitters:
    """Split a table of ``key`` and ``size``, summing to ``total`` bytes, into ``parts`` ranges of nearly equal size.

    Groups of duplicate texts of up to ``largest`` bytes are never split. The first pass uses ``first_probes`` probes
    per range.
    """
    if not total:
        return Splitters(np.zeros(parts, np.int64), np.zeros(parts, np.int64))
    targets = np.arange(parts) * (total / parts)
    probes = np.unique(
        [
            0,
            KEY_UPPER_BOUND,
            *_probes_between(0, KEY_UPPER_BOUND - 1, parts * first_probes),
        ]
    )
    while True:
        histogram = _compute_histogram(sizes, probes)
        bytes_below = np.concatenate([[0], np.cumsum(histogram["bytes"])])
        bins = bytes_below.searchsorted(targets, "right") - 1
        nearest = bins + (bytes_below[bins + 1] - targets < targets - bytes_below[bins])

        low = histogram["low"][bins]
        high = histogram["high"][bins]
        text_start = low - low % KEYS_PER_TEXT
        text_end = low - low % KEYS_PER_TEXT + KEYS_PER_TEXT
        is_single_group = (
            (probes[bins] <= text_start)
            & (high < text_end)
            & (text_end <= probes[bins + 1])
        )
        is_unsplittable = is_single_group & (histogram["bytes"][bins] <= largest)
        converged = (
            (np.abs(bytes_below[nearest] - targets) <= tolerance * total / parts)
            | (low == high)
            | is_unsplittable
        )
        if converged.all():
            return Splitters(
                np.r_[0, probes[nearest[1:]]],
                np.r_[0, np.cumsum(histogram["rows"])][nearest],
            )
        ranges_to_refine = set(
            zip(low[~converged].tolist(), high[~converged].tolist(), strict=True)
        )
        new_probes = [
            probe
            for bounds in ranges_to_refine
            for probe in _probes_between(*bounds, PROBES_PER_SPLITTER)
        ]
        probes = np.unique(
            [0, KEY_UPPER_BOUND, *probes[bins], *probes[bins + 1], *new_probes]
        )


def _compute_histogram(sizes: DataFrame, probes: np.ndarray) -> dict[str, np.ndarray]:
    """Return the byte count, row count, and minimum and maximum key of each bin between adjacent probes."""
    aggregations = {
        "bytes": "sum(size)",
        "rows": "count(*)",
        "low": "min(key)",
        "high": "max(key)",
    }
    bin_stats = aggregate_by(
        sizes.withColumn("cell", _binary_search_floor(probes, F.col("key"))),
        ["cell"],
        **aggregations,
    ).toArrow()
    histogram = {name: np.zeros(len(probes) - 1, np.int64) for name in aggregations}
    for name, values in histogram.items():
        values[bin_stats["cell"].to_numpy()] = bin_stats[name].to_numpy()
    return histogram


def _probes_between(low: int, high: int, count: int) -> list[int]:
    """Return evenly spaced keys in ``(low, high]``, aligned to text hash boundaries if the range spans several."""
    unit = 1 if low // KEYS_PER_TEXT == high // KEYS_PER_TEXT else KEYS_PER_TEXT
    first, last = low // unit + 1, high // unit
    return [
        (first + (last - first) * step // (count - 1)) * unit for step in range(count)
    ]


def _binary_search_floor(bounds: Sequence[int], key: Column) -> Column:
    """Binary search the ascending ``bounds`` for the index of the last value less than or equal to ``key``."""
    bounds_array = constant_array(bounds)
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds_array, index + step) <= key, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)
