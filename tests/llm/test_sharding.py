from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spinbook.llm.sharding import (
    KEYS_PER_TEXT,
    assign_shards,
    find_splitters,
    write_shards,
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
)


def assert_balanced_and_gapless(rows: list, num_shards: int) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        assert (
            row.size == len((row.text or "").encode()) + 1
            and 0 <= row.shard < num_shards
        )
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = shard_sizes.total() / num_shards
    assert all(
        abs(shard_sizes[n] - target_size)
        <= max(0.02 * target_size, *(row.size for row in rows))
        for n in range(num_shards)
    )


def test_splitters_meet_tolerance_on_skewed_keys(spark):
    keys = np.arange(5000) ** 3 * KEYS_PER_TEXT
    sizes_df = create_df(spark, [(int(key), 10) for key in keys], "key long, size long")
    splitters = find_splitters(
        sizes_df, parts=5, total=50_000, largest=10, tolerance=0.002
    )
    assert splitters.rows_below.tolist() == keys.searchsorted(splitters.keys).tolist()
    assert np.abs(splitters.rows_below - np.arange(5) * 1000).max() <= 2


def test_only_oversized_duplicate_groups_span_shards(spark, many_partitions):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(5, 20)) for _ in range(1000)] * 2
    texts += ["so very common " * 8] * 2000 + [generate_text(rng, 99)]
    sharded_df = assign_shards(create_documents_df(spark, texts), 3)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    rows = sharded_df.collect()
    assert_balanced_and_gapless(rows, 3)
    shard_count_by_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, count in shard_count_by_text.items() if count > 1] == [
        texts[2000]
    ]
    assert collect_row_counts(
        assign_shards(create_documents_df(spark, texts).repartition(5), 3)
    ) == Counter(map(tuple, rows))


def test_shards_and_slots_match_sort_based_reference_regardless_of_partition_count(
    spark, settings
):
    rng = random.Random(3)
    docs_df = create_documents_df(
        spark,
        [
            text
            for n in range(150)
            for text in [generate_text(rng, 20)] * (12 if n % 30 == 0 else 2)
        ],
    )
    sorted_df = docs_df.orderBy(
        F.expr(f"pmod(xxhash64(0, text), {1 << 42})"),
        F.expr(f"pmod(xxhash64(doc_id), {1 << 20})"),
    )
    groups = [
        list(rows) for _, rows in groupby(sorted_df.collect(), key=lambda row: row.text)
    ]
    cumulative_sizes = np.cumsum(
        [0, *(len(rows) * (len(rows[0].text) + 1) for rows in groups)]
    )
    boundaries = [
        np.abs(cumulative_sizes - cumulative_sizes[-1] * n / 8).argmin()
        for n in range(9)
    ]
    shards = (
        chain.from_iterable(groups[start:end]) for start, end in pairwise(boundaries)
    )
    expected = Counter(
        (row.doc_id, shard, slot)
        for shard, rows in enumerate(shards)
        for slot, row in enumerate(rows)
    )

    for num_partitions in ("4", "200"):
        settings("spark.sql.shuffle.partitions", num_partitions)
        assert (
            collect_row_counts(
                assign_shards(docs_df, 8).select("doc_id", "shard", "slot")
            )
            == expected
        )


def test_written_shards_contain_all_texts_in_slot_order(
    spark, many_partitions, tmp_path
):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 40) for _ in range(300))]
    write_shards(
        assign_shards(create_documents_df(spark, texts), 2), str(tmp_path / "shards")
    )
    written_texts = {}
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        rows = [
            row
            for part_file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.ParquetFile(part_file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_texts |= {row["doc_id"]: row["text"] for row in rows}
    assert written_texts == dict(enumerate(texts))


def test_handles_oversized_text_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark,
):
    rows = [(1, "same")] * 50 + [(None, None), (None, ""), (2, "long " * 400_000)]
    sharded_rows = assign_shards(
        with_conflicting_columns(
            create_df(spark, rows, DOCUMENT_SCHEMA), "key", "part", "slot", "size"
        ),
        8,
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.key, row.part) for row in sharded_rows
    ) == Counter((*row, "mine", "mine") for row in rows)
    assert_balanced_and_gapless(sharded_rows, 8)
    assert assign_shards(create_documents_df(spark, []), 8).collect() == []
