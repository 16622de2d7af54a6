from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spinbook.llm.packing import (
    TOKEN_ID_DTYPE,
    WordEncoder,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from spinbook.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    get_tokenizer_path,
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

CHUNK_SCHEMA = "doc_id long, piece int, length long"


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_selects_best_fit_bin(capacity):
    rng = random.Random(capacity)
    lengths = [rng.randint(1, capacity) for _ in range(500)]
    remaining_capacities = []
    for length, bin_index, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        if all(remaining < length for remaining in remaining_capacities):
            remaining_capacities.append(capacity)
        assert (
            remaining_capacities[bin_index]
            == min(
                remaining for remaining in remaining_capacities if remaining >= length
            )
            == capacity - offset
        )
        remaining_capacities[bin_index] -= length


def test_word_encoder_matches_tokenizers_library_on_random_fragments():
    rng = random.Random(3)
    path = get_tokenizer_path(PACKING_TOKENIZER)
    fragments = [
        *" \n\u00a0\u3000aZst'1.,;:!?<|é漢\u0301\u0338",
        " the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    encoded = WordEncoder(Path(path).read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in encoded] == [encoding.ids for encoding in expected]


@pytest.mark.parametrize(
    ("name", "by_word"), [(PACKING_TOKENIZER, True), (COUNTING_TOKENIZER, False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(rng, 20_000, "de"),
        *(generate_text(rng, n % 30) for n in range(200)),
    ]
    chunks_df = tokenize_and_split(
        create_documents_df(spark, texts),
        get_tokenizer_path(name),
        capacity=64,
        end_id=7,
        by_word=by_word,
    )
    packed_df = pack_pieces(chunks_df, capacity=64, group_pieces=400)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64
    assert (
        get_executed_plan(assemble_sequences(packed_df)).count("Exchange")
        == get_executed_plan(packed_df).count("Exchange")
        == 2
    )

    token_ids_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(token_ids_by_doc[row.doc_id]) == 64 * row.piece
        token_ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert list(token_ids_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]


def test_grouped_packing_uses_near_optimal_sequence_count(spark):
    rng = random.Random(2)
    lengths = [min(int(rng.lognormvariate(5.5, 1)) + 1, 2048) for _ in range(10_000)]
    packed_df = pack_pieces(
        create_df(
            spark, [(n, 0, length) for n, length in enumerate(lengths)], CHUNK_SCHEMA
        ),
        group_pieces=2500,
    )
    assert packed_df.select("sequence_id").distinct().count() <= sum(lengths) / 2048 + 8


def test_groups_match_best_fit_decreasing_and_separate_duplicates_regardless_of_partitioning(
    spark,
):
    rng = random.Random(4)
    rows = [(n, 0, rng.randint(1, 60)) for n in range(500)]
    chunks_df = create_df(spark, rows + rows[:200] + [(None, 0, 9)] * 700, CHUNK_SCHEMA)
    input_dfs = (chunks_df, chunks_df.repartition(7))
    packed_counts, repartitioned_counts = (
        collect_row_counts(pack_pieces(df, 100, group_pieces=200, copies_apart=True))
        for df in input_dfs
    )
    assert (
        packed_counts == repartitioned_counts
        and packed_counts.total()
        == len(
            {(doc_id, sequence_id) for doc_id, _, _, sequence_id, *_ in packed_counts}
        )
        == 1400
    )

    for group in range(7):
        group_rows = sorted(
            (row for row in packed_counts if row[-1] == group),
            key=lambda row: (-row[2], row[0] is None, row),
        )
        copy_counts = Counter()
        capacities_by_copy = defaultdict(list)
        expected = Counter()
        for doc_id, _, length, *_ in group_rows:
            copy_counts[doc_id] += 1
            remaining_capacities = capacities_by_copy[copy_counts[doc_id]]
            remaining_capacities += [100] * (
                max(remaining_capacities, default=0) < length
            )
            best_fit_capacity = min(
                remaining for remaining in remaining_capacities if remaining >= length
            )
            remaining_capacities[
                remaining_capacities.index(best_fit_capacity)
            ] -= length
            expected[doc_id, 100 - best_fit_capacity] += 1
        assert (
            Counter((row[0], row[4]) for row in group_rows) == expected
            and 0 < len(group_rows) < 500
        )


def test_handles_duplicate_rows_null_ids_invalid_lengths_conflicting_columns_and_empty_input(
    spark,
):
    path = get_tokenizer_path(PACKING_TOKENIZER)
    docs_df = with_conflicting_columns(
        create_df(spark, [(1, "a b"), (1, "a b"), (None, None)], DOCUMENT_SCHEMA),
        "ids",
        "id",
        "length",
    )
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_and_split(docs_df, path, by_word=True), "offset", "serial", "group"
        )
    )
    assert collect_row_counts(
        packed_df.select("doc_id", "length", "sequence_id", "offset", "serial")
    ) == {
        (1, 3, 0, 0, "mine"): 1,
        (1, 3, 0, 3, "mine"): 1,
        (None, 1, 0, 6, "mine"): 1,
    }
    invalid_length_df = pack_pieces(
        create_df(spark, [(1, 0, None), (2, 0, 0), (3, 0, 2049)], CHUNK_SCHEMA)
    )
    assert collect_row_counts(invalid_length_df.select("sequence_id", "offset")) == {
        (None, None): 3
    }
    assert (
        pack_pieces(tokenize_and_split(create_documents_df(spark, []), path)).collect()
        == []
    )
