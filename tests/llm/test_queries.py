"""Test the operators with their production settings on the full sample tables."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spinbook.llm import queries, queries_sql
from tests.llm.corpus import collect_row_counts, split_words
from tests.llm.test_mixing import compute_reference_targets
from tests.llm.test_quality import plain_measures
from tests.llm.test_token_counts import count_reference_tokens

LICENSE_LINES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture
def run(spark, data_dir):
    """Return a function that runs a query, checks its leading columns and returns its sorted rows."""

    def run_query(query, schema_prefix: str) -> list:
        result_df = query(spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
        return sorted(result_df.collect(), key=lambda row: row[:2])

    return run_query


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS_SQL),
        (queries.collocations, queries_sql.COLLOCATIONS_SQL),
    ],
    ids=["url_verdicts", "similar_documents", "collocations"],
)
def test_matches_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = connection.sql(sql)
        result_df = query(spark, data_dir)
        assert result_df.columns == list(expected.columns) and collect_row_counts(
            result_df
        ) == Counter(expected.fetchall())


def test_token_counts_match_reference_tokenizer(run, docs):
    rows = run(
        queries.token_counts,
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    )
    expected_counts = count_reference_tokens(
        queries.COUNTING_TOKENIZER, [doc["text"] for doc in docs]
    )
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (count, count > 1024) for count in expected_counts
    ]


def test_nearest_vectors_meet_recall_threshold(run, data_dir):
    rows = run(
        queries.nearest_vectors,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    exact_neighbours = {
        (ids[query_index], neighbour_id)
        for query_index in np.flatnonzero(ids % 100 == 0)
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - vectors[query_index], axis=1))[1:11]
        ]
    }
    assert len(rows) == len(exact_neighbours) and len(
        exact_neighbours & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(exact_neighbours)


def test_quality_verdicts_agree_with_labels(run, docs, data_dir):
    rows = run(
        queries.quality_verdicts,
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint",
    )
    assert [tuple(row)[1:7] for row in rows] == [
        plain_measures(doc["text"]) for doc in docs
    ]
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
    )


def test_source_mix_matches_targets_within_tolerance(run, docs):
    rows = run(
        queries.source_mix,
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    )
    assert [row.size for row in rows] == [len(split_words(doc["text"])) for doc in docs]
    source_sizes = {row.source: row.source_size for row in rows}
    weights = {
        source: (3, 1, 2)[index % 3]
        for index, source in enumerate(sorted(source_sizes))
    }
    for source, target in compute_reference_targets(
        source_sizes, weights, 1.5, 2
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_packed_pieces_match_reference_token_ids_and_are_contiguous(run, docs):
    piece_schema = (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )
    rows = run(
        queries.packed_pieces, f"{piece_schema}, sequence_id bigint, offset bigint"
    )
    expected = []
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    for doc in docs:
        token_ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(token_ids, range(2048, len(token_ids), 2048)))
        expected += [
            (doc["doc_id"], n, 2048 * n, len(piece), zlib.crc32(piece))
            for n, piece in pieces
        ]
    assert [tuple(row)[:5] for row in rows] == expected

    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 2048 + 1
    )


def test_detects_all_license_lines_and_ignores_unrelated_documents(run, docs):
    for doc, row in zip(
        docs,
        run(queries.license_matches, "doc_id bigint, licenses array<string>"),
        strict=True,
    ):
        assert {
            license_id
            for line, license_id in LICENSE_LINES.items()
            if line in doc["text"]
        } <= set(row.licenses)
        assert not row.licenses or any(
            word in doc["text"].lower() for word in ("license", "reserved")
        )


def test_predicts_language_of_held_out_documents(run, docs):
    rows = run(
        queries.language_predictions,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1 for doc in docs
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for doc, row in zip(docs, rows, strict=True)
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_byte_shards_are_balanced_and_preserve_all_texts(run, docs):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    rows = run(queries.byte_shards, schema)
    texts = [doc["text"].encode() for doc in docs]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    target_size = sum(row.size for row in rows) / 8
    max_doc_size = max(row.size for row in rows)
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max_doc_size


def test_held_out_labels_do_not_leak_into_quality_scores(
    spark, run, docs, data_dir, tmp_path
):
    rows = run(
        queries.quality_scores,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs
    ]
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )

    flipped_labels = labels | {
        row.doc_id: 1 - labels[row.doc_id] for row in held_out_rows
    }
    pq.write_table(
        pa.table(
            {"doc_id": list(flipped_labels), "quality": list(flipped_labels.values())}
        ),
        tmp_path / "labels.parquet",
    )
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    rerun_rows = sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in rows]
    )
