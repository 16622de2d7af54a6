from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from spinbook.llm.language import fit_language_model, save_language_model
from spinbook.session import temporary_setting
from spinbook.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_row_counts,
    create_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    lang_source_pairs = [
        (rng.choice(["en", "de"]), rng.choice(["a", "b", "b", None]))
        for _ in range(120)
    ]
    clean_rows = [
        (n, generate_text(rng, 150, lang), lang, source)
        for n, (lang, source) in enumerate(lang_source_pairs)
    ]
    clean_rows += [
        (None, generate_text(rng, 90), None, "a"),
        (120, generate_text(rng, 3000), "en", "a"),
    ]
    non_alphabetic_rows = [
        (200, None, "en", "a"),
        (201, "", None, None),
        (202, "1 2 3 4 5 6 7 8 9 10 11", "en", "a"),
    ]
    # Deliberately corrupted text.
    low_quality_rows = [
        (300 + n, generate_text(rng, 150).replace(" ", " | "), "en", "b")
        for n in range(10)
    ]
    low_quality_rows += [
        (320, "thing thing", "en", "a"),
        (321, "the thing in the inn " * 30, "en", "a"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (400, *clean_rows[1][1:]),
        (401, clean_rows[2][1] + " more", *clean_rows[2][2:]),
    ]
    create_df(
        spark,
        [(n, 1) for n in range(60)] + [(None, 1), (300, 0), (301, None)],
        LABEL_SCHEMA,
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = create_df(
        spark,
        clean_rows + non_alphabetic_rows + low_quality_rows + duplicate_rows,
        DOCUMENT_SCHEMA,
    )
    docs_df = with_conflicting_columns(docs_df, "score", "kept", "size", "document")

    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path)), name))
    (
        _,
        language_filtered_df,
        quality_filtered_df,
        deduplicated_df,
        mixed_df,
        packed_df,
    ) = results
    assert (
        language_filtered_df.columns
        == quality_filtered_df.columns
        == deduplicated_df.columns
        == mixed_df.columns
        == docs_df.columns
    )
    for result_df, expected in (
        (language_filtered_df, clean_rows + low_quality_rows + duplicate_rows),
        (quality_filtered_df, clean_rows + duplicate_rows),
        (deduplicated_df, clean_rows),
    ):
        assert collect_row_counts(result_df) == Counter(
            (*row, *["mine"] * 4) for row in expected
        )

    sampled_counts = collect_row_counts(mixed_df)
    assert set(sampled_counts) <= set(collect_row_counts(deduplicated_df)) and set(
        sampled_counts.values()
    ) == {1, 2}
    total_words = sum(
        len(split_words(row[1])) * count for row, count in sampled_counts.items()
    )
    assert (
        abs(total_words - 1.5 * sum(len(split_words(row[1])) for row in clean_rows))
        <= 1500 + 75 + 75
    )
    assert collect_row_counts(
        packed_df.where("piece = 0").select("doc_id")
    ) == collect_row_counts(mixed_df.select("doc_id"))
    assert (
        max(
            collect_row_counts(
                packed_df.select("sequence_id", "doc_id", "piece")
            ).values()
        )
        == 1
    )


def test_handles_empty_corpus(spark, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.fixture
def alone(spark, tmp_path):
    """Return a single-stage runner whose input includes null, empty and very long texts, a duplicate row, a tie and a null ID."""
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(rng, 60_000)),
        *[(4, generate_text(rng, 60))] * 2,
        (5, duplicate_text),
        (6, duplicate_text),
    ]
    rows += [
        (None, generate_text(rng, 60)),
        *((n, generate_text(rng, 60)) for n in range(10, 20)),
    ]
    docs_df = create_df(
        spark,
        [(*row, "en", "long" if row[0] == 3 else None) for row in rows],
        DOCUMENT_SCHEMA,
    )
    docs_df = with_conflicting_columns(docs_df, "score", "row", "copies", "ids")
    create_df(spark, [(n, 1) for n in (3, 10, 11)], LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    def run_stage(stage):
        result_df = stage(spark, docs_df, str(tmp_path))
        assert (
            stage is corpus_pipeline.pack_sequences
            or result_df.columns == docs_df.columns
        )
        return result_df.drop("text", "ids").collect()

    return run_stage


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_known_languages, [3, 4, 4, 5, 6]),
        (corpus_pipeline.keep_good_quality, [3, 4, 4, 5, 6]),
        (corpus_pipeline.keep_one_per_group, [1, 2, 3, 4, 5]),
    ],
    ids=["language", "quality", "duplicates"],
)
def test_filter_stage_handles_edge_case_rows(alone, stage, kept):
    assert Counter(row.doc_id for row in alone(stage)) == Counter(
        [*kept, None, *range(10, 20)]
    )


def test_mixing_stage_handles_edge_case_rows(alone):
    sampled_counts = Counter(
        row.doc_id for row in alone(corpus_pipeline.mix_to_targets)
    )
    assert sampled_counts == Counter([3, *[4, 4, 5, 6, None, *range(10, 20)] * 2])


def test_packing_stage_handles_edge_case_rows(alone):
    rows = alone(corpus_pipeline.pack_sequences)
    assert Counter(row.doc_id for row in rows if not row.piece) == Counter(
        [1, 2, 3, 4, 4, 5, 6, None, *range(10, 20)]
    )
    assert [row.length for row in rows if row.doc_id in (1, 2)] == [1, 1]
    assert len({row.sequence_id for row in rows if row.doc_id == 4}) == 2
    assert sum(row.length for row in rows if row.doc_id == 3) > 60_000
    assert max(row.offset + row.length for row in rows) == 2048


def test_unlabelled_corpus_is_kept_with_warning_or_filtered_by_saved_model(
    spark, tmp_path, caplog
):
    rng = random.Random(3)
    docs_df = create_df(
        spark,
        [(1, generate_text(rng, 50, "de")), (2, "漢字かな"), (3, "123"), (4, None)],
        DOCUMENT_SCHEMA,
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    ) == [1, 2]
    assert "No language labels" in caplog.text

    labelled_rows = [
        (n, generate_text(rng, 50, lang), lang)
        for n, lang in enumerate(["en", "de", "ru"] * 10)
    ]
    save_language_model(
        spark,
        fit_language_model(create_df(spark, labelled_rows, DOCUMENT_SCHEMA)),
        f"{tmp_path}/model.json",
    )
    with temporary_setting(
        spark, corpus_pipeline.LANGUAGE_MODEL_SETTING, f"{tmp_path}/model.json"
    ):
        assert [
            row.doc_id
            for row in corpus_pipeline.keep_known_languages(
                spark, docs_df, ""
            ).collect()
        ] == [1]
