"""Test keyed tables, scratch storage and output overwrites."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from spinbook import workspace
from spinbook.frames import create_small_dataframe
from spinbook.sources import files
from spinbook.sources.keyed_table import KeyedTable, Version
from spinbook.sources.maxima_table import MaxValueTable

SCHEMA = "key string, value int"


def upsert(table: KeyedTable, changes: dict, version: Version | None = None) -> None:
    df = create_small_dataframe(
        table.spark,
        [{"key": key, "value": value} for key, value in changes.items()],
        SCHEMA,
    )
    table.upsert(df, version, delete_where="value IS NULL")


def test_upserts_survive_compaction_and_old_versions_are_pruned(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_folders=2)
    assert table.read().isEmpty()
    expected = {}
    for changes in [
        {"a": 1, None: 2, "x": None},
        {"a": None, "b": 3},
        {None: 4},
        {"a": 5},
        {"b": None},
        {},
    ]:
        upsert(table, changes)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(table.read().collect()) == expected
    assert [int(name) for name in files.list_names(spark, str(tmp_path))] == [
        2,
        3,
        4,
        5,
    ]


def test_small_upserts_and_lookups_avoid_full_table_rewrites_and_scans(
    spark, tmp_path, capsys
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_folders=2)
    table.upsert(spark.range(100_000).selectExpr("string(id) AS key", "id AS value"))
    for n in range(5):
        upsert(table, {str(n): None, "7": n})
    assert (
        max(
            spark.read.parquet(str(folder)).count()
            for folder in sorted(tmp_path.iterdir())[1:]
        )
        <= 6
    )
    assert table.read().count() == 99_995

    matched_df = table.read(
        matching=spark.sql("SELECT explode(array('0', '7', '8')) AS key")
    )
    assert dict(matched_df.collect()) == {"7": 4, "8": 8}
    matched_df.explain("formatted")
    assert "GreaterThanOrEqual(_bucket" in capsys.readouterr().out
    assert (
        table.read(
            matching=spark.range(100, 600).selectExpr("string(id) AS key")
        ).count()
        == 500
    )


def test_uncommitted_version_is_ignored_then_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    upsert(table, {"a": 1})
    upsert(table, {"a": 2, "b": 2})
    (tmp_path / "0000000001" / "_commit.json").unlink()
    assert dict(table.read().collect()) == {"a": 1}
    upsert(table, {"a": 3})
    assert dict(table.read().collect()) == {"a": 3}


def test_versioned_upserts_are_idempotent_ordered_and_single_writer(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    upsert(table, {"a": 1}, Version("first", 0))
    upsert(table, {"a": 2}, Version("first", 0))
    with pytest.raises(ValueError, match="expects version 1"):
        upsert(table, {"a": 3}, Version("first", 5))
    for version in (Version("second", 0), Version("second", 1), None):
        with pytest.raises(ValueError, match="another writer"):
            upsert(table, {"a": 4}, version)
    assert dict(table.read().collect()) == {"a": 1}


def test_max_value_table_writes_only_increases_and_supports_compaction(spark, tmp_path):
    def merge(updates: list[tuple], buckets: int) -> MaxValueTable:
        table = MaxValueTable(spark, f"{tmp_path}/table", SCHEMA, buckets)
        table.merge(
            create_small_dataframe(
                spark, [{"key": key, "value": value} for key, value in updates], SCHEMA
            )
        )
        return table

    assert merge([], buckets=3).read().isEmpty()
    merge([("a", 1), ("a", 2), ("b", -5), ("c", None), (None, 9)], buckets=3)
    table = merge([("a", 2), ("b", -4), ("d", 0)], buckets=99)
    assert dict(table.read().collect()) == {"a": 2, "b": -4, "d": 0}
    assert table.buckets == 3 and spark.read.parquet(table.path).count() == 4
    compacted_table = table.compacted(f"{tmp_path}/copy", buckets=2)
    assert sorted(spark.read.parquet(compacted_table.path).collect()) == [
        ("a", 2),
        ("b", -4),
        ("d", 0),
    ]
    with pytest.raises(FileExistsError):
        MaxValueTable(spark, str(tmp_path), SCHEMA)


def test_finds_last_numbered_file_without_listing_directory(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "pruned").mkdir()
    (tmp_path / "pruned" / f"{41:010d}").write_text("41")
    assert files.find_last_appended_number(spark, f"{tmp_path}/absent") == -1
    assert files.append_json(spark, f"{tmp_path}/pruned", lambda last: last + 1) == 42

    monkeypatch.setattr(
        files, "list_names", lambda *_: pytest.fail("The folder was listed")
    )
    for number in range(35):
        (tmp_path / f"{number:010d}").write_text("0")
        assert files.find_last_appended_number(spark, str(tmp_path)) == number


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = workspace.materialize(spark.range(3), "outside")
    with workspace.scratch_scope(spark):
        (scoped_df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3), "inside")
        )
        scratch_file = scoped_df.inputFiles()[0]
        assert workspace.get_shared_root(spark) in scratch_file
    assert not files.exists(spark, scratch_file)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    def make_fake_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        workspace.get_shared_root(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(make_fake_session({}))


@pytest.mark.parametrize(
    "entry",
    ["spins.csv", "book_id=1/feed.csv", "datafile_date=20240301/part-0", "part-00000"],
)
def test_replace_output_rejects_existing_feed_or_table(spark, tmp_path, entry):
    (tmp_path / entry).parent.mkdir(exist_ok=True)
    (tmp_path / entry).write_text("input")
    for invalid_path in (tmp_path, tmp_path / entry):
        with pytest.raises(FileExistsError, match="not part of an earlier output"):
            files.replace_output(spark.range(1), str(invalid_path), "numbers")
    assert (tmp_path / entry).read_text() == "input"


def test_replace_output_requires_same_kind_and_recovers_from_failed_write(
    spark, tmp_path
):
    path = str(tmp_path / "output")
    files.replace_output(spark.range(1), path, "numbers")
    with pytest.raises(FileExistsError):
        files.replace_output(spark.range(2), path, "awards")
    with pytest.raises((PySparkException, Py4JJavaError), match="lost task"):
        files.replace_output(
            spark.range(1).selectExpr("int(raise_error('lost task')) AS id"),
            path,
            "numbers",
        )
    files.replace_output(spark.range(3), path, "numbers")
    assert spark.read.parquet(path).count() == 3 and files.list_names(
        spark, str(tmp_path)
    ) == ["output"]


@pytest.mark.parametrize("output", ["feed", "feed/quotes", ".", "other/../feed"])
def test_replace_output_rejects_path_overlapping_input(spark, tmp_path, output):
    with pytest.raises(ValueError, match="overlaps"):
        files.replace_output(
            spark.range(1),
            f"{tmp_path}/{output}",
            "numbers",
            inputs=[f"file://{tmp_path}/feed"],
        )
    files.require_disjoint_paths(spark, f"{tmp_path}/feed-sorted", [f"{tmp_path}/feed"])
