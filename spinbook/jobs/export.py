"""Export loaded tables as plain Parquet that downstream consumers can read without this library or a catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from spinbook.frames import create_small_dataframe
from spinbook.sources import files
from spinbook.sources.datasets import Dataset
from spinbook.sources.day_table import read_stored
from spinbook.workspace import run_concurrently

SUMMARY_SCHEMA = "table_name string, row_count bigint, columns array<struct<name: string, type: string>>"


def export_tables(
    spark: SparkSession,
    table_paths: Mapping[Dataset, str],
    output_path: str,
    codec: str = "zstd",
) -> None:
    """Write a snapshot of each stored table to ``<output_path>/<table name>``, overwriting any previous export.

    The output is unpartitioned, since partition type inference would read the day key as a number. There is no
    shuffle, so rows stay clustered by day for data skipping. ``<output_path>/summary`` is written last and has one
    JSON line per table, with the row count and schema read back from the exported files.
    """
    files.require_disjoint_paths(spark, output_path, list(table_paths.values()))

    def export_table(dataset: Dataset, table_path: str) -> dict:
        export_path = f"{output_path}/{dataset.name}"
        files.replace_output(
            read_stored(spark, dataset, table_path),
            export_path,
            "export",
            compression=codec,
        )
        exported_df = spark.read.parquet(export_path)
        columns = [
            {"name": name, "type": data_type} for name, data_type in exported_df.dtypes
        ]
        return {
            "table_name": dataset.name,
            "row_count": exported_df.count(),
            "columns": columns,
        }

    summaries = run_concurrently(
        spark, *(partial(export_table, *table) for table in table_paths.items())
    )
    summary_df = create_small_dataframe(spark, summaries, SUMMARY_SCHEMA).coalesce(1)
    files.replace_output(summary_df, f"{output_path}/summary", "export-summary", "json")
