"""Checks on the daily files and on the tables loaded from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinbook.frames import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    with_columns,
    over,
    select_columns,
    aggregate_by,
)
from spinbook.functions.times import parse_day_key
from spinbook.sources.datasets import Dataset
from spinbook.sources.json_records import (
    allow_duplicate_keys,
    flatten_with_file_date,
    parse_json_objects,
)
from spinbook.workspace import materialize

# How many levels of nested objects one job opens before checking whether any are left.
LEVELS_PER_JOB = 4


def check_freshness(
    listing: DataFrame, table: DataFrame, dataset: Dataset
) -> DataFrame:
    """The ``status`` of each day that has a file or stored rows: no_file, not_loaded, stale or current.

    A day is stale if its file changed after the first of its rows was loaded.
    """
    loads = aggregate_by(
        table,
        ["datafile_date"],
        loaded_time="min(processed_time)",
        table_rows="count(*)",
    )
    return select_columns(
        _get_listed_days(listing, dataset).join(loads, "datafile_date", "full"),
        "datafile_date",
        "modified_time",
        "loaded_time",
        table_rows="coalesce(table_rows, 0)",
        status="""CASE WHEN modified_time IS NULL THEN 'no_file' WHEN table_rows IS NULL THEN 'not_loaded'
                       WHEN modified_time > loaded_time THEN 'stale' ELSE 'current' END""",
    )


def reconcile(
    listing: DataFrame, lines: DataFrame, table: DataFrame, dataset: Dataset
) -> DataFrame:
    """Per listed file, how many of its records the table lacks and how many stored rows of its day it lacks.

    Rows are compared on all the dataset's columns, and repeats count. Both sides are tallied in one aggregation.
    """
    listed = _get_listed_days(listing, dataset).select("datafile_date")
    days = F.col("datafile_date").isin([row.datafile_date for row in listed.collect()])
    row = ["datafile_date", *dataset.columns]
    in_files = select_columns(
        flatten_with_file_date(lines, dataset).where(days),
        *row,
        origin="if(error IS NULL, 'file', 'bad')",
    )
    tallies = aggregate_by(
        in_files.unionByName(select_columns(table.where(days), *row, origin="'table'")),
        row,
        file_rows="count_if(origin = 'file')",
        bad_lines="count_if(origin = 'bad')",
        table_rows="count_if(origin = 'table')",
    )
    per_day = aggregate_by(
        tallies,
        ["datafile_date"],
        file_rows="sum(file_rows)",
        bad_lines="sum(bad_lines)",
        table_rows="sum(table_rows)",
        missing_rows="sum(greatest(file_rows - table_rows, 0))",
        extra_rows="sum(greatest(table_rows - file_rows, 0))",
    )
    return listed.join(per_day, "datafile_date", "left").fillna(0)


def compute_arrival_lags(table: DataFrame, time_column: str) -> DataFrame:
    """How many rows were filed ``lag_days`` after they happened, and the share that had come in by then."""
    days = aggregate_by(
        with_columns(table, day=f"CAST({time_column} AS DATE)"),
        ["datafile_date", "day"],
        rows="count(*)",
    )
    lags = with_columns(
        days, lag_days=F.datediff(parse_day_key(F.col("datafile_date")), "day")
    )
    lags = aggregate_by(lags, ["lag_days"], row_count="sum(rows)")
    so_far, in_all = (
        f"sum(row_count) {over(['lag_days IS NULL'], 'lag_days', frame)}"
        for frame in (CUMULATIVE_FRAME, UNBOUNDED_FRAME)
    )
    return with_columns(
        lags, complete_share=f"if(lag_days IS NULL, NULL, {so_far} / {in_all})"
    )


def count_login_anomalies(logins: DataFrame) -> DataFrame:
    """Per file, the login rows that distort cohort metrics. A row may count in several columns.

    ``later_install`` rows name an install day after the player's first. Of a player's rows for one login day, one
    in the earliest file is the original and the others are ``repeats``.
    """
    dated = with_columns(
        logins,
        login_day="CAST(login_date AS DATE)",
        install_day="CAST(install_date AS DATE)",
    )
    groups = aggregate_by(
        dated,
        ["id", "login_day", "install_day", "datafile_date"],
        n="count(*)",
        bad_revenue="count_if(revenue IS NULL OR revenue < 0)",
    )
    by_day = "login_day, datafile_date"
    groups = with_columns(
        groups,
        first_install=f"min(install_day) {over(['id'], by_day, UNBOUNDED_FRAME)}",
        has_original=f"NOT login_day <=> lag(login_day) {over(['id'], by_day)}",
    )
    return aggregate_by(
        groups,
        ["datafile_date"],
        row_count="sum(n)",
        incomplete="sum(if(id IS NULL OR login_day IS NULL OR install_day IS NULL, n, 0))",
        bad_revenue="sum(bad_revenue)",
        before_install="sum(if(login_day < install_day, n, 0))",
        later_install="sum(if(id IS NOT NULL AND install_day > first_install, n, 0))",
        repeats="sum(if(id IS NOT NULL AND login_day IS NOT NULL, n - int(has_original), 0))",
    )


def profile_json_paths(lines: DataFrame) -> DataFrame:
    """Per ``source``, JSON ``path`` and ``json_type``: how many lines hold it, and the first and last such file.

    Objects are followed to any depth, arrays are not. Lines of the same shape hold the same paths, so they are
    counted first and only one line of each shape is taken apart.
    """
    with allow_duplicate_keys(lines.sparkSession):
        members = _extract_members_by_shape(parse_json_objects(lines))
    return aggregate_by(
        members.where("path IS NOT NULL").drop("value").distinct(),
        ["source", "path", "json_type"],
        line_count="sum(lines)",
        first_file="min(first_file)",
        last_file="max(last_file)",
    )


def _extract_members_by_shape(objects: DataFrame) -> DataFrame:
    shapes = aggregate_by(
        with_columns(objects, shape="schema_of_variant(record)"),
        ["source", "shape"],
        lines="count(*)",
        first_file="min(file_name)",
        last_file="max(file_name)",
        value="first(record)",
    )
    members = with_columns(
        shapes,
        shape="sha2(shape, 256)",
        path="string(NULL)",
        json_type="'object'",
        is_closed="true",
    )
    while True:
        for _ in range(LEVELS_PER_JOB):
            members = _expand_objects(members)
        members = materialize(members, "json-members")
        if members.where("is_closed").isEmpty():
            return members


def _expand_objects(members: DataFrame) -> DataFrame:
    """Keep every row, and add the members of each object that ``is_closed`` yet."""
    children = (
        "if(is_closed, map_entries(CAST(value AS MAP<STRING, VARIANT>)), array())"
    )
    kinds = """CASE substring(schema_of_variant(child.value), 1, 4)
                   WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' WHEN 'STRI' THEN 'string'
                   WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""
    opened = with_columns(
        members.selectExpr("*", f"explode(array_append({children}, NULL)) AS child"),
        path="if(child IS NULL, path, concat_ws('.', path, child.key))",
        json_type=f"if(child IS NULL, json_type, {kinds})",
        value="child.value",
    )
    return with_columns(
        opened, is_closed="child IS NOT NULL AND json_type = 'object'"
    ).drop("child")


def _get_listed_days(listing: DataFrame, dataset: Dataset) -> DataFrame:
    days = select_columns(
        listing, "modified_time", datafile_date=dataset.day_of(F.col("file_name"))
    )
    return days.where("datafile_date IS NOT NULL")
