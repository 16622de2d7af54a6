"""Queries for loading and auditing the daily files.

The data directory stores an archive of the landing folder as a file listing and two tables of raw lines. Queries that
run a load restore the files and copy the stored tables to scratch space, so the data directory is never modified.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinbook.config import open_stores
from spinbook.frames import (
    select_columns,
    create_small_dataframe,
    union_with_label,
    aggregate_by,
)
from spinbook.functions.times import list_day_keys
from spinbook.jobs import daily_load
from spinbook.jobs import logins as login_jobs
from spinbook.jobs.awards import (
    STORED_AWARDS_SCHEMA,
    compute_awards_from_table,
    write_awards,
)
from spinbook.jobs.export import export_tables
from spinbook.operators import awards, load_audit
from spinbook.sources import landing
from spinbook.sources.database import session_database
from spinbook.sources.datasets import LOGINS, SPINS, Dataset
from spinbook.sources.day_table import DayStore, DayTable, read_stored
from spinbook.sources.json_records import flatten_with_file_date
from spinbook.sources.tables import read_table
from spinbook.workspace import materialize, run_concurrently, scratch_path

FIRST_DAY = date(2024, 3, 1)
LAST_DAY = date(2024, 3, 13)

DATASETS = (SPINS, LOGINS)
LINE_TABLES = {SPINS.name: "spin_lines", LOGINS.name: "login_lines"}
TIME_COLUMNS = {SPINS.name: "event_time", LOGINS.name: "login_date"}
AMOUNT_COLUMNS = {SPINS.name: "play_win", LOGINS.name: "revenue"}


def flatten_spin_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested spin records into typed columns, with the file date and any parse error."""
    return _read_flattened(spark, data_dir, SPINS)


def flatten_login_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten login records into typed columns, with the file date and any parse error."""
    return _read_flattened(spark, data_dir, LOGINS)


def daily_load_spins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spin table after loading the files for 1 to 13 March 2024."""
    return _load_and_read(spark, data_dir, SPINS).drop("processed_time")


def daily_load_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login table after loading the files for 1 to 13 March 2024."""
    return _load_and_read(spark, data_dir, LOGINS).drop("processed_time")


def load_configured_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all configured tables for 1 to 13 March 2024 and return the load status of each day."""
    with restored_tables(spark, data_dir, DATASETS) as tables:
        return daily_load.load_tables(
            spark, tables, None, FIRST_DAY, LAST_DAY, scratch_path(spark, "quarantine")
        )


def load_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 1 to 13 March 2024 into new database tables twice and return the resulting daily totals."""
    stores = open_stores(
        spark,
        _build_scratch_config(spark, DATASETS)
        | {"database": asdict(session_database(spark))},
    )

    def load_twice(store: DayStore) -> None:
        _restore_files(spark, data_dir, store.dataset)
        for _ in range(2):
            daily_load.load_days(spark, store, list_day_keys(FIRST_DAY, LAST_DAY))

    run_concurrently(spark, *(partial(load_twice, store) for store in stores))
    return _compute_daily_totals({store.dataset.name: store.read() for store in stores})


def reload_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new and modified files into both tables and report the action taken for each day."""
    listing = read_table(spark, data_dir, "landing_files")
    with restored_tables(spark, data_dir, DATASETS) as tables:
        reports = run_concurrently(
            spark,
            *(partial(daily_load.catch_up, spark, table, listing) for table in tables),
        )
    outcomes = create_small_dataframe(
        spark,
        (asdict(outcome) for report in reports for outcome in report),
        daily_load.OUTCOME_SCHEMA,
    )
    totals = _compute_daily_totals(
        {
            table.dataset.name: read_stored(spark, table.dataset, table.location)
            for table in tables
        }
    )
    return select_columns(
        outcomes.join(totals, ["table_name", "datafile_date"], "left"),
        "table_name",
        "datafile_date",
        action="status",
        rows_after="coalesce(row_count, 0)",
        amount_after="coalesce(amount, 0)",
    )


def files_to_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spin files, write the recomputed awards, and return the change in each player's award."""
    previous_awards = awards.compute_rounded_awards(
        awards.find_best_sessions(read_table(spark, data_dir, SPINS.name))
    )
    updated_awards = materialize(
        awards.compute_rounded_awards(
            awards.find_best_sessions(_load_and_read(spark, data_dir, SPINS))
        ),
        "awards",
    )
    write_awards(updated_awards, scratch_path(spark, "award-files"))
    return awards.compute_award_changes(previous_awards, updated_awards)


def awards_from_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spin files, run the awards job using only the table's location, and read back its report."""
    report_path = scratch_path(spark, "award-report")
    compute_awards_from_table(spark, _run_load(spark, data_dir, SPINS), report_path)
    return spark.read.schema(STORED_AWARDS_SCHEMA).csv(report_path, header=True)


def export_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both tables as plain Parquet, load the files, export again, and read back the exported rows."""
    export_path = scratch_path(spark, "export")
    with restored_tables(spark, data_dir, DATASETS) as tables:
        locations = {table.dataset: table.location for table in tables}
        days = list_day_keys(FIRST_DAY, LAST_DAY)
        export_tables(spark, locations, export_path)
        quarantine_path = scratch_path(spark, "quarantine")
        run_concurrently(
            spark,
            *(
                partial(daily_load.load_days, spark, table, days, quarantine_path)
                for table in tables
            ),
        )
        export_tables(spark, locations, export_path)
    exported_tables = {
        dataset.name: spark.read.parquet(f"{export_path}/{dataset.name}")
        for dataset in DATASETS
    }
    return union_with_label("table_name", exported_tables).drop("processed_time")


def cohort_refresh_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cohort report, refresh it after loading the login files, and return each cohort's old and new metrics."""
    report_table = login_jobs.get_cohort_report_table(
        spark, scratch_path(spark, "cohort-report")
    )
    loaded_logins, _ = run_concurrently(
        spark,
        lambda: _load_and_read(spark, data_dir, LOGINS),
        lambda: login_jobs.refresh_cohort_report(
            report_table, read_table(spark, data_dir, LOGINS.name)
        ),
    )
    previous_report = report_table.read().toDF(
        "cohort", "previous_retention_D3", "previous_ARPI_D7"
    )
    login_jobs.refresh_cohort_report(report_table, loaded_logins)
    updated_report = report_table.read()
    return updated_report.join(
        previous_report,
        updated_report.install_date.eqNullSafe(previous_report.cohort),
        "left",
    ).drop("cohort")


def merge_login_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored logins by player and login day, then upsert the valid records from the login files."""
    table = login_jobs.get_login_day_table(spark, scratch_path(spark, "login-days"))
    login_jobs.merge_logins(
        table, read_table(spark, data_dir, LOGINS.name), from_files=False
    )
    valid_records = _read_flattened(spark, data_dir, LOGINS).where(
        "datafile_date IS NOT NULL AND error IS NULL"
    )
    login_jobs.merge_logins(table, valid_records, from_files=True)
    return table.read()


def stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per table and day, whether the file is missing, not yet loaded or modified since it was loaded."""
    listing = read_table(spark, data_dir, "landing_files")
    reports = {
        d.name: load_audit.check_freshness(
            listing, read_table(spark, data_dir, d.name), d
        )
        for d in DATASETS
    }
    return union_with_label("table_name", reports)


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily file with that day's stored rows, counting the records missing from either side."""
    listing = read_table(spark, data_dir, "landing_files")

    def reconcile_dataset(dataset: Dataset) -> DataFrame:
        lines = read_table(spark, data_dir, LINE_TABLES[dataset.name])
        return load_audit.reconcile(
            listing, lines, read_table(spark, data_dir, dataset.name), dataset
        )

    return union_with_label(
        "table_name", {dataset.name: reconcile_dataset(dataset) for dataset in DATASETS}
    )


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types in the raw files to detect schema drift."""
    lines_by_source = {
        name: read_table(spark, data_dir, name) for name in LINE_TABLES.values()
    }
    return load_audit.profile_json_paths(union_with_label("source", lines_by_source))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between event date and file date, to show when a day's data is complete."""
    lags = {
        name: load_audit.compute_arrival_lags(
            read_table(spark, data_dir, name), time_column
        )
        for name, time_column in TIME_COLUMNS.items()
    }
    return union_with_label("table_name", lags)


def login_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the login rows in each loaded file that are incomplete, duplicated or inconsistent with the install date."""
    return load_audit.count_login_anomalies(read_table(spark, data_dir, LOGINS.name))


@contextmanager
def restored_tables(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset]
) -> Iterator[list[DayTable]]:
    """Yield scratch copies of the stored tables with their landing folders, dropping them from the catalog on exit."""
    tables = open_stores(spark, _build_scratch_config(spark, datasets))

    def copy_rows(table: DayTable) -> None:
        table.append(
            read_table(spark, data_dir, table.dataset.name).hint(
                "rebalance", F.col("datafile_date")
            )
        )

    try:
        run_concurrently(
            spark,
            *(partial(copy_rows, table) for table in tables),
            *(partial(_restore_files, spark, data_dir, t.dataset) for t in tables),
        )
        yield tables
    finally:
        for table in tables:
            spark.sql(f"DROP VIEW {table.name}")
            spark.sql(f"DROP TABLE {table.name}_loads")


def _build_scratch_config(spark: SparkSession, datasets: Sequence[Dataset]) -> dict:
    return {
        "warehouse": scratch_path(spark, "warehouse"),
        "table_prefix": f"scratch_{uuid.uuid4().hex[:12]}_",
        "tables": {
            dataset.name: {"folder": scratch_path(spark, "landing")}
            for dataset in datasets
        },
    }


def _restore_files(spark: SparkSession, data_dir: str, dataset: Dataset) -> None:
    lines = read_table(spark, data_dir, LINE_TABLES[dataset.name])
    landing.restore(
        lines, read_table(spark, data_dir, "landing_files"), dataset, dataset.folder
    )


def _run_load(spark: SparkSession, data_dir: str, dataset: Dataset) -> str:
    """Load the files into a copy of the stored table, and return its location."""
    with restored_tables(spark, data_dir, [dataset]) as (table,):
        daily_load.load_days(
            spark,
            table,
            list_day_keys(FIRST_DAY, LAST_DAY),
            scratch_path(spark, "quarantine"),
        )
    return table.location


def _load_and_read(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return read_stored(spark, dataset, _run_load(spark, data_dir, dataset))


def _read_flattened(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    lines = read_table(spark, data_dir, LINE_TABLES[dataset.name])
    return flatten_with_file_date(lines, dataset).drop("file_name", "raw_line")


def _compute_daily_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        amount_expr = f"CAST(coalesce(sum({AMOUNT_COLUMNS[name]}), 0) AS DECIMAL(38,6))"
        return aggregate_by(
            df,
            ["datafile_date"],
            row_count="count(*)",
            players="count(DISTINCT id)",
            amount=amount_expr,
        )

    return union_with_label(
        "table_name", {name: aggregate_table(name, df) for name, df in tables.items()}
    )
