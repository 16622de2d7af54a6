"""Read and write experiment exports as CSV with a header row."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from spinbook.frames import select_columns
from spinbook.sources import files
from spinbook.sources.quoted_csv import read_quoted_csv

# Maps each CSV header to its column name and type in the experiment table.
COLUMNS_BY_HEADER = {
    "PlayerId": ("player_id", "bigint"),
    "Group": ("ab_group", "string"),
    "PreferredGame": ("preferred_game", "string"),
    "Spins": ("spins", "bigint"),
    "MeanWager": ("mean_wager", "double"),
    "Spend": ("spend", "double"),
}

MAX_ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_experiment(players_df: DataFrame, path: str) -> None:
    """Write the export in small part files, since labels may span lines and most readers cannot split multiline CSV."""
    export_df = select_columns(
        players_df, **{header: name for header, (name, _) in COLUMNS_BY_HEADER.items()}
    )
    files.replace_output(
        export_df,
        path,
        "experiment",
        "csv",
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
        **_CSV_OPTIONS,
    )


def read_experiment(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read an export into the experiment table schema. Columns are matched by header name, in any order.

    Empty fields become null, but a quoted empty label stays an empty string. ``multi_line`` allows line breaks in
    quoted labels, at the cost of an extra pass to find record boundaries (see :mod:`spinbook.sources.quoted_csv`).
    """
    read_csv = (
        partial(read_quoted_csv, spark)
        if multi_line
        else partial(spark.read.csv, enforceSchema=False)
    )
    raw_df = read_csv(path, nullValue="\\N", **_CSV_OPTIONS)
    column_exprs = {
        name: (
            f"`{header}`"
            if data_type == "string"
            else f"CAST(nullif(`{header}`, '') AS {data_type})"
        )
        for header, (name, data_type) in COLUMNS_BY_HEADER.items()
    }
    return select_columns(raw_df, **column_exprs)


def read_with_inferred_schema(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV with column names from its header and types inferred from all rows, which requires an extra pass."""
    if multi_line:
        return read_quoted_csv(spark, path, infer_types=True, **_CSV_OPTIONS)
    return spark.read.csv(path, inferSchema=True, **_CSV_OPTIONS)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: position, ``kind`` (integer, float or text), row count and null-or-empty count."""
    profile_exprs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(index + 1).alias("position"),
            F.lit(_classify_type(field.dataType)).alias("kind"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(coalesce(string(c{index}), '') = '') AS empty_count"),
        )
        for index, field in enumerate(df.schema)
    ]
    positional_df = df.toDF(*(f"c{index}" for index in range(len(profile_exprs))))
    return positional_df.agg(F.array(*profile_exprs).alias("columns")).select(
        F.inline("columns")
    )


def _classify_type(data_type: DataType) -> str:
    if (
        isinstance(data_type, IntegralType)
        or isinstance(data_type, DecimalType)
        and data_type.scale == 0
    ):
        return "integer"
    return "float" if isinstance(data_type, NumericType) else "text"
