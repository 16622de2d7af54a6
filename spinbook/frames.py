"""DataFrame helpers that define columns with keyword arguments. Values are Columns or SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Expression = str | Column

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(partition_cols: Sequence[str], order_by: str, frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    partition_by = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    return f"OVER ({partition_by}ORDER BY {order_by} {frame})"


def with_columns(rows: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in columns.items()
        }
    )


def select_columns(rows: DataFrame, /, *kept: str, **columns: Expression) -> DataFrame:
    """Select the existing columns in ``kept``, followed by the derived ``columns``."""
    return rows.select(*kept, *_to_aliased_columns(columns))


def select_without_pushdown(
    rows: DataFrame, /, *kept: str, **columns: Expression
) -> DataFrame:
    """Like :func:`select_columns`, but block predicate pushdown for expensive columns that callers filter on.

    Spark pushes a filter below a projection by inlining the projected expressions, which would parse every line
    once per column reference. Filters on a generator's output are not pushed down, so one emits the new columns.
    """
    return rows.select(
        *kept, F.inline(F.array(F.struct(*_to_aliased_columns(columns))))
    )


def explode_variants(
    rows: DataFrame, kept: Sequence[str], *variants: Mapping[str, str]
) -> DataFrame:
    """Explode each row into one row per variant. Variants must map the same column names to SQL of matching types."""
    names = list(variants[0])
    values = ", ".join(variant[name] for variant in variants for name in names)
    return rows.selectExpr(
        *kept, f"stack({len(variants)}, {values}) AS ({', '.join(names)})"
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Expression
) -> DataFrame:
    """Group by ``keys`` and aggregate."""
    return rows.groupBy(*keys).agg(*_to_aliased_columns(aggregates))


def scalar_aggregate(rows: DataFrame, agg_expr: str) -> Column:
    """Return a global aggregate of ``rows`` as a scalar subquery for use in any other DataFrame."""
    return rows.selectExpr(agg_expr).scalar()


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames by name, prepending each one's label as ``label_col``. Missing columns are filled with null."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(
        lambda acc, rows: acc.unionByName(rows, allowMissingColumns=True), labelled_dfs
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of metadata records, such as a directory listing."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def _to_aliased_columns(columns: Mapping[str, Expression]) -> list[Column]:
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in columns.items()
    ]
