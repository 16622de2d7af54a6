"""Split parsed lines into valid records and invalid lines to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spinbook.frames import with_columns
from spinbook.workspace import materialize


def split_valid_invalid(
    parsed_df: DataFrame, *lineage_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records with no ``error``, and the invalid rows with ``lineage_columns``, ``raw_line`` and ``error``.

    Both are read from one scratch table to avoid parsing twice. That table keeps the raw text only for invalid lines.
    """
    lines_df = materialize(
        with_columns(parsed_df, raw_line="if(error IS NULL, NULL, raw_line)"),
        "parsed-lines",
    )
    invalid_df = lines_df.where("error IS NOT NULL").select(
        *lineage_columns, "raw_line", "error"
    )
    return lines_df.where("error IS NULL").drop("raw_line", "error"), invalid_df
