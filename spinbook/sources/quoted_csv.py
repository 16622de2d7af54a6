"""A splittable reader for CSV files with line breaks inside quoted fields.

Spark reads each multiline CSV file in a single task, because a task that starts mid-file cannot tell whether it is
inside quotes. This reader recovers that state from quote parity. A line is *odd* if it toggles the quote state, that
is, exactly one of its ends is inside a quoted field. A line then begins inside a field if and only if an odd number
of odd lines precede it. Each task counts the toggles in its own split, and a prefix scan over one row per split gives
the starting offsets. Only the lines of multiline records are shuffled for reassembly.

The quote in ``5" disk`` is a literal outside a quoted field, so whether a line is odd depends on its starting state.
Each task therefore counts toggles for both possible starting states of a split, and the scan selects the correct one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinbook.frames import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    with_columns,
    over,
    select_columns,
    aggregate_by,
)
from spinbook.joins import broadcast_or_salted_join
from spinbook.sources import files
from spinbook.workspace import materialize

log = logging.getLogger(__name__)

# RFC 4180 record grammar, except that unquoted fields may contain literal quotes.
_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|(?![\x00-\x20]*+")[^,\r]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_OPEN_RECORD_PATTERN = rf"^(?:{_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}\z"


def read_quoted_csv(
    spark: SparkSession, path: str, infer_types: bool = False, **options
) -> DataFrame:
    """Read CSV files that share a header, with the same result as Spark's reader with ``multiLine`` and ``options``.

    An unescaped quote in a quoted field, as in ``"a 5" disk"``, makes the field boundary ambiguous. Such input logs a
    warning and falls back to Spark's reader.
    """
    options |= {"escape": '"', "header": True}
    lines = _read_lines_with_quote_state(spark, path)
    balanced_line = F.expr(
        """concat(if(begins_inside, '"', ''), raw_line, if(begins_inside != is_odd, '"', ''))"""
    )
    if (
        malformed := lines.where(~balanced_line.rlike(_RECORD_PATTERN))
        .select("file")
        .first()
    ):
        log.warning(
            "%s has a quote or a line end out of place, so each file is read by one task",
            malformed.file,
        )
        return spark.read.csv(
            path,
            multiLine=True,
            enforceSchema=False,
            inferSchema=infer_types,
            **options,
        )

    records = _assemble_records(lines)
    headers = [
        header
        for (header,) in records.where("is_header")
        .select("record")
        .distinct()
        .limit(2)
        .collect()
    ]
    if len(headers) != 1:
        raise ValueError(
            f"The files in {path} must share one header, but have {headers}"
        )
    return _parse_records(
        records.where("NOT is_header").select("record"),
        headers[0],
        infer_types,
        options,
    )


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines with ``odd_before`` (the file's quote toggles so far) and ``is_odd`` and ``is_header`` flags."""
    raw_lines = files.number_lines(
        files.with_file_position(spark.read.text(path, lineSep="\n"))
    )
    line = F.col("raw_line")
    lines = select_columns(
        raw_lines,
        "line_no.*",
        "raw_line",
        opens=line.contains('"') & line.rlike(_OPEN_RECORD_PATTERN),
        closes=line.contains('"')
        & ~F.concat(F.lit('"'), line).rlike(_OPEN_RECORD_PATTERN),
    )
    schema = with_columns(lines, odd_from_outside="0L", odd_from_inside="0L").schema
    lines = materialize(
        lines.mapInArrow(_make_quote_toggle_counter(), schema), "csv-lines"
    )
    joined = broadcast_or_salted_join(
        lines,
        materialize(_compute_split_offsets(lines), "csv-splits"),
        ["file", "split"],
        ["split"],
    )
    return with_columns(
        with_columns(
            joined,
            odd_before="shift + if(shift % 2 = 1, odd_from_inside, odd_from_outside)",
        ),
        begins_inside="odd_before % 2 = 1",
        is_odd=_toggles_quote_sql("odd_before"),
        is_header="row <=> header_row",
    )


def _toggles_quote_sql(toggle_count_sql: str) -> str:
    return f"if(({toggle_count_sql}) % 2 = 1, closes, opens)"


def _make_quote_toggle_counter() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a ``mapInArrow`` function that counts a split's toggles before each line, for both starting states."""

    def find_toggles(
        opens: np.ndarray, closes: np.ndarray, begins_inside: int
    ) -> np.ndarray:
        """Return a mask of the lines that toggle the quote state.

        A line with both ``opens`` and ``closes`` set flips the state. A line with only one resets it to a known value.
        """
        flips = np.cumsum(opens & closes)
        resets = opens != closes
        states = (
            np.r_[begins_inside, (opens + flips)[resets]][np.cumsum(resets)] + flips
        ) % 2
        return np.diff(states, prepend=begins_inside) != 0

    def count_toggles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split, totals = None, [0, 0]
        for batch in filter(len, batches):
            changes = np.diff(
                batch["file"].dictionary_encode().indices.to_numpy()
            ) | np.diff(batch["split"].to_numpy())
            for start, end in pairwise(
                [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
            ):
                chunk = batch[start:end]
                if (
                    split := (chunk["file"][0].as_py(), chunk["split"][0].as_py())
                ) != current_split:
                    current_split, totals = split, [0, 0]
                opens, closes = (
                    chunk[name].to_numpy(zero_copy_only=False)
                    for name in ("opens", "closes")
                )
                for state, name in enumerate(["odd_from_outside", "odd_from_inside"]):
                    counts = np.cumsum(
                        np.r_[
                            totals[state],
                            find_toggles(opens, closes, (state + totals[state]) % 2),
                        ]
                    )
                    chunk, totals[state] = chunk.append_column(
                        name, pa.array(counts[:-1])
                    ), int(counts[-1])
                yield chunk

    return count_toggles


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's ``shift`` (the number of preceding toggles) and ``header_row``, if it has the header.

    Like a line, a split preserves, flips or resets the quote state. Its starting state is therefore the state after
    the last resetting split, inverted once for each flipping split since.
    """
    preceding = over(["file"], "split", PRECEDING_FRAME)
    cumulative = over(["file"], "split", CUMULATIVE_FRAME)
    splits = aggregate_by(
        lines,
        ["file", "split"],
        from_outside=f"max(odd_from_outside + int({_toggles_quote_sql('odd_from_outside')}))",
        from_inside=f"max(odd_from_inside + int({_toggles_quote_sql('odd_from_inside + 1')}))",
        first_row=r"min(if(trim(' \r' FROM raw_line) != '', row, NULL))",
    )
    splits = with_columns(
        splits, swaps=f"sum(from_outside & from_inside & 1) {cumulative}"
    )
    last_reset = f"last(if((from_outside + from_inside) % 2 = 1, from_outside + swaps, NULL), true) {preceding}"
    splits = with_columns(
        splits,
        begins_inside=f"(coalesce({last_reset}, 0) + coalesce(last(swaps) {preceding}, 0)) % 2 = 1",
    )
    return select_columns(
        splits,
        "file",
        "split",
        shift=f"coalesce(sum(if(begins_inside, from_inside, from_outside)) {preceding}, 0)",
        header_row=f"if(count(first_row) {preceding} = 0, first_row, NULL)",
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into non-blank records. A file's n-th multiline record spans quote toggles 2n to 2n + 1."""
    is_multiline = "(begins_inside OR is_odd)"
    assembled = aggregate_by(
        with_columns(lines.where(is_multiline), record_no="odd_before div 2"),
        ["file", "record_no"],
        raw_line=r"array_join(sort_array(collect_list(struct(split, row, raw_line))).raw_line, '\n')",
        is_header="bool_or(is_header)",
    )
    records = lines.where(f"NOT {is_multiline}").unionByName(
        materialize(assembled, "csv-records"), allowMissingColumns=True
    )
    return select_columns(
        records, "is_header", record=F.regexp_replace("raw_line", r"\r\z", "")
    ).where("trim(record) != ''")


def _parse_records(
    records: DataFrame, header: str, infer_types: bool, options: dict
) -> DataFrame:
    """Parse CSV records, using Spark's reader to determine the column names and types.

    The JVM reader is called directly because PySpark can only pass it strings through Python workers.
    """
    spark = records.sparkSession

    def read_csv(header_line: str, data_records: DataFrame) -> DataFrame:
        all_records = spark.range(1).select(F.lit(header_line)).union(data_records)
        jvm_dataset = getattr(all_records._jdf, "as")(
            spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(
            spark.read.options(inferSchema=infer_types, **options)._jreader.csv(
                jvm_dataset
            ),
            spark,
        )

    schema_df = read_csv(header, records.limit(0))
    if infer_types:
        # Spark skips records that equal the header, so use a placeholder header that matches no record.
        placeholder = ",".join(
            f"\N{OBJECT REPLACEMENT CHARACTER}{index}"
            for index in range(len(schema_df.columns))
        )
        schema_df = read_csv(placeholder, records).toDF(*schema_df.columns)
    string_options = {name: str(value) for name, value in options.items()}
    return records.select(
        F.inline(
            F.array(F.from_csv("record", schema_df.schema.toDDL(), string_options))
        )
    )
