"""Parse JSON lines into a dataset's typed columns, keeping malformed lines with an error code."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinbook.frames import with_columns, select_columns, select_without_pushdown
from spinbook.functions.numbers import parse_number
from spinbook.functions.text import is_blank, strip_byte_order_mark
from spinbook.functions.times import parse_local_timestamp
from spinbook.session import temporary_setting
from spinbook.sources.datasets import Dataset, Field

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Spark's JSON parsers ignore trailing content after the first value. With this envelope, they reach "complete" only if
# there is no trailing content or it parses as additional members. Wrapping the line in an array catches the latter.
_ENVELOPE_SQL = """concat('{"record":', line, ',"complete":true}')"""
_IS_SINGLE_OBJECT = (
    r"line RLIKE r'^\s*\{' AND json_array_length(concat('[', line, ']')) <=> 1"
)


def flatten(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse each non-blank ``raw_line``, adding the dataset's columns and ``error``.

    Numeric values may be quoted or boolean and are rounded half up to the column's scale. ``error`` is the first that
    applies of ``not_json``, ``no_parent`` (a parent is missing or is not an object), ``bad_time`` and ``bad_number``.
    Rows with an error have null in all dataset columns.
    """
    fields = dataset.fields
    parsed_df = with_columns(
        _with_envelope(lines), parsed=_parse_envelope(fields, exact_leaf="variant")
    )
    # Variant parsing rejects some valid JSON, such as duplicate keys, so reparse corrupt records with string leaves.
    parsed_df = with_columns(
        parsed_df,
        as_text=F.when(
            F.expr("parsed.misfit IS NOT NULL"),
            _parse_envelope(fields, exact_leaf="string"),
        ),
    )
    text_df = select_columns(
        parsed_df,
        *lines.columns,
        _structure_error=_detect_structure_error(fields),
        **{f"_text_{field.column}": _extract_leaf_text(field) for field in fields},
    )
    typed_df = with_columns(
        text_df,
        **{
            field.column: _cast_field(field, F.col(f"_text_{field.column}"))
            for field in fields
        },
    )

    timestamp_fields = [field for field in fields if field.data_type == "timestamp_ntz"]
    numeric_fields = [field for field in fields if _is_numeric(field)]
    validated_df = with_columns(
        typed_df,
        error=f"""CASE WHEN _structure_error IS NOT NULL THEN _structure_error
                       WHEN {_any_unparseable_sql(timestamp_fields)} THEN 'bad_time'
                       WHEN {_any_unparseable_sql(numeric_fields)} THEN 'bad_number' END""",
    )
    null_on_error_exprs = {
        column: f"if(error IS NULL, `{column}`, NULL)" for column in dataset.columns
    }
    return select_without_pushdown(
        validated_df, *lines.columns, **null_on_error_exprs, error="error"
    )


def flatten_with_file_date(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Derive ``datafile_date`` from each line's ``file_name`` (null if it does not match) and apply :func:`flatten`."""
    return flatten(
        with_columns(lines, datafile_date=dataset.day_of(F.col("file_name"))), dataset
    )


def parse_json_objects(lines: DataFrame) -> DataFrame:
    """Return the lines that contain a single JSON object of any schema, parsed into the variant column ``record``.

    Build and evaluate the result inside :func:`allow_duplicate_keys`. An object that cannot be represented as a variant
    raises an error.
    """
    record = F.when(F.expr(_IS_SINGLE_OBJECT) & _is_complete(), F.parse_json("line"))
    return select_without_pushdown(
        _with_envelope(lines), *lines.columns, record=record
    ).where("record IS NOT NULL")


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager:
    """Make variant parsing keep the last value of a duplicate key, as :func:`flatten` does, instead of failing."""
    return temporary_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def _with_envelope(lines: DataFrame) -> DataFrame:
    cleaned_df = with_columns(lines, line=strip_byte_order_mark(F.col("raw_line")))
    return with_columns(
        cleaned_df.where(~is_blank(F.col("line"))), envelope=_ENVELOPE_SQL
    )


def _is_complete() -> Column:
    return F.from_json("envelope", "complete boolean", _STRICT_JSON_OPTIONS)["complete"]


def _parse_envelope(fields: Sequence[Field], exact_leaf: str) -> Column:
    schema = f"record {_build_schema_ddl(fields, exact_leaf)}, complete boolean, misfit string"
    return F.from_json("envelope", schema, _STRICT_JSON_OPTIONS)


def _build_schema_ddl(fields: Sequence[Field], exact_leaf: str, depth: int = 0) -> str:
    """Build the nested struct DDL for the field paths.

    A leaf has type ``exact_leaf`` if it must preserve numeric precision or distinguish null from a missing key.
    """
    first_field = fields[0]
    if depth == len(first_field.keys):
        return (
            exact_leaf
            if _is_numeric(first_field) or first_field.if_absent is not None
            else "string"
        )
    fields_by_key = {
        key: [f for f in fields if f.keys[depth] == key]
        for key in (field.keys[depth] for field in fields)
    }
    members = (
        f"`{key}`: {_build_schema_ddl(group, exact_leaf, depth + 1)}"
        for key, group in fields_by_key.items()
    )
    return f"struct<{', '.join(members)}>"


def _field_access_sql(parsed_col: str, path: Sequence[str]) -> str:
    return f"{parsed_col}.record" + "".join(f".`{key}`" for key in path)


def _detect_structure_error(fields: Sequence[Field]) -> Column:
    """Return ``not_json``, ``no_parent`` or null for each line.

    Only the rare lines that do not match the schema have their envelope reparsed, skipping the record.
    """

    def matches_schema(parsed_col: str) -> Column:
        parent_checks = dict.fromkeys(
            f"{_field_access_sql(parsed_col, field.keys[:-1])} IS NOT NULL"
            for field in fields
        )
        return F.expr(
            " AND ".join(
                [
                    f"{parsed_col}.complete",
                    f"{parsed_col}.misfit IS NULL",
                    *parent_checks,
                ]
            )
        )

    mismatch_error = F.when(_is_complete(), "no_parent").otherwise("not_json")
    is_valid = matches_schema("parsed") | matches_schema("as_text")
    return (
        F.when(~F.expr(_IS_SINGLE_OBJECT), "not_json")
        .when(is_valid, F.lit(None))
        .otherwise(mismatch_error)
    )


def _extract_leaf_text(field: Field) -> Column:
    leaf_sql = _field_access_sql("parsed", field.keys)
    text_sql = f"CAST({leaf_sql} AS STRING)"
    if _is_numeric(field):
        is_boolean_sql = f"{text_sql} IN ('true', 'false') AND schema_of_variant({leaf_sql}) = 'BOOLEAN'"
        text_sql = (
            f"if({is_boolean_sql}, if({text_sql} = 'true', '1', '0'), {text_sql})"
        )
    case_expr = F.when(
        F.expr("parsed.misfit IS NOT NULL"),
        F.expr(_field_access_sql("as_text", field.keys)),
    )
    if field.if_absent is not None:
        case_expr = case_expr.when(F.expr(f"{leaf_sql} IS NULL"), field.if_absent)
    return case_expr.otherwise(F.expr(text_sql))


def _cast_field(field: Field, text: Column) -> Column:
    if _is_numeric(field):
        return parse_number(text, field.data_type)
    return text if field.data_type == "string" else parse_local_timestamp(text)


def _is_numeric(field: Field) -> bool:
    return field.data_type not in ("string", "timestamp_ntz")


def _any_unparseable_sql(fields: Sequence[Field]) -> str:
    conditions = [
        f"`{field.column}` IS NULL"
        + ("" if field.required else f" AND `_text_{field.column}` IS NOT NULL")
        for field in fields
    ]
    return " OR ".join(conditions) or "false"
