"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinbook.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th he in er an ing tion wh ea ly".split(),
    "de": "sch ung keit ver ge ü ä ein pf tz".split(),
    "ru": "ст но ен то ов ни ра во ко ый".split(),
}

# Edge cases: null and empty text, whitespace only, unusual whitespace, combining marks, emoji and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "two  words ",
    "trailing spaces   ",
    "no\u00a0break \u00a0 \u2003em \u3000 wide\x85next \x1c\x1f end",
    "it's We'LL they're 'quoted' 12345 3.14",
    "cafe\u0301 \u0301 İstanbul ΟΔΟΣ ǅ 😀👩‍👩‍👧 漢字かな \x00 nul",
    "a  <|endoftext|> b<|endoftext|><|startoftext|>c <|ENDOFTEXT|> <|endoftext",
    "line\nline\n\n \nline\r\nother\nother",
    "a" * 301 + " " + "ab" * 200 + " " + "=" * 157,
]


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. Rows shorter than the schema are padded with nulls."""
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_small_dataframe(
        spark, (dict(zip(columns, row, strict=False)) for row in rows), schema
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(columns, F.lit("mine")))


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
