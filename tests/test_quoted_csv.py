"""Test CSV parsing with quoted newlines against Spark's single-task multiline reader. Labels are synthetic."""

from __future__ import annotations

import csv
import random

import pytest

from spinbook.sources.quoted_csv import read_quoted_csv
from tests.comparing import assert_same_rows

LABELS = [
    "plain",
    "",
    "two\nlines",
    '"\n"',
    "\n\n",
    'say "hi",\n1,2,3\nthen go',
    "雪\n",
    "n,label,x",
]


def read_multiline_csv(spark, path):
    return spark.read.csv(
        str(path), header=True, escape='"', multiLine=True, inferSchema=True
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splitting_file_across_tasks_preserves_rows(
    spark, tmp_path, settings, line_end
):
    rng = random.Random(0)
    rows = [(n, rng.choice(LABELS), 0.5 if n == 599 else n) for n in range(600)]
    rows[150] = (150, "longer than a split\n" * 500, 150)
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file, lineterminator=line_end).writerows(
            [("n", "a label\nin two lines", "x"), *rows]
        )
    settings("spark.sql.files.maxPartitionBytes", "2000")

    df = read_quoted_csv(spark, str(tmp_path), infer_types=True)
    assert df.dtypes == [
        ("n", "int"),
        ("a label\nin two lines", "string"),
        ("x", "double"),
    ]
    actual = df.selectExpr("*", "spark_partition_id()").collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(n, label or None, float(x)) for n, label, x in rows],
    )
    assert len({row[3] for row in actual}) > 5
    # Spark's reader infers the record separator from the first line break, even if it is inside quotes.
    if line_end == "\n":
        assert_same_rows(
            [row[:3] for row in actual], read_multiline_csv(spark, tmp_path)
        )


def test_only_first_record_of_each_file_is_header(spark, tmp_path):
    for name, text in {
        "a": 'k,v\n1,"x\ny"\nk,v\n\n2',
        "b": "k,v",
        "c": "",
        "d": '\nk,v\n3,"z",extra\n',
    }.items():
        (tmp_path / name).write_text(text)
    df = read_quoted_csv(spark, str(tmp_path), infer_types=True)
    assert_same_rows(df, [("1", "x\ny"), ("k", "v"), ("2", None), ("3", "z")])
    (tmp_path / "e").write_text("v,k\n1,2")
    with pytest.raises(ValueError, match="share one header"):
        read_quoted_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "text",
    [
        'k,v\n1,5" disk\n2,plain\n3,8" disk\n4,"a\nb"\n',
        'k,v\n1,"cut\noff',
        'k,v\n1,"a 5" disk"\n2,"a\nb"\n',
    ],
)
def test_malformed_quotes_do_not_drop_rows(spark, tmp_path, text):
    (tmp_path / "export.csv").write_text(text)
    assert_same_rows(
        read_quoted_csv(spark, str(tmp_path), infer_types=True),
        read_multiline_csv(spark, tmp_path),
    )


def test_quotes_in_unquoted_fields_do_not_prevent_file_splitting(
    spark, tmp_path, settings, caplog
):
    rng = random.Random(1)
    fields = [
        '5" disk',
        '8"',
        'a""b',
        "plain",
        '"two\nlines"',
        '"\n"',
        '",\n,"',
        '"5"" disk,\n8"""',
        '"x,""\n"',
    ]
    fields.append('"' + "longer than a split\n" * 12 + '"')
    for name in "ab":
        records = [
            f"{n},{rng.choice(fields)},{rng.choice(fields)}\n" for n in range(60)
        ]
        (tmp_path / name).write_text("".join(["n,left,right\n", *records]))
    expected = read_multiline_csv(spark, tmp_path).collect()
    settings("spark.sql.files.maxPartitionBytes", "200")
    settings("spark.sql.files.openCostInBytes", "0")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    actual = (
        read_quoted_csv(spark, str(tmp_path), infer_types=True)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert len(expected) == 120 and "one task" not in caplog.text
    assert_same_rows([row[:3] for row in actual], expected)
    assert len({row[3] for row in actual}) > 5
