from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from spinbook.llm.stages import run_stages
from tests.llm.corpus import collect_row_counts, create_documents_df


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    run_dir = tmp_path / "run"
    calls = []
    create_documents_df(spark, ["a", None, "b"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    def drop_null_text(spark, docs_df, data_dir):
        calls.append("with_text")
        return docs_df.where("text IS NOT NULL")

    def uppercase_text(spark, docs_df, data_dir):
        calls.append("in_capitals")
        is_first_attempt = calls.count("in_capitals") == 1
        return docs_df.select(
            F.upper(F.raise_error("disk full") if is_first_attempt else "text").alias(
                "text"
            )
        )

    stages = [("with_text", drop_null_text), ("in_capitals", uppercase_text)]
    with pytest.raises(Exception, match="disk full"):
        run_stages(spark, stages, data_dir, str(run_dir))
    for _ in range(2):
        assert collect_row_counts(
            run_stages(spark, stages, data_dir, str(run_dir))
        ) == {("A",): 1, ("B",): 1}
    assert calls == ["with_text", "in_capitals", "in_capitals"]
    assert json.loads((run_dir / "with_text.json").read_text())["rows"] == 2

    with pytest.raises(ValueError, match="was made from"):
        run_stages(spark, stages, f"{tmp_path}/other", str(run_dir))
    with pytest.raises(ValueError, match="was made from"):
        run_stages(spark, stages[1:], data_dir, str(run_dir))
    with pytest.raises(ValueError, match="overlaps"):
        run_stages(spark, stages, data_dir, f"{data_dir}/documents.parquet/run")
