from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from spinbook.llm.__main__ import COMMANDS, main
from tests.llm.corpus import collect_row_counts, create_df


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())


def test_command_writes_output_and_rejects_existing_path(spark, tmp_path):
    # Synthetic URLs.
    pages = create_df(
        spark,
        [(1, "https://example.net/"), (2, "https://example.net/en/")],
        "page_id long, url string",
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    with pytest.raises(AnalysisException, match="already exists"):
        main(["judge-urls", str(tmp_path), f"{tmp_path}/pages.parquet"], spark)
    main(["judge-urls", str(tmp_path), f"{tmp_path}/verdicts"], spark)
    verdicts = spark.read.parquet(f"{tmp_path}/verdicts")
    assert collect_row_counts(verdicts.select("page_id", "verdict")) == {
        (1, "block"): 1,
        (2, "allow"): 1,
    }
