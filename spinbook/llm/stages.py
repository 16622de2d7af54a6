"""Run corpus pipeline stages with checkpointing, so a failed run resumes after the last completed stage."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spinbook.sources import files

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the named ``stages`` on the documents in ``data_dir`` and return the output of the last stage.

    Each stage attempt writes Parquet to a new subdirectory of ``output_dir``. It is committed once the manifest
    ``<name>.json`` records its input, output, row count and duration, so partial output is never read and nothing is
    overwritten or deleted.

    Stages with an existing manifest are skipped. A manifest with a different input path raises ``ValueError``.
    Changes to the data or code are not detected and require a new output directory.
    """
    input_path = files.qualify_path(spark, f"{data_dir}/documents.parquet")
    files.require_disjoint_paths(spark, output_dir, [input_path])
    for name, stage in stages:
        manifest_path = f"{output_dir}/{name}.json"
        if not (manifest := files.read_json(spark, manifest_path)):
            start_time = time.monotonic()
            output_path = files.qualify_path(
                spark, f"{output_dir}/{name}-{uuid.uuid4().hex[:12]}"
            )
            stage(spark, spark.read.parquet(input_path), data_dir).write.parquet(
                output_path
            )
            row_count = spark.read.parquet(output_path).count()
            manifest = {
                "input": input_path,
                "output": output_path,
                "rows": row_count,
                "seconds": round(time.monotonic() - start_time, 1),
            }
            files.write_json(spark, manifest_path, manifest)
        if manifest["input"] != input_path:
            raise ValueError(
                f"{manifest_path} was made from {manifest['input']}, not from {input_path}"
            )
        input_path = manifest["output"]
        level = logging.INFO if manifest["rows"] else logging.WARNING
        log.log(
            level, "Stage %s left %d rows in %s", name, manifest["rows"], input_path
        )
    return spark.read.parquet(input_path)
