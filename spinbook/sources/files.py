"""Utilities for Hadoop-compatible file systems and for reading text files as ordered lines."""

from __future__ import annotations

import json
import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spinbook.session import temporary_setting

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-\d|_SUCCESS|_holds-|_temporary|spark-staging-|\w+=)"
)


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its warehouse directory."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the OS path of a location on a local or network disk, or None for any other file system."""
    file_system, path = resolve_path(spark, location)
    return (
        file_system.makeQualified(path).toUri().getPath()
        if file_system.getUri().getScheme() == "file"
        else None
    )


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune tasks to list and read files in bulk. By default, each lists one directory or reads 32 files."""
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    with (
        temporary_setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            listing_parallelism,
        ),
        temporary_setting(spark, "spark.sql.files.openCostInBytes", "64k"),
    ):
        yield


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def get_size_in_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = resolve_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = resolve_path(spark, folder)
    file_system.mkdirs(path)


def make_empty_file(spark: SparkSession, location: str) -> None:
    file_system, path = resolve_path(spark, location)
    file_system.create(path, False).close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    file_system, path = resolve_path(spark, source)
    if not file_system.rename(path, resolve_path(spark, destination)[1]):
        raise OSError(f"Could not move {source} to {destination}")


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, path = resolve_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    text = read_text(spark, location)
    return None if text is None else json.loads(text)


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Create a small JSON file atomically.

    With concurrent writers, all but one get a FileExistsError. This holds on local and network disks, and on file
    systems with an atomic no-overwrite rename, such as HDFS. Plain object stores do not guarantee it.
    """
    file_system, path = resolve_path(spark, location)
    temp_path = resolve_path(
        spark, f"{location.rpartition('/')[0] or '.'}/.draft-{uuid.uuid4().hex}"
    )[1]
    stream = file_system.create(temp_path, False)
    try:
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if file_system.getUri().getScheme() == "file":
            # A local rename would overwrite a concurrent writer's file, whereas a hard link fails if the target exists.
            os.link(
                *(
                    file_system.makeQualified(p).toUri().getPath()
                    for p in (temp_path, path)
                )
            )
        elif file_system.exists(path) or not file_system.rename(temp_path, path):
            raise (
                FileExistsError(location)
                if file_system.exists(path)
                else OSError(f"Could not create {location}")
            )
    finally:
        file_system.delete(temp_path, False)


def get_max_entry_number(spark: SparkSession, folder: str) -> int:
    """Return the highest numeric entry name in a directory, or -1 if there is none."""
    return max(
        (int(name) for name in list_names(spark, folder) if name.isdigit()), default=-1
    )


def find_last_appended_number(spark: SparkSession, folder: str) -> int:
    """Return the last file number assigned by :func:`append_json`, or -1 if there is none.

    File numbers are contiguous, so this uses exponential search followed by binary search. It falls back to listing
    the directory only if file 0 is missing, such as after the oldest files have been deleted.
    """

    def is_missing(number: int) -> bool:
        return not exists(spark, f"{folder}/{number:010d}")

    if is_missing(0):
        return get_max_entry_number(spark, folder)
    upper_bound = next(
        1 << exponent for exponent in count() if is_missing(1 << exponent)
    )
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing) - 1
    )


def append_json(
    spark: SparkSession, folder: str, following: Callable[[Any], Any]
) -> int:
    """Append a file to a directory of numbered JSON files and return its number. Supports concurrent writers.

    ``following`` computes the new value from the latest one (or None), and the result is written under the next number.
    Concurrency is optimistic: if another writer takes that number first, the append retries from that writer's value.
    """
    for last_number in count(find_last_appended_number(spark, folder)):
        value = following(read_json(spark, f"{folder}/{last_number:010d}"))
        with suppress(FileExistsError):
            write_json(spark, f"{folder}/{last_number + 1:010d}", value)
            return last_number + 1


def require_disjoint_paths(
    spark: SparkSession, output: str, inputs: Sequence[str]
) -> None:
    """Raise ValueError if ``output`` equals, is nested under or contains any of the ``inputs``."""
    for location in inputs:
        output_prefix, input_prefix = (
            qualify_path(spark, path).rstrip("/") + "/" for path in (output, location)
        )
        if output_prefix.startswith(input_prefix) or input_prefix.startswith(
            output_prefix
        ):
            raise ValueError(f"The output {output} overlaps the input {location}")


def replace_output(
    rows: DataFrame,
    path: str,
    kind: str,
    file_format: str = "parquet",
    inputs: Sequence[str] = (),
    **options,
) -> None:
    """Write ``rows`` to ``path``, overwriting any previous output of the same ``kind``, such as "quotes"."""
    with replacing(rows.sparkSession, path, kind, inputs):
        rows.write.save(
            path, file_format, "overwrite", partitionOverwriteMode="static", **options
        )


@contextmanager
def replacing(
    spark: SparkSession, path: str, kind: str, inputs: Sequence[str] = ()
) -> Iterator[None]:
    """Guard an overwrite of ``path`` and, on success, mark it as an output of this ``kind``.

    A non-empty directory can be overwritten only if it has a marker for that kind, so a mistyped path cannot wipe
    a feed or a table. During the write, the marker is stored next to the directory so that it survives a crash.
    """
    require_disjoint_paths(spark, path, inputs)
    parent, _, folder = qualify_path(spark, path).rpartition("/")
    marker_name = f"_holds-{kind}"
    pending_marker_path = f"{parent}/.{folder}.holds-{kind}"
    names = list_names(spark, path)
    has_pending_marker = exists(spark, pending_marker_path)
    has_marker = has_pending_marker or marker_name in names
    if unexpected_names := [
        name for name in names if not (has_marker and _SPARK_OUTPUT_PATTERN.match(name))
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is not part of an earlier output of {kind}"
        )
    if not has_pending_marker:
        make_empty_file(spark, pending_marker_path)
    yield
    move(spark, pending_marker_path, f"{path}/{marker_name}")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``raw_line`` and ``line_no``, plus any partition columns."""
    return number_lines(with_file_position(spark.read.text(path)))


def with_file_position(text: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each line of a batch or streaming text scan."""
    lines_df = text.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.file_block_start AS split"
    )
    return lines_df.withColumnRenamed("value", "raw_line")


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no``, a struct sort key that orders lines by file path and then by position in the file.

    Each task computes it independently, whereas consecutive line numbers would need an extra pass over every file.
    """
    numbered_df = lines_df.selectExpr(
        "*", "struct(file, split, monotonically_increasing_id() AS row) AS line_no"
    )
    return numbered_df.drop("file", "split")
