"""Tests for the landed-files streaming source, called as Spark calls it. All files and corrupt bytes are synthetic."""

from __future__ import annotations

import bz2
import gzip
import os
import random
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spinbook.sources.manifest import MANIFEST_DIR, register_files, register_byte_range
from spinbook.streaming import landed
from spinbook.streaming.landed import LandedFiles, LineReader, ParquetReader

LINE_ARROW_SCHEMA = pa.schema(
    {"file": pa.string(), "position": pa.int64(), "raw_line": pa.string()}
)


class StreamReaderHarness:
    def __init__(
        self,
        folder: Path,
        reader_cls=LineReader,
        schema=LINE_ARROW_SCHEMA,
        limits=(None, None, None),
        **plan,
    ):
        has_manifest = (folder / MANIFEST_DIR).exists()
        manifest = (
            folder / MANIFEST_DIR if has_manifest else folder.parent / "own manifest"
        )
        plan = {"has_headers": False, "poll_seconds": 0, "resume_at": {}} | plan
        self.reader = reader_cls(
            schema,
            f"file:{folder}",
            f"file:{manifest}",
            not has_manifest,
            limits=limits,
            **plan,
        )
        self.offset = plan["resume_at"] or self.reader.initialOffset()

    def batch(self, column: str = "raw_line") -> list:
        start_offset, self.offset = self.offset, self.reader.latestOffset()
        self.tasks = self.reader.partitions(start_offset, self.offset)
        return [
            value
            for task in self.tasks
            for batch in self.reader.read(task)
            for value in batch[column].to_pylist()
        ]

    def batches(self, column: str = "raw_line") -> list[list]:
        batches, prev_offset = [], None
        while prev_offset != self.offset:
            prev_offset = self.offset
            batches.append(self.batch(column))
        return batches[:-1]


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "landing 100%").mkdir()
    return tmp_path / "landing 100%"


@pytest.mark.parametrize("has_headers", [False, True])
@pytest.mark.parametrize(
    "limits",
    [(None, None, None), (1, None, None), (7, None, None), (None, 2, 1), (5, 1, 23)],
)
def test_reads_lines_exactly_once_across_batch_and_partition_boundaries(
    folder, monkeypatch, limits, has_headers
):
    monkeypatch.setattr(LineReader, "task_units", 5)
    monkeypatch.setattr(landed, "_LOOK_AHEAD_BYTES", 4)
    rng, expected = random.Random(1), []
    fragments = [
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        "雪".encode(),
        b"a longer stretch",
        b"\xff",
    ]
    for i, length in enumerate([60, 0, 1, 2, 40, 3]):
        data = b"".join(rng.choices(fragments, k=length))
        (folder / f"{i}.txt").write_bytes(b"\xef\xbb\xbf" * (i == 0) + data)
        expected += [
            line.decode(errors="replace") for line in data.splitlines()[has_headers:]
        ]

    batches = StreamReaderHarness(
        folder, limits=limits, has_headers=has_headers
    ).batches()
    assert sum(batches, []) == expected
    if limits[0] and not limits[1]:
        assert {len(batch) for batch in batches if batch} - {
            len(expected) % limits[0]
        } == {limits[0]}
    positions = sum(StreamReaderHarness(folder, limits=limits).batches("position"), [])
    assert positions == sorted(set(positions))


def test_first_batch_scan_size_is_independent_of_file_size(tmp_path, monkeypatch):
    original_line_starts = landed._line_starts
    bytes_read = []

    def spy_line_starts(source, start, end):
        bytes_read[-1] += end - start
        return original_line_starts(source, start, end)

    monkeypatch.setattr(landed, "_line_starts", spy_line_starts)
    for num_lines in (20_000, 2_000_000):
        (tmp_path / str(num_lines)).mkdir()
        (tmp_path / str(num_lines) / "feed.csv").write_bytes(
            b"twenty bytes a line\n" * num_lines
        )
        bytes_read.append(0)
        assert (
            len(
                StreamReaderHarness(
                    tmp_path / str(num_lines) / "feed.csv", limits=(5000, None, None)
                ).batch()
            )
            == 5000
        )
    assert bytes_read[0] == bytes_read[1] < 1_000_000


def test_partitioning_splits_large_files_and_coalesces_small_files(folder, monkeypatch):
    monkeypatch.setattr(LineReader, "task_units", 1000)
    harness = StreamReaderHarness(folder)
    (folder / "large").write_bytes(b"123456789\n" * 450)
    assert (len(harness.batch()), len(harness.tasks)) == (450, 5)
    for i in range(100):
        (folder / f"small {i}").write_text("x")
    assert (len(harness.batch()), len(harness.tasks)) == (100, 2)


def test_manifest_poll_cost_is_independent_of_processed_file_count(
    spark, folder, monkeypatch
):
    resolve, calls = landed._resolve, []

    class FileSystemSpy:
        def __init__(self, file_system):
            self.file_system = file_system

        def __getattr__(self, name):
            return lambda path: calls.append((name, isinstance(path, str))) or getattr(
                self.file_system, name
            )(path)

    def record_calls_for_new_file(name: str, resume_at: dict) -> list:
        (folder / name).write_text(name)
        os.utime(folder / name, (0, 0))
        register_files(spark, str(folder), [name])
        calls.clear()
        assert StreamReaderHarness(folder, resume_at=resume_at).batch() == [name]
        return calls.copy()

    monkeypatch.setattr(
        landed,
        "_resolve",
        lambda uri: (FileSystemSpy(resolve(uri)[0]), resolve(uri)[1]),
    )
    baseline_calls = record_calls_for_new_file("first", {})
    for day in range(5):
        (folder / f"day {day}").mkdir()
        for name in [*map(str, range(20)), "_SUCCESS", ".0.crc"]:
            (folder / f"day {day}" / name).write_text("line")
        register_files(spark, str(folder), [f"day {day}"])
    (folder / "still being written").write_text("half a li")
    harness = StreamReaderHarness(folder)
    assert harness.batch() == ["first", *["line"] * 100]
    assert (
        record_calls_for_new_file("a backfill from 1970", harness.offset)
        == baseline_calls
    )
    assert all(is_single_path for _, is_single_path in baseline_calls)


def test_concurrent_registration_loses_no_files(spark, folder):
    names = [f"{i:02d}" for i in range(24)]
    for name in names:
        (folder / name).write_text(name)
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda name: register_files(spark, str(folder), [name]), names))
    assert sorted(StreamReaderHarness(folder).batch()) == names
    with pytest.raises(ValueError, match="outside"):
        register_files(spark, str(folder), [".."])


def test_restart_without_manifest_discovers_new_files_regardless_of_mtime(folder):
    (folder / "b").write_text("1\n2\n3")
    first_run = StreamReaderHarness(folder, limits=(2, None, None))
    assert first_run.batch() == ["1", "2"]
    for name in ("a", ".hidden", "c._COPYING_"):
        (folder / name).write_text(name)
        os.utime(folder / name, (0, 0))
    assert StreamReaderHarness(folder, resume_at=first_run.offset).batches() == [
        ["3", "a"]
    ]


def test_poll_interval_delays_new_files_but_not_backlog(folder, monkeypatch):
    (folder / "a").write_text("1\n2\n3")
    harness = StreamReaderHarness(folder, limits=(2, None, None), poll_seconds=60)
    assert harness.batches() == [["1", "2"], ["3"]]
    (folder / "b").write_text("4")
    assert harness.batch() == []
    next_poll_time = landed.time.monotonic() + 61
    monkeypatch.setattr(landed.time, "monotonic", lambda: next_poll_time)
    assert harness.batch() == ["4"]


@pytest.mark.parametrize(
    "limits", [(None, None, None), (7, None, None), (None, None, 150)]
)
def test_parquet_files_are_split_by_row_range(folder, monkeypatch, limits):
    monkeypatch.setattr(ParquetReader, "task_units", 4)
    for i, values in enumerate([range(25), range(0), range(25, 30)]):
        arrow_table = pa.table(
            {
                "other": pa.array(map(str, values), pa.string()),
                "n": pa.array(values, pa.int32()),
            }
        )
        pq.write_table(arrow_table, folder / f"{i}.parquet", row_group_size=6)
    batches = StreamReaderHarness(
        folder, ParquetReader, pa.schema({"n": pa.int64()}), limits
    ).batches("n")
    assert sum(batches, []) == list(range(30))
    assert not limits[0] or [len(batch) for batch in batches] == [7, 7, 7, 7, 2]


@pytest.mark.parametrize("has_headers", [False, True])
@pytest.mark.parametrize(
    "limits", [(None, None, None), (3, None, None), (None, 2, 1), (5, 1, 23)]
)
def test_preserves_line_order_across_compressed_and_uncompressed_files(
    folder, monkeypatch, limits, has_headers
):
    monkeypatch.setattr(LineReader, "task_units", 5)
    monkeypatch.setattr(landed, "_LOOK_AHEAD_BYTES", 2)
    compressors = {
        "gz": lambda data: gzip.compress(data[:7]) + gzip.compress(data[7:]),
        "txt": bytes,
        "bz2": bz2.compress,
        "deflate": zlib.compress,
        "zst": lambda data: pa.compress(data, "zstd", asbytes=True),
    }
    rng, expected = random.Random(2), []
    fragments = [
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        "雪".encode(),
        b"a longer stretch",
        b"\xff",
    ]
    (folder / "00 without a byte.gz").touch()
    for i, (length, extension) in enumerate(product([60, 0, 1], compressors)):
        data = b"".join(rng.choices(fragments, k=length))
        (folder / f"{i:02d}.{extension}").write_bytes(
            compressors[extension](b"\xef\xbb\xbf" * (length == 60) + data)
        )
        expected += [
            line.decode(errors="replace") for line in data.splitlines()[has_headers:]
        ]

    assert (
        sum(
            StreamReaderHarness(
                folder, limits=limits, has_headers=has_headers
            ).batches(),
            [],
        )
        == expected
    )
    positions = sum(
        StreamReaderHarness(folder, limits=limits, has_headers=has_headers).batches(
            "position"
        ),
        [],
    )
    assert positions == sorted(set(positions))


def test_compressed_file_is_unsplit_ends_batch_and_is_not_reread_after_restart(folder):
    (folder / "a").write_text("1")
    (folder / "b.gz").write_bytes(gzip.compress(b"2\n3\n4\n"))
    (folder / "c").write_text("5\n6\n7")
    first_run = StreamReaderHarness(folder, limits=(2, None, None))
    assert (first_run.batch(), len(first_run.tasks)) == (["1", "2", "3", "4"], 2)
    assert StreamReaderHarness(
        folder, limits=(2, None, None), resume_at=first_run.offset
    ).batches() == [["5", "6"], ["7"]]


def test_large_file_is_decompressed_incrementally_and_truncated_file_raises(folder):
    compressed = gzip.compress(b"twenty bytes a line\n" * 200_000)
    (folder / "feed.csv.gz").write_bytes(compressed)
    harness = StreamReaderHarness(folder / "feed.csv.gz")
    assert (len(harness.batch()), len(harness.tasks)) == (200_000, 1)
    assert max(map(len, harness.reader.read(harness.tasks[0]))) < 20_000
    (folder / "feed.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    with pytest.raises(OSError, match="Truncated"):
        StreamReaderHarness(folder / "feed.csv.gz").batch()


def test_rejects_unsupported_codec_zero_batch_size_and_changed_source_path(
    spark, folder, tmp_path
):
    (folder / "feed.csv.snappy").write_bytes(b"\x00\x00")
    with pytest.raises(ValueError, match="compressed"):
        StreamReaderHarness(folder).batch()
    with pytest.raises(ValueError, match="at least one"):
        LandedFiles(spark, str(folder), batch_rows=0)
    LandedFiles(spark, str(folder)).stream(f"{tmp_path}/output", None)
    with pytest.raises(ValueError, match="reads"):
        LandedFiles(spark, f"{folder}/feed.csv.snappy").stream(
            f"{tmp_path}/output", None
        )


def append_bytes(path: Path, data: bytes) -> None:
    with path.open("ab") as file:
        file.write(data)


@pytest.mark.parametrize("has_headers", [False, True])
@pytest.mark.parametrize(
    "limits", [(None, None, None), (1, None, None), (None, 2, 1), (5, 1, 23)]
)
def test_tailing_reads_complete_lines_exactly_once_across_restarts(
    folder, monkeypatch, limits, has_headers
):
    monkeypatch.setattr(LineReader, "task_units", 5)
    monkeypatch.setattr(landed, "_LOOK_AHEAD_BYTES", 4)
    rng = random.Random(3)
    options = {"limits": limits, "has_headers": has_headers, "growing": True}
    data = (
        b"".join(
            rng.choices(
                [b"\n", b"\r\n", b"\r", b"a", "雪".encode(), b"a longer stretch"], k=150
            )
        )
        + b"\n"
    )
    remaining = b"\xef\xbb\xbf" + data
    harness = StreamReaderHarness(folder, **options)
    lines_read = []
    while remaining:
        write_size = rng.choice([1, 1, 2, 30])
        append_bytes(folder / "feed.csv", remaining[:write_size])
        remaining = remaining[write_size:]
        lines_read += harness.batch()
        if rng.random() < 0.2:
            harness = StreamReaderHarness(folder, resume_at=harness.offset, **options)

    expected = [line.decode() for line in data.splitlines()[has_headers:]]
    assert sum(harness.batches(), lines_read) == expected
    assert sum(StreamReaderHarness(folder, **options).batches(), []) == expected
    positions = sum(StreamReaderHarness(folder, **options).batches("position"), [])
    assert positions == sorted(set(positions))


def test_tailing_multiple_files_preserves_arrival_order(folder):
    harness = StreamReaderHarness(folder, growing=True)
    (folder / "c.gz").write_bytes(gzip.compress(b"whole"))
    append_bytes(folder / "b", b"b1\nb2 is ha")
    assert harness.batch() == ["b1", "whole"]
    assert harness.batches() == []
    append_bytes(folder / "a", b"a1\n")
    append_bytes(folder / "b", b"lf written\n")
    assert harness.batch() == ["a1", "b2 is half written"]
    positions = StreamReaderHarness(folder, growing=True).batch("position")
    assert len(positions) == 4 and positions == sorted(set(positions))


def test_file_can_be_registered_incrementally_by_byte_range(spark, folder):
    (folder / "feed.csv").write_text("header\n1\n2\n3\nhalf a li")
    register_byte_range(spark, str(folder), "feed.csv", 0, 9)
    harness = StreamReaderHarness(folder, has_headers=True)
    assert harness.batch() == ["1"]
    register_byte_range(spark, str(folder), "feed.csv", 9, 13)
    assert harness.batch() == ["2", "3"]
    with pytest.raises(ValueError, match="from 13 to 99"):
        register_byte_range(spark, str(folder), "feed.csv", 13, 99)


def test_detects_unexpected_file_size_changes(folder, caplog):
    (folder / "a").write_text("1\n2\n3\n")
    (folder / "empty at first").touch()
    harness = StreamReaderHarness(folder)
    assert harness.batch() == ["1", "2", "3"]
    append_bytes(folder / "a", b"4\n")
    append_bytes(folder / "empty at first", b"5")
    assert harness.batches() == [["5"]]
    assert caplog.text.count("has changed from 6 to 8 bytes") == 1

    (folder / "a").write_text("1\n")
    with pytest.raises(OSError, match="shrunk"):
        StreamReaderHarness(folder).batch()
    with pytest.raises(ValueError, match="shrunk"):
        StreamReaderHarness(folder, resume_at=harness.offset, growing=True).batch()
