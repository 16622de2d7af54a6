"""A streaming source for files in a landing directory, with offsets that can point inside a file.

An offset identifies a file in the directory's manifest (see :mod:`spinbook.sources.manifest`) and a byte or row in it.
A batch can therefore cover any range of a file, each task reads only its own split, and the first batch of a huge file
is as fast as that of a small one. Files are accessed through ``pyarrow.fs``: local, HDFS, S3, GCS or Azure. Compressed
text is not splittable, so a single task reads the whole file and decompresses it in chunks.

If the producer provides no manifest, the stream maintains one in its checkpoint. This requires listing the directory
and tracking the file names already seen, but the listing only happens once the stream has caught up.

A text file that is still being appended to has multiple manifest entries, one for each range of complete lines.
"""

from __future__ import annotations

import json
import logging
import math
import re
import time
from abc import abstractmethod
from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import PurePosixPath
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinbook.sources import files
from spinbook.sources.manifest import (
    HIDDEN_FILE_PATTERN,
    MAX_FILES_PER_LIST,
    MANIFEST_DIR,
)
from spinbook.streaming.batches import get_checkpoint_path

log = logging.getLogger(__name__)

LINE_SCHEMA = "file string, position bigint, raw_line string"
FILES_PER_TASK = 64

# Arrow codec for each compressed text file extension. Arrow does not support Hadoop's block formats.
_CODECS = {
    ".bz2": "bz2",
    ".deflate": "gzip",
    ".gz": "gzip",
    ".lz4": None,
    ".snappy": None,
    ".zst": "zstd",
}
# Number of line positions reserved for a compressed file, whose length is unknown until it is read.
_MAX_LINES_PER_COMPRESSED_FILE = 1 << 32
_LOOK_AHEAD_BYTES = 1 << 18


@dataclass(frozen=True)
class LandedFiles:
    """The files under ``folder``, read as text, or as Parquet if ``schema`` is set. A limit of None means unlimited.

    Text rows have :data:`LINE_SCHEMA`: the relative file path, the line, and its ``position`` as a byte offset across
    all files. With ``has_headers``, the first line of each file is skipped. To end a batch after exactly
    ``batch_rows`` lines, the planner must scan that batch for line terminators. ``batch_bytes`` needs no scan, so use
    it when input arrives faster than a single process can read.

    Limits never split a compressed file. It is counted by its compressed size, and ends its batch if ``batch_rows`` is
    set. Its line positions increment by one.

    In a directory without a manifest, set ``growing`` to tail uncompressed text files. Each line is then read once its
    terminator is written, and a truncated file fails the stream. Any other file is read once, and a size change logs a
    warning. With a manifest, the producer is responsible for registering appended data.
    """

    spark: SparkSession
    folder: str
    schema: str | None = None
    batch_rows: int | None = None
    batch_files: int | None = None
    batch_bytes: int | None = None
    has_headers: bool = False
    growing: bool = False

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1
            for limit in (self.batch_rows, self.batch_files, self.batch_bytes)
        ):
            raise ValueError(
                "A batch must be allowed at least one row, one file and one byte."
            )

    def stream(self, output: str, flush_interval: float | None) -> DataFrame:
        """Return the streaming DataFrame for the query that writes to ``output``, resuming from its checkpoint.

        The source is self-paced: it advances immediately while there is a backlog, and otherwise polls every
        ``flush_interval`` seconds. If that is None, it reads only the data available now.
        """
        spark = self.spark
        folder = files.qualify_path(self.spark, self.folder)
        checkpoint = files.qualify_path(spark, get_checkpoint_path(spark, output))
        if not files.exists(spark, folder):
            raise FileNotFoundError(folder)
        if not files.exists(spark, metadata_path := f"{checkpoint}/source.json"):
            producer_manifest = f"{folder}/{MANIFEST_DIR}"
            manifest = (
                producer_manifest
                if files.exists(spark, producer_manifest)
                else f"{checkpoint}/manifest"
            )
            files.write_json(
                spark,
                metadata_path,
                {
                    "folder": folder,
                    "manifest": manifest,
                    "lists_folder": manifest != producer_manifest,
                },
            )
        if (source := files.read_json(spark, metadata_path))["folder"] != folder:
            raise ValueError(
                f"The stream in {output} reads {source['folder']}, not {folder}"
            )

        # On restart, Spark asks a Python source for the next offset without first passing it the checkpointed one.
        offset_log = files.read_text(
            spark,
            f"{checkpoint}/offsets/{files.get_max_entry_number(spark, f'{checkpoint}/offsets')}",
        )
        plan = source | {
            "is_text": self.schema is None,
            "has_headers": self.has_headers,
            "growing": self.growing,
            "limits": (self.batch_rows, self.batch_files, self.batch_bytes),
            "poll_seconds": flush_interval,
            "resume_at": json.loads(offset_log.splitlines()[-1]) if offset_log else {},
        }
        spark.dataSource.register(LandedSource)
        reader = spark.readStream.format(LandedSource.name()).schema(
            self.schema or LINE_SCHEMA
        )
        return reader.load(plan=json.dumps(plan))


def open_source(
    source: DataFrame | LandedFiles, output: str, flush_interval: float | None
) -> tuple[DataFrame, bool]:
    """Return the streaming DataFrame for ``source`` and whether the source is self-paced."""
    return (
        (source.stream(output, flush_interval), True)
        if isinstance(source, LandedFiles)
        else (source, False)
    )


class LandedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "landed_files"

    def streamReader(self, schema: StructType) -> LandedFileStreamReader:
        plan = json.loads(self.options["plan"])
        return (LineReader if plan.pop("is_text") else ParquetReader)(
            to_arrow_schema(schema), **plan
        )


class ManifestOffset(NamedTuple):
    """Byte or row offset ``at`` within an ``entry`` of a manifest list. ``before`` is the total of earlier entries."""

    list_no: int = 0
    entry: int = 0
    at: int = 0
    before: int = 0


class ManifestEntry(NamedTuple):
    """The byte range of a file from ``first`` up to ``size``. Earlier entries cover the bytes before ``first``."""

    file: str
    size: int
    first: int = 0


class FileSplit(NamedTuple):
    file: str
    start: int
    end: int
    before: int


class LandedFileStreamReader(DataSourceStreamReader):
    """Plans micro-batches from the manifest. Subclasses define the offset unit (bytes or rows) and read the splits."""

    task_units: int

    def __init__(
        self,
        schema: pa.Schema,
        folder: str,
        manifest: str,
        lists_folder: bool,
        has_headers: bool,
        limits: tuple[int | None, int | None, int | None],
        poll_seconds: float | None,
        resume_at: dict,
        growing: bool = False,
    ) -> None:
        self.schema = schema
        self.has_headers = has_headers
        self.growing = growing
        self._folder = folder
        self._manifest = manifest
        self._lists_folder = lists_folder
        self._limits = [limit or math.inf for limit in limits]
        self._poll_seconds = poll_seconds
        self._offset = ManifestOffset(**resume_at)
        self._next_poll = -math.inf
        self._lists = self._offset.list_no
        self._last_read = (-1, [])
        self._listed_bytes: dict[str, int] | None = None

    @abstractmethod
    def extent(self, file: str, size: int) -> int:
        """Return the length, in offset units, of a file of ``size`` bytes."""

    @abstractmethod
    def cut(self, file: str, start: int, end: int, rows: int) -> tuple[int, int]:
        """Limit a range to at most ``rows`` rows, and return its end offset and row count."""

    @abstractmethod
    def read_piece(self, piece: FileSplit) -> Iterator[pa.RecordBatch]:
        """Read a file split as Arrow record batches."""

    def is_splittable(self, file: str) -> bool:
        """Return whether a split may start or end inside the file."""
        return True

    def grown_to(self, file: str, start: int, size: int) -> int | None:
        """Return where a growing file's complete records end (at least ``start``), or None if it is not tailed."""
        return None

    def initialOffset(self) -> dict:
        return ManifestOffset()._asdict()

    def latestOffset(self) -> dict:
        if self._offset.list_no == self._lists and time.monotonic() >= self._next_poll:
            self._look_for_more()
        rows_left, files_left, bytes_left = self._limits
        while (
            min(rows_left, files_left, bytes_left) > 0
            and self._offset.list_no < self._lists
        ):
            (file, size, entry_start), extent, next_offset = self._file_at(self._offset)
            start = entry_start + self._offset.at
            can_split = extent and self.is_splittable(file)
            end = (
                math.ceil(min(extent, start + bytes_left * extent / size))
                if can_split
                else extent
            )
            end, row_count = (
                self.cut(file, start, end, rows_left)
                if rows_left < math.inf
                else (end, 0)
            )
            if end < extent:
                self._offset = self._offset._replace(at=end - entry_start)
                break
            rows_left = rows_left - row_count
            files_left = files_left - 1
            bytes_left = bytes_left - (end - start) * size / max(end, 1)
            self._offset = next_offset
        return self._offset._asdict()

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Split large ranges across tasks, and pack up to ``FILES_PER_TASK`` small splits into one task."""
        tasks, capacity_left = [[]], self.task_units
        for split in self._pieces(ManifestOffset(**start), ManifestOffset(**end)):
            cost = max(split.end - split.start, self.task_units / FILES_PER_TASK)
            if cost > capacity_left and tasks[-1]:
                tasks.append([])
                capacity_left = self.task_units
            tasks[-1].append(split)
            capacity_left -= cost
        return [InputPartition(splits) for splits in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in partition.value:
            yield from self.read_piece(split)

    def open(self, file: str) -> pa.NativeFile:
        file_system, folder = _resolve(self._folder)
        return file_system.open_input_file(f"{folder}/{file}" if file else folder)

    def _pieces(
        self, offset: ManifestOffset, last: ManifestOffset
    ) -> Iterator[FileSplit]:
        while offset < last:
            (file, _, entry_start), extent, next_offset = self._file_at(offset)
            stop = entry_start + last.at if next_offset > last else extent
            split_size = self.task_units if self.is_splittable(file) else max(extent, 1)
            for start in range(entry_start + offset.at, stop, split_size):
                yield FileSplit(
                    file,
                    start,
                    min(start + split_size, stop),
                    offset.before - entry_start,
                )
            offset = next_offset

    def _file_at(
        self, offset: ManifestOffset
    ) -> tuple[ManifestEntry, int, ManifestOffset]:
        """Return the manifest entry at ``offset``, its end position in offset units, and the next entry's offset."""
        entries = self._entries(offset.list_no)
        entry = entries[offset.entry]
        extent = self.extent(entry.file, entry.size)
        carry, next_index = divmod(offset.entry + 1, len(entries))
        return (
            entry,
            extent,
            ManifestOffset(
                offset.list_no + carry,
                next_index,
                0,
                offset.before + extent - entry.first,
            ),
        )

    def _entries(self, list_no: int) -> list[ManifestEntry]:
        if self._last_read[0] != list_no:
            file_system, manifest = _resolve(self._manifest)
            with file_system.open_input_stream(
                f"{manifest}/{list_no:010d}"
            ) as list_file:
                self._last_read = list_no, [
                    ManifestEntry(*entry) for entry in json.loads(list_file.read())
                ]
        return self._last_read[1]

    def _look_for_more(self) -> None:
        file_system, manifest = _resolve(self._manifest)
        while file_system.get_file_info(f"{manifest}/{self._lists:010d}").is_file:
            self._lists += 1
        new_entries = list(self._unlisted()) if self._lists_folder else []
        for chunk_start in range(0, len(new_entries), MAX_FILES_PER_LIST):
            file_system.create_dir(manifest)
            with file_system.open_output_stream(
                temp_path := f"{manifest}/.draft"
            ) as list_file:
                list_file.write(
                    json.dumps(
                        new_entries[chunk_start : chunk_start + MAX_FILES_PER_LIST]
                    ).encode()
                )
            file_system.move(temp_path, f"{manifest}/{self._lists:010d}")
            self._lists += 1
        self._next_poll = (
            math.inf
            if self._poll_seconds is None
            else time.monotonic() + self._poll_seconds
        )

    def _unlisted(self) -> Iterator[ManifestEntry]:
        """Yield manifest entries for new files and for ranges appended to growing files."""
        if self._listed_bytes is None:
            entries = (
                entry
                for list_no in range(self._lists)
                for entry in self._entries(list_no)
            )
            self._listed_bytes = {entry.file: entry.size for entry in entries}
        for file, size in self._folder_listing():
            known_size = self._listed_bytes.get(file)
            if size == known_size:
                continue
            start = known_size or 0
            end = self.grown_to(file, start, size)
            if end is None and start:
                log.warning(
                    "%s has changed from %d to %d bytes, which this stream does not follow",
                    file,
                    start,
                    size,
                )
            elif end is None:
                yield ManifestEntry(file, size)
            elif end > start:
                yield ManifestEntry(file, end, start)
            self._listed_bytes[file] = size if end is None else end

    def _folder_listing(self) -> list[tuple[str, int]]:
        file_system, folder = _resolve(self._folder)
        root_info = file_system.get_file_info(folder)
        file_infos = (
            [root_info]
            if root_info.is_file
            else file_system.get_file_info(pafs.FileSelector(folder, recursive=True))
        )
        sizes = {
            info.path[len(folder) + 1 :]: info.size
            for info in file_infos
            if info.is_file
        }
        return sorted(
            (file, size)
            for file, size in sizes.items()
            if not HIDDEN_FILE_PATTERN.search(file)
        )


class LineReader(LandedFileStreamReader):
    """Reads the text lines that start within a byte range. Lines end with LF, CR or CRLF, as elsewhere in Spark."""

    task_units = 16 << 20

    def is_splittable(self, file: str) -> bool:
        return self._codec(file) is None

    def extent(self, file: str, size: int) -> int:
        return _MAX_LINES_PER_COMPRESSED_FILE if self._codec(file) and size else size

    def grown_to(self, file: str, start: int, size: int) -> int | None:
        if not self.growing or self._codec(file):
            return None
        if size < start:
            raise ValueError(
                f"{file or self._folder} has shrunk from {start} to {size} bytes; give it a new name"
            )
        with self.open(file) as source:
            for chunk_end in range(size, start, -_LOOK_AHEAD_BYTES):
                chunk_start = max(chunk_end - _LOOK_AHEAD_BYTES, start)
                data = source.read_at(chunk_end - chunk_start, chunk_start)
                if last_line_end := max(data.rfind(b"\n"), data.rfind(b"\r")) + 1:
                    return chunk_start + last_line_end
        return start

    def cut(self, file: str, start: int, end: int, rows: int) -> tuple[int, int]:
        if self._codec(file):
            return end, rows
        row_count = 0
        with self.open(file) as source:
            for chunk_start in range(start, end, _LOOK_AHEAD_BYTES):
                _, line_starts = self._records(
                    source, chunk_start, min(chunk_start + _LOOK_AHEAD_BYTES, end)
                )
                if row_count + len(line_starts) > rows:
                    return chunk_start + int(line_starts[rows - row_count]), rows
                row_count += len(line_starts)
        return end, row_count

    def read_piece(self, piece: FileSplit) -> Iterator[pa.RecordBatch]:
        for positions, lines in (
            self._unpacked(piece) if self._codec(piece.file) else self._ranged(piece)
        ):
            columns = [
                pa.repeat(piece.file, len(lines)),
                piece.before + positions,
                _decode_lines(lines),
            ]
            yield pa.record_batch(columns, self.schema)

    def _codec(self, file: str) -> str | None:
        suffix = PurePosixPath(file or self._folder).suffix
        if suffix in _CODECS and not _CODECS[suffix]:
            raise ValueError(
                f"{file or self._folder} is compressed as {suffix}; use gzip, bzip2, deflate or Zstandard"
            )
        return _CODECS.get(suffix)

    def _ranged(self, piece: FileSplit) -> Iterator[tuple[np.ndarray, pa.Array]]:
        with self.open(piece.file) as source:
            data, line_starts = self._records(source, piece.start, piece.end)
            if not len(line_starts):
                return
            data += b"".join(_read_line_remainder(source, piece.end))
        bounds = np.append(line_starts, len(data))
        if piece.start + line_starts[0] == 0 and data.startswith(BOM_UTF8):
            bounds[0] = len(BOM_UTF8)
        lines = pa.Array.from_buffers(
            pa.large_binary(),
            len(line_starts),
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        yield piece.start + line_starts, lines

    def _unpacked(self, piece: FileSplit) -> Iterator[tuple[np.ndarray, pa.Array]]:
        lines_read = 0
        with pa.CompressedInputStream(
            self.open(piece.file), self._codec(piece.file)
        ) as source:
            for lines in _iter_complete_lines(source):
                if not lines_read:
                    lines[0] = lines[0].removeprefix(BOM_UTF8)
                skip_rows, lines_read = int(
                    self.has_headers and not lines_read
                ), lines_read + len(lines)
                if lines_read > _MAX_LINES_PER_COMPRESSED_FILE:
                    raise ValueError(
                        f"{piece.file} has more than {_MAX_LINES_PER_COMPRESSED_FILE} lines; deliver it in parts"
                    )
                yield np.arange(
                    lines_read - len(lines) + skip_rows, lines_read
                ), pa.array(lines[skip_rows:], pa.large_binary())

    def _records(
        self, source: pa.NativeFile, start: int, end: int
    ) -> tuple[bytes, np.ndarray]:
        if source.size() < end:
            raise OSError(
                f"A file in {self._folder} has shrunk to {source.size()} bytes, of at least {end} listed"
            )
        data, line_starts = _line_starts(source, start, end)
        return data, line_starts[1:] if self.has_headers and start == 0 else line_starts


class ParquetReader(LandedFileStreamReader):
    """Reads Parquet files by row range, scanning only the row groups that overlap the range."""

    task_units = 1 << 20

    def extent(self, file: str, size: int) -> int:
        with self.open(file) as source:
            return pq.read_metadata(source).num_rows

    def cut(self, file: str, start: int, end: int, rows: int) -> tuple[int, int]:
        return min(end, start + rows), min(end - start, rows)

    def read_piece(self, piece: FileSplit) -> Iterator[pa.RecordBatch]:
        with self.open(piece.file) as source:
            parquet_file = pq.ParquetFile(source)
            bounds = np.cumsum(
                [
                    0,
                    *(
                        parquet_file.metadata.row_group(i).num_rows
                        for i in range(parquet_file.num_row_groups)
                    ),
                ]
            )
            row_groups = np.flatnonzero(
                (bounds[1:] > piece.start) & (bounds[:-1] < piece.end)
            ).tolist()
            row_offset = int(bounds[row_groups[0]])
            for batch in parquet_file.iter_batches(
                row_groups=row_groups, columns=self.schema.names
            ):
                yield batch[
                    max(piece.start - row_offset, 0) : piece.end - row_offset
                ].cast(self.schema)
                if (row_offset := row_offset + len(batch)) >= piece.end:
                    return


def _resolve(location: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a Hadoop-style URI (unescaped, possibly using s3a or s3n) to a PyArrow file system and path."""
    if location.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    base_uri, path = re.fullmatch(
        "([^/]+//[^/]*)(.*)", re.sub("^s3[an]:", "s3:", location)
    ).groups()
    file_system, root = pafs.FileSystem.from_uri(base_uri)
    return file_system, root.rstrip("/") + path


def _line_starts(
    source: pa.NativeFile, start: int, end: int
) -> tuple[bytes, np.ndarray]:
    """Return the bytes in a range and the relative offsets at which lines start."""
    data = (
        source.read_at(end - start + 1, start - 1)
        if start
        else b"\n" + source.read_at(end, 0)
    )
    previous = np.frombuffer(data, np.uint8)[:-1]
    current = np.frombuffer(data, np.uint8)[1:]
    return data[1:], np.flatnonzero(
        (previous == ord("\n")) | (previous == ord("\r")) & (current != ord("\n"))
    )


def _read_line_remainder(source: pa.NativeFile, start: int) -> Iterator[bytes]:
    for chunk_start in count(start, _LOOK_AHEAD_BYTES):
        data, line_starts = _line_starts(
            source, chunk_start, chunk_start + _LOOK_AHEAD_BYTES
        )
        yield data[: line_starts[0]] if len(line_starts) else data
        if len(line_starts) or len(data) < _LOOK_AHEAD_BYTES:
            return


def _iter_complete_lines(source: pa.NativeFile) -> Iterator[list[bytes]]:
    """Yield chunks of lines with their terminators. Each chunk's last line is buffered, as it may be incomplete."""
    remainder = b""
    while data := source.read(max(_LOOK_AHEAD_BYTES, len(remainder))):
        *lines, remainder = (remainder + data).splitlines(keepends=True)
        if lines:
            yield lines
    if remainder:
        yield [remainder]


def _decode_lines(lines: pa.Array) -> pa.Array:
    try:
        text = lines.cast(pa.string())
    except pa.ArrowInvalid:
        text = pa.array([line.decode(errors="replace") for line in lines.to_pylist()])
    return pc.ascii_rtrim(text, "\r\n")
