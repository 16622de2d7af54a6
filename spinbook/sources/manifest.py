"""The manifest of a landing folder: numbered lists of completed files, in read order.

A stream that reads a manifest only polls for the next list. It never lists the folder or tracks seen files, and it
picks up backfills regardless of modification time. A file that is still being written is either registered once
complete or, if it is plain text, incrementally in byte ranges of whole lines.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

from pyspark.sql import SparkSession

from spinbook.sources import files

MANIFEST_DIR = "_manifest"
MAX_FILES_PER_LIST = 10_000

# Paths that Spark's readers ignore: marker files, checksums, temporary files and in-progress copies.
HIDDEN_FILE_PATTERN = re.compile(r"(^|/)[._]|\._COPYING_$")


def register_files(spark: SparkSession, folder: str, names: Sequence[str] = ()) -> int:
    """Add files to the manifest of ``folder``, creating it if needed, and return the number of files added.

    ``names`` are relative to the folder. Subfolders are expanded recursively in path order. Registered files must not
    change, and a file that is registered twice is read twice. Concurrent producers are supported.
    """
    root = files.qualify_path(spark, folder)
    entries = [
        entry
        for name in names
        for entry in sorted(_list_files_recursively(spark, root, f"{root}/{name}"))
    ]
    files.make_folder(spark, f"{root}/{MANIFEST_DIR}")
    for chunk in batched(entries, MAX_FILES_PER_LIST):
        files.append_json(spark, f"{root}/{MANIFEST_DIR}", lambda _: chunk)
    return len(entries)


def register_byte_range(
    spark: SparkSession, folder: str, name: str, start: int, end: int
) -> None:
    """Register the bytes from ``start`` to ``end`` of a plain text file that is still being appended to.

    Ranges must contain whole lines and be contiguous, with the first one starting at 0.
    """
    root = files.qualify_path(spark, folder)
    size = dict(_list_files_recursively(spark, root, f"{root}/{name}")).get(name, 0)
    if not 0 <= start < end <= size:
        raise ValueError(f"{name} is no file with the bytes from {start} to {end}")
    files.make_folder(spark, f"{root}/{MANIFEST_DIR}")
    files.append_json(spark, f"{root}/{MANIFEST_DIR}", lambda _: [(name, end, start)])


def write_and_register_once(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[], object]
) -> None:
    """Write subfolder ``name`` with ``write_fn`` and register it as one list, unless it was the last one registered.

    This lets a folder's sole producer retry its last write idempotently after a crash. Files that a stream may have
    read are neither overwritten nor registered again.
    """
    root = files.qualify_path(spark, folder)
    manifest = f"{root}/{MANIFEST_DIR}"
    last_entries = files.read_json(
        spark, f"{manifest}/{files.find_last_appended_number(spark, manifest):010d}"
    )
    if last_entries and last_entries[0][0].startswith(f"{name}/"):
        return
    write_fn()
    if entries := sorted(_list_files_recursively(spark, root, f"{root}/{name}")):
        files.append_json(spark, manifest, lambda _: entries)


def _list_files_recursively(
    spark: SparkSession, root: str, location: str
) -> Iterator[tuple[str, int]]:
    """Yield the path relative to ``root`` and the size of each non-hidden file under ``location``.

    Locally mounted paths are listed directly, which avoids about a dozen JVM calls per file.
    """
    location, local_path = files.qualify_path(spark, location).rstrip(
        "/"
    ), files.get_local_path(spark, location)

    def list_local(folder: str) -> Iterator[tuple[str, bool, int]]:
        with os.scandir(local_path + folder.removeprefix(location)) as entries:
            for entry in (
                entry for entry in entries if not HIDDEN_FILE_PATTERN.search(entry.name)
            ):
                yield f"{folder}/{entry.name}", entry.is_dir(), entry.stat().st_size

    def list_hadoop(folder: str) -> Iterator[tuple[str, bool, int]]:
        file_system, path = files.resolve_path(spark, folder)
        for status in file_system.listStatus(path):
            yield status.getPath().toString(), status.isDirectory(), status.getLen()

    def walk(folder: str) -> Iterator[tuple[str, int]]:
        for entry_path, is_folder, size in list_folder(folder):
            if not entry_path.startswith(f"{root}/"):
                raise ValueError(f"{entry_path} lies outside the landing folder {root}")
            if not HIDDEN_FILE_PATTERN.search(
                name := entry_path.removeprefix(f"{root}/")
            ):
                yield from walk(entry_path) if is_folder else [(name, size)]

    list_folder = (
        list_local if local_path and os.path.isdir(local_path) else list_hadoop
    )
    return walk(location)
