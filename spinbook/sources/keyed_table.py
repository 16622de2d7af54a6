"""A Parquet table with one row per key that supports inserts, updates and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinbook.frames import with_columns, over, create_small_dataframe
from spinbook.sources import files

NUM_BUCKETS = 4096
# Maximum number of ranges in a bucket filter. A long predicate slows down query planning and every task.
MAX_BUCKET_RANGES = 16
# Compaction includes the next older folder unless it exceeds this multiple of the total size selected so far.
COMPACTION_RATIO = 4


class Version(NamedTuple):
    """The writer ID and version number of a write. Streams use their query ID and batch ID."""

    writer: str
    number: int


def collect_bucket_ids(df: DataFrame, columns: Sequence[str]) -> list[int]:
    """Return the distinct bucket IDs of ``df`` when ``columns`` are hashed into ``NUM_BUCKETS`` buckets."""
    return df.selectExpr(f"collect_set({_bucket_id_sql(columns)})").collect()[0][0]


class KeyedTable:
    """A merge-on-read table stored as versioned folders of changed rows under ``path``.

    Each write adds a folder, which becomes visible once it has a commit record. Readers take the latest row per key
    from the folders listed in the last commit. A write that would exceed ``max_folders`` compacts the newer folders,
    which keeps write amplification logarithmic. Files are sorted by a hash bucket of the ``bucket_by`` columns, so a
    lookup of a few keys skips the Parquet pages of all other buckets.

    Committed files are immutable, so a failed write leaves the table unchanged and retrying a version is idempotent.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        max_folders: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.located_by = list(bucket_by or keys)
        self.max_folders = max_folders
        self._fields = StructType.fromDDL(schema).fields
        self._written: set[int] = set()

    def next_version(self) -> int:
        versions = [
            int(name)
            for name in files.list_names(self.spark, self.path)
            if name.isdigit()
        ]
        return next(
            (version + 1 for version in reversed(versions) if self._commit(version)), 0
        )

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before`` if given.

        ``matching`` holds the key column values to look up and must include the ``located_by`` columns. Only their
        buckets are scanned. Finding them triggers a Spark job, unless the caller passes ``buckets`` precomputed with
        :func:`collect_bucket_ids`.
        """
        folders = self._live_folders(self.next_version() if before is None else before)
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        log_df = self._log(folders)
        if buckets is None and matching is not None:
            buckets = collect_bucket_ids(matching, self.located_by)
        if buckets is not None:
            log_df = log_df.where(_bucket_range_predicate(buckets))
        if matching is not None:
            log_df = log_df.join(matching, matching.columns, "left_semi")
        latest_df = self._newest(log_df) if len(folders) > 1 else log_df
        return latest_df.where("NOT _deleted").select(
            *(field.name for field in self._fields)
        )

    def upsert(
        self, df: DataFrame, version: Version | None = None, delete_where: str = "false"
    ) -> None:
        """Upsert ``df``, which must be unique by key. Rows that match ``delete_where`` delete their key instead.

        This is a no-op if the same writer has already committed ``version``. Otherwise it must be the next version
        and come from the same writer as the last commit.
        """
        writer, number = version or Version("", self.next_version())
        existing_commit = self._commit(number)
        last_commit = existing_commit or self._commit(number - 1)
        if last_commit and last_commit["writer"] != writer:
            raise ValueError(
                f"{self.path} belongs to another writer, so version {number} is refused."
            )
        if number and not last_commit:
            raise ValueError(
                f"{self.path} expects version {self.next_version()}, not {number}."
            )
        if existing_commit:
            return

        cast_exprs = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self._fields
        )
        changes_df = df.selectExpr(
            *cast_exprs,
            f"{number}L AS _version",
            f"({delete_where}) IS TRUE AS _deleted",
        )
        changes_df = with_columns(changes_df, _bucket=_bucket_id_sql(self.located_by))
        retained, to_compact = self._split_for_merge(
            last_commit["folders"] if last_commit else []
        )
        if to_compact:
            changes_df = self._newest(self._log(to_compact).unionByName(changes_df))
        if not retained:
            changes_df = changes_df.where("NOT _deleted")
        changes_df.sortWithinPartitions("_bucket").write.parquet(
            self._folder(number), mode="overwrite"
        )
        files.write_json(
            self.spark,
            self._commit_file(number),
            {"writer": writer, "folders": [*retained, number]},
        )
        self._written.add(number)
        self._remove_superseded(number - self.max_folders)

    def _split_for_merge(self, folders: list[int]) -> tuple[list[int], list[int]]:
        if len(folders) < self.max_folders:
            return folders, []
        sizes = [
            files.get_size_in_bytes(self.spark, self._folder(version))
            for version in folders
        ]
        split_index = len(folders) // 2
        while split_index and sizes[split_index - 1] <= COMPACTION_RATIO * sum(
            sizes[split_index:]
        ):
            split_index -= 1
        return folders[:split_index], folders[split_index:]

    def _log(self, folders: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _deleted boolean, _bucket int"
        return self.spark.read.schema(schema).parquet(*map(self._folder, folders))

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            with_columns(df, _age=f"row_number() {over(self.keys, '_version DESC')}")
            .where("_age = 1")
            .drop("_age")
        )

    def _remove_superseded(self, before: int) -> None:
        """Delete folders written by this instance that are not needed to read version ``before`` or later."""
        for version in {v for v in self._written if v < before} - set(
            self._live_folders(before)
        ):
            file_system, folder = files.resolve_path(self.spark, self._folder(version))
            file_system.delete(folder, True)
            self._written.remove(version)

    def _live_folders(self, before: int) -> list[int]:
        if before <= 0:
            return []
        if not (commit := self._commit(before - 1)):
            raise ValueError(f"{self.path} has no version {before - 1}.")
        return commit["folders"]

    def _commit(self, version: int) -> dict | None:
        return files.read_json(self.spark, self._commit_file(version))

    def _commit_file(self, version: int) -> str:
        return f"{self._folder(version)}/_commit.json"

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"


def _bucket_id_sql(columns: Sequence[str]) -> str:
    """Build the bucket ID expression. Values are hashed as strings so that type width does not affect the bucket."""
    return f"pmod(hash({', '.join(f'string(`{name}`)' for name in columns)}), {NUM_BUCKETS})"


def _bucket_range_predicate(buckets: Sequence[int]) -> str:
    """Build a range predicate that covers all ``buckets`` and excludes the widest gaps between them."""
    if not buckets:
        return "false"
    gaps = sorted(pairwise(sorted(buckets)), key=lambda gap: gap[0] - gap[1])[
        : MAX_BUCKET_RANGES - 1
    ]
    bounds = sorted(
        [min(buckets), max(buckets), *(bound for gap in gaps for bound in gap)]
    )
    return " OR ".join(
        f"_bucket >= {low} AND _bucket <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
