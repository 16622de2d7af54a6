"""A bucketed Parquet table that tracks the maximum value seen for each key."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spinbook.frames import aggregate_by
from spinbook.sources import files
from spinbook.workspace import materialize, scratch_scope

# Up to this many candidate keys are pushed down to the scan, so it can skip files and pages that cannot contain them.
MAX_PUSHDOWN_KEYS = 1000


class MaxValueTable:
    """A table at ``path`` whose ``schema`` is a key column and a value column, registered in the catalog as ``name``.

    The table is bucketed by key, so a merge shuffles only the incoming rows. It appends those that set a new maximum,
    and readers take the maximum per key, also without shuffling stored rows. Taking a maximum is idempotent and
    order-independent, so a failed merge is safe to retry. Concurrent merges are not supported.

    ``buckets`` only applies when the table is created. Choose it so that a single task can read one bucket.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = schema
        self.key, self.value = StructType.fromDDL(schema).names
        layout = f"{self.path}/_layout.json"
        if not files.exists(spark, layout):
            if unexpected_files := files.list_names(spark, self.path):
                raise FileExistsError(
                    f"{path} holds {unexpected_files[0]}, which is not part of a bucketed table"
                )
            files.write_json(
                spark,
                layout,
                {
                    "buckets": buckets
                    or int(spark.conf.get("spark.sql.shuffle.partitions"))
                },
            )
        self.buckets = files.read_json(spark, layout)["buckets"]
        self.name = f"maxima_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION :path""",
            args={"path": self.path},
        )

    def read(self) -> DataFrame:
        """Return one row per key with its maximum value."""
        return self._greatest(self._stored())

    def merge(self, candidates_df: DataFrame) -> None:
        """Insert new keys and update those with a greater value. Rows with a null key or value are ignored."""
        with scratch_scope(self.spark):
            max_df = self._greatest(
                candidates_df.to(StructType.fromDDL(self.schema)).dropna()
            )
            self._append(self.winners(materialize(max_df, "offers")))

    def winners(self, df: DataFrame) -> DataFrame:
        """Filter ``df``, which has one row per key, to the rows that have a new key or exceed the stored value."""
        stored_df = self._stored().withColumnRenamed(self.value, "_stored")
        keys = [
            key for (key,) in df.select(self.key).limit(MAX_PUSHDOWN_KEYS + 1).collect()
        ]
        if len(keys) <= MAX_PUSHDOWN_KEYS:
            stored_df = stored_df.where(F.col(self.key).isin(keys))
        # Use the candidates as the build side of a shuffle hash join, so stored rows are never sorted or broadcast.
        joined_df = (
            df.repartition(self.buckets, self.key)
            .hint("shuffle_hash")
            .join(stored_df, self.key, "left")
        )
        comparison_df = aggregate_by(
            joined_df, [self.key, self.value], _stored="max(_stored)"
        )
        return comparison_df.where(f"_stored IS NULL OR {self.value} > _stored").drop(
            "_stored"
        )

    def compacted(self, path: str, buckets: int | None = None) -> MaxValueTable:
        """Write a copy to ``path`` with no superseded rows and one file per bucket, leaving this table unchanged."""
        files.require_disjoint_paths(self.spark, path, [self.path])
        target = MaxValueTable(self.spark, path, self.schema, buckets or self.buckets)
        target._append(self.read().repartition(target.buckets, self.key))
        return target

    def _stored(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _greatest(self, df: DataFrame) -> DataFrame:
        return aggregate_by(df, [self.key], **{self.value: f"max({self.value})"})

    def _append(self, df: DataFrame) -> None:
        df.write.insertInto(self.name)
