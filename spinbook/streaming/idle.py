"""Record the periods in which a streaming query had no new data in ``<output>/idle``."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from spinbook.frames import aggregate_by
from spinbook.sources import files

log = logging.getLogger(__name__)

_finished_by_run: dict[str, threading.Event] = {}


class IdlePeriodListener(StreamingQueryListener):
    """Records idle periods for one query run and unregisters itself when that run terminates.

    A period opens at the first poll that Spark reports as idle, and closes when a batch starts or the run ends. A
    record is written at both points, so the period is visible while in progress and survives a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        query: StreamingQuery,
        output: str,
        get_last_batch: Callable[[], int],
    ) -> None:
        self._spark = spark
        self._run = str(query.runId)
        self._output = output
        self._last_batch = get_last_batch
        self._period: dict | None = None
        _finished_by_run[self._run] = threading.Event()

    def onQueryStarted(self, event) -> None:
        """Do nothing, since a run starts with no open idle period."""

    def onQueryIdle(self, event) -> None:
        if str(event.runId) != self._run:
            return
        now_ms = _to_epoch_millis(event.timestamp)
        if self._period:
            self._period["polls"] += 1
        else:
            self._period = {
                "after_batch": self._last_batch(),
                "since_ms": now_ms,
                "polls": 1,
            }
            self._write("opened", now_ms)
        log.info("Nothing new has arrived; %s is up to date", self._output)

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) == self._run:
            self._close(_to_epoch_millis(event.progress.timestamp))

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self._run:
            self._close(round(1000 * time.time()))
            self._spark.streams.removeListener(self)
            _finished_by_run.pop(self._run).set()

    def _close(self, now_ms: int) -> None:
        if self._period:
            self._write("closed", now_ms)
            self._period = None

    def _write(self, state: str, now_ms: int) -> None:
        file_prefix = "after-batch-{after_batch}-at-{since_ms}".format(**self._period)
        record = self._period | {"until_ms": now_ms, "is_over": state == "closed"}
        files.write_json(
            self._spark, f"{self._output}/idle/{file_prefix}-{state}.json", record
        )


def read_idle_periods(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per idle period: the preceding batch ID (-1 if none), start time, duration and idle ``polls``."""
    files.make_folder(spark, f"{output}/idle")
    schema = "after_batch bigint, since_ms bigint, until_ms bigint, polls bigint, is_over boolean"
    return aggregate_by(
        spark.read.schema(schema)
        .json(f"{output}/idle")
        .selectExpr("*", "timestamp_millis(since_ms) AS since"),
        ["after_batch", "since"],
        duration_ms="max(until_ms - since_ms)",
        polls="max(polls)",
        is_over="bool_or(is_over)",
    )


def await_idle(
    spark: SparkSession, query: StreamingQuery, output: str, after_batch: int
) -> None:
    """Block until the query is reported idle after the given batch, or terminates. Query failures are propagated."""
    file_prefix = f"after-batch-{after_batch}-at-"
    while not any(
        name.startswith(file_prefix)
        for name in files.list_names(spark, f"{output}/idle")
    ):
        if query.awaitTermination(0.05):
            return


def await_idle_listener(query: StreamingQuery, timeout_seconds: float = 10) -> None:
    """Wait for a stopped query's listener to close its last period, since Spark notifies listeners asynchronously."""
    if finished := _finished_by_run.get(str(query.runId)):
        finished.wait(timeout_seconds)


def _to_epoch_millis(timestamp: str) -> int:
    return round(1000 * datetime.fromisoformat(timestamp).timestamp())
