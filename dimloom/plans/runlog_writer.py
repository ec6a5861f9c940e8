"""Append-only writer of run-log events.

Every step appends a Started event when it opens and a Success or Failed
event when it closes.  Events wait until ``flush`` stores them in one small
write.  Callers flush once all steps that begin together are open and before
they do any work, so a run that is killed leaves its open steps visible.  Events
are plain Parquet appends, folded on read by ``dimloom.operators.runlog``.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimloom.sources.small import small_frame

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("log_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("procedure_name", T.StringType()),
    T.StructField("step_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_affected", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RunLogWriter:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # Ids grow with the clock so a restarted writer never reuses one.
        self._ids = itertools.count(time.time_ns() // 1000)
        self._pending: list[tuple] = []

    def next_id(self) -> int:
        return next(self._ids)

    def events(self) -> DataFrame:
        try:
            return self.spark.read.schema(EVENT_SCHEMA).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], EVENT_SCHEMA)

    def append(self, *events: tuple) -> None:
        """Queue events with their time; ``flush`` appends them in one small write."""
        self._pending.extend((self.next_id(), *e, _now()) for e in events)

    def flush(self) -> None:
        if self._pending:
            rows, self._pending = self._pending, []
            small_frame(self.spark, rows, EVENT_SCHEMA).write.mode("append").parquet(self.path)


class Step:
    """One step instance: opened on creation, closed by ``success`` or ``failed``."""

    def __init__(self, log: RunLogWriter, run_id: int, procedure: str, step_name: str):
        self.log, self.run_id, self.procedure, self.step_name = log, run_id, procedure, step_name
        self.log_id = log.next_id()
        self.closed = False
        log.append((self.log_id, run_id, procedure, step_name, "Started", None, None))

    def success(self, rows: int | None = None, step_name: str | None = None) -> None:
        self.log.append((self.log_id, self.run_id, self.procedure, step_name or self.step_name, "Success", rows, None))
        self.closed = True

    def failed(self, error: str) -> None:
        self.log.append((self.log_id, self.run_id, self.procedure, self.step_name, "Failed", None, error))
        self.closed = True

