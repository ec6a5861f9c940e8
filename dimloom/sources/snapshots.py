"""Versioned snapshots on plain Parquet.

Overwriting a path that is being read deletes the data first, and Parquet
has no transactions, so every write goes to a new folder and is published by
a manifest written afterwards:

* ``<root>/data/snapshot_version=<version>-<token>/snapshot_batch=<batch>/``: the
  snapshot, written by one Spark job; the batch is the last one it includes;
* ``<root>/manifest/<version>-<token>/``: a one-row JSON table naming the data
  folder, the last batch it includes, its row count and free-form details.

A snapshot exists for readers only once its manifest exists, so a writer
stopped at any point leaves at worst an unreferenced data folder that is
never read.  A writer can also look at a stored copy before it publishes it.
One writer per store is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.sources.small import small_frame

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("last_batch", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("details", T.StringType()),
])


class SnapshotStopped(RuntimeError):
    """Raised by a stop hook to interrupt a write (used to test restarts)."""


@dataclass(frozen=True)
class Snapshot:
    version: int
    path: str
    last_batch: int | None
    rows: int | None
    details: dict


@dataclass(frozen=True)
class StoredCopy:
    """A written snapshot that is not published yet, and what was measured while it was written."""

    version: int
    token: str
    path: str
    last_batch: int | None
    rows: int
    measures: dict


class SnapshotStore:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self._known: list[Snapshot] | None = None

    # ---- reading -----------------------------------------------------------
    def snapshots(self) -> list[Snapshot]:
        """Published snapshots, oldest first (one small row each).

        The list is read once per store object and then kept up to date by
        ``write``: one writer per store is assumed.
        """
        if self._known is None:
            self._known = self._read_manifests()
        return list(self._known)

    def _read_manifests(self) -> list[Snapshot]:
        try:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/manifest/*").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        out = [Snapshot(r.version, r.path, r.last_batch, r.rows, json.loads(r.details or "{}")) for r in rows]
        return sorted(out, key=lambda s: s.version)

    def latest(self) -> Snapshot | None:
        snaps = self.snapshots()
        return snaps[-1] if snaps else None

    def read(self, snap: Snapshot | StoredCopy) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        df = reader.parquet(snap.path)
        if self.schema is not None:
            df = df.select(*[F.col(f.name) for f in self.schema.fields])
        return df

    def read_all(self, batch: str, snapshots: Sequence[Snapshot] | None = None) -> DataFrame:
        """Rows of all published snapshots, or of those given, in one scan; column ``batch`` says which batch each included last."""
        paths = [snap.path for snap in (self.snapshots() if snapshots is None else snapshots)]
        if not paths:
            return self.empty().withColumn(batch, F.lit(None).cast("int"))
        schema = T.StructType([*self.schema.fields, T.StructField("snapshot_batch", T.IntegerType())])
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*paths)
        return rows.select(*[F.col(f.name) for f in self.schema.fields], F.col("snapshot_batch").alias(batch))

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    # ---- writing -----------------------------------------------------------
    def conform(self, df: DataFrame) -> DataFrame:
        """``df`` with the columns and types of the store."""
        if self.schema is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def store(self, df: DataFrame, last_batch: int | None, measures: Mapping[str, Column] | None = None) -> StoredCopy:
        """Write ``df`` without publishing it, counting its rows and taking ``measures`` (aggregates) in the same pass."""
        latest, token = self.latest(), uuid.uuid4().hex[:8]
        version = (latest.version + 1) if latest else 1
        batch = "__HIVE_DEFAULT_PARTITION__" if last_batch is None else last_batch
        path = f"{self.root}/data/snapshot_version={version:08d}-{token}/snapshot_batch={batch}"
        out = self.conform(df)
        if self.partition_by:
            # Range-partition on the layout columns so each task writes few folders.
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartitionByRange(n, *self.partition_by, *self.sort_by)
        if self.sort_by:
            out = out.sortWithinPartitions(*self.partition_by, *self.sort_by)
        seen = Observation(f"rows_{token}")
        out = out.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in (measures or {}).items()])
        writer = out.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        found = dict(seen.get)
        return StoredCopy(version, token, path, last_batch, int(found.pop("rows")), found)

    def publish(self, *copies: StoredCopy, details: dict | None = None) -> Snapshot:
        """Make stored copies visible to readers, in one write; returns the newest."""
        found = [Snapshot(c.version, c.path, c.last_batch, c.rows, details or {}) for c in copies]
        rows = [(s.version, s.path, s.last_batch, s.rows, json.dumps(s.details, default=str)) for s in found]
        name = f"{copies[-1].version:08d}-{copies[-1].token}"
        small_frame(self.spark, rows, MANIFEST_SCHEMA).write.mode("errorifexists").json(f"{self.root}/manifest/{name}")
        self._known = [*self.snapshots(), *found]
        return found[-1]

    def write(
        self, df: DataFrame, last_batch: int | None, details: dict | None = None, before_publish: Callable[[], None] | None = None,
    ) -> Snapshot:
        """Write ``df`` as the next snapshot and publish it.

        ``before_publish`` runs after the data is written and before the
        manifest, which is where a crash leaves an unpublished folder.
        """
        copy = self.store(df, last_batch)
        if before_publish is not None:
            before_publish()
        return self.publish(copy, details=details)

    def write_history(self, df: DataFrame, batch: str, rows: Mapping[int, int]) -> None:
        """Write the snapshots of several batches in one pass and publish them together.

        ``df`` holds the rows of every snapshot, with its whole-number batch in
        column ``batch``; ``rows`` gives each batch's row count, in order.
        """
        latest, token = self.latest(), uuid.uuid4().hex[:8]
        version = (latest.version + 1) if latest else 1
        folder = f"{self.root}/data/snapshot_version={version:08d}-{token}"
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], F.col(batch).cast("int").alias("snapshot_batch"))
        # Ranges keep a batch's rows in few files without putting a whole snapshot into one task.
        out.repartitionByRange(n, "snapshot_batch", *self.sort_by).write.partitionBy("snapshot_batch").parquet(folder)
        self.publish(*[
            StoredCopy(version + at, token, f"{folder}/snapshot_batch={b}", b, count, {}) for at, (b, count) in enumerate(rows.items())
        ])
