"""A keyed table that takes many small changes.

Each write stores only the rows that are new or changed. Readers take each
key's newest row since the last complete copy, which is written anew once
``complete_every`` writes have passed. So a small batch costs a small write
however large the table is, and reads never look at more than that many parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.sources.snapshots import Snapshot, SnapshotStore

COMPLETE_EVERY = 50


class KeyedTable:
    """Rows of one ``key`` column each. Batches are numbered in rising order."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, complete_every: int = COMPLETE_EVERY):
        self.store, self.key, self.complete_every = SnapshotStore(spark, root, schema), key, complete_every

    def latest(self) -> Snapshot | None:
        return self.store.latest()

    def _parts(self) -> list[Snapshot]:
        parts = []
        for snap in reversed(self.store.snapshots()):
            parts.append(snap)
            if snap.details.get("complete"):
                break
        return parts

    def rows(self, keys: DataFrame | None = None) -> DataFrame:
        """The current rows, or only those whose key is in ``keys``."""
        parts = self._parts()
        stored = self.store.read_all("_batch", parts)
        if keys is not None:
            stored = stored.join(keys.select(self.key), self.key, "left_semi")
        if len(parts) > 1:
            stored = stored.groupBy(self.key).agg(F.max_by(F.struct(*self.store.schema.names), "_batch").alias("_row")).select("_row.*")
        return stored.select(*self.store.schema.names)

    def write(self, changed: DataFrame, last_batch: int, details: dict | None = None) -> Snapshot:
        """Store the new and changed rows of a batch, at most one for each key."""
        parts = self._parts()
        complete = not parts or len(parts) >= self.complete_every
        if parts and complete:
            changed = self.rows().join(changed.select(self.key), self.key, "left_anti").unionByName(changed)
        return self.store.write(changed, last_batch, details={**(details or {}), "complete": complete})
