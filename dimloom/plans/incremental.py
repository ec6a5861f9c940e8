"""Apply the upstream change log to the dimension as daily batches.

Images are batched by the calendar date they arrived.  Per normalised key a
batch keeps its newest image (greatest last_modified_date, then change_id)
and drops it unless it is newer than every image kept for that key in
earlier batches, so late and re-delivered images never overwrite newer
ones.  Kept images are merged in batch order as a type 1 load (tracked
mode), as of the midnight after the batch date.

Both steps are aggregations that combine map-side: the house account, which
holds a large share of all images, is reduced per task before any shuffle.
The per-key comparison across batches then sees at most one row per batch.
The merge itself is the one-pass history replay.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.text import norm_key
from dimloom.operators.constraints import NULL_KEY, TOO_LONG, any_too_long
from dimloom.operators.history import INSERT, UPDATE, Load, expand_over_loads, final_state, replay_loads
from dimloom.operators.merge import scd1_merge
from dimloom.plans.runlog_writer import RunLogWriter, Step
from dimloom.sources.snapshots import SnapshotStore
from dimloom.spec import CUSTOMER, TableSpec, dimension_schema

BATCH = "batch_date"


def split_quarantine(changes: DataFrame, spec: TableSpec = CUSTOMER) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``): NULL key or a value over its limit."""
    reason = (
        F.when(F.col(spec.key).isNull(), F.lit(NULL_KEY))
        .when(any_too_long(spec), F.lit(TOO_LONG))
    )
    tagged = changes.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def newest_per_batch(valid: DataFrame, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Per (arrival date, normalised key): the image with the greatest last_modified_date, then change_id.

    Two deliveries of one image that still differ are settled by the later
    ``received_at``.
    """
    cols = [c for c in spec.source_names if c != "last_modified_date"]
    order = F.struct("last_modified_date", "change_id", "received_at")
    best = F.max_by(F.struct("last_modified_date", "change_id", *cols), order).alias("_b")
    return (
        valid.groupBy(F.to_date("received_at").alias(BATCH), norm_key(spec.key).alias("key_norm"))
        .agg(best)
        .select(BATCH, "key_norm", "_b.*")
    )


def kept_images(best: DataFrame) -> DataFrame:
    """Drop a batch's image unless it is newer than all earlier batches' images of the key."""
    w = Window.partitionBy("key_norm").orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    marked = best.withColumns({"_before": F.max("last_modified_date").over(w), "_first": F.count("*").over(w) == 0})
    return marked.filter(F.col("_first") | newer("last_modified_date", "_before")).drop("_before", "_first")


def newer(time: str, than: str) -> F.Column:
    """``time`` is later; NULL is earlier than any time and equal to NULL, so an undated image never replaces another."""
    return F.col(time).isNotNull() & (F.col(than).isNull() | (F.col(time) > F.col(than)))


@dataclass
class ChangeLogHistory:
    changes: DataFrame
    spec: TableSpec = CUSTOMER
    _loads: list | None = field(default=None, repr=False)

    def __post_init__(self):
        self.valid, self.quarantine = split_quarantine(self.changes, self.spec)

    @property
    def loads(self) -> list[Load]:
        """One load per arrival date, as of the next midnight (one small row per day)."""
        if self._loads is None:
            days = sorted(r[0] for r in self.valid.select(F.to_date("received_at")).distinct().collect())
            self._loads = [
                Load(i + 1, d, dt.datetime.combine(d + dt.timedelta(days=1), dt.time())) for i, d in enumerate(days)
            ]
        return self._loads

    def kept(self) -> DataFrame:
        return kept_images(newest_per_batch(self.valid, self.spec))

    def facts(self) -> DataFrame:
        return replay_loads(self.kept(), self.loads, self.spec, batch=BATCH)

    def final_dimension(self) -> DataFrame:
        return final_state(self.facts()).select(*self.spec.dimension_columns)


def run_incremental(changes: DataFrame, root: str, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Backfill the change log: what ``DailyChangeLoad`` would have written day by day, in one replay.

    Writes under ``root``: ``quarantine`` (rows with their reason),
    ``dimension`` (a snapshot per batch), ``applied`` (per key the newest
    applied last_modified_date) and ``run_log`` (each batch with its inserts and
    updates). Returns the dimension after the last batch, read back.
    """
    h = ChangeLogHistory(changes, spec)
    spark = changes.sparkSession
    h.quarantine.write.mode("errorifexists").parquet(f"{root}/quarantine")
    store = SnapshotStore(spark, f"{root}/dimension", dimension_schema(spec), sort_by=(spec.surrogate_key,))
    if not h.loads:
        return store.empty()
    # Read by the replay and for the newest images: worked out once.
    h.kept().write.parquet(f"{root}/kept")
    kept = spark.read.parquet(f"{root}/kept")
    kept.groupBy("key_norm").agg(F.max("last_modified_date").alias("applied_last_modified")).write.parquet(f"{root}/applied")
    facts = replay_loads(kept, h.loads, spec, batch=BATCH).persist()
    counts = {r[BATCH]: r for r in facts.groupBy(BATCH).agg(
        F.count_if(F.col("action") == INSERT).alias("inserts"), F.count_if(F.col("action") == UPDATE).alias("updates"),
    ).collect()}

    log, rows, size = RunLogWriter(spark, f"{root}/run_log"), {}, 0
    run_id = log.next_id()
    for load in h.loads:
        found = counts.get(load.batch_id)
        inserts, updates = (found["inserts"], found["updates"]) if found else (0, 0)
        size += inserts
        rows[batch_number(load.batch_id)] = size
        step = Step(log, run_id, f"usp_LoadDim{spec.name}", f"Batch {load.batch_id.isoformat()}")
        step.success(rows=inserts + updates, step_name=f"Inserts: {inserts}, Updates: {updates}")
    after = expand_over_loads(facts, h.loads, BATCH).withColumn(BATCH, F.date_format(BATCH, "yyyyMMdd").cast("int"))
    store.write_history(after, BATCH, rows)
    log.flush()
    facts.unpersist()
    return store.read(store.latest())


def batch_number(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


class DailyChangeLoad:
    """The daily job: apply one arrival day of change images to the newest dimension snapshot.

    Keeps, next to the dimension, a snapshot of the newest applied
    last_modified_date per key, so a day's image is applied only when it is
    newer than everything applied before; logs each batch with its counts.
    """

    def __init__(self, spark, root: str, spec: TableSpec = CUSTOMER):
        self.spark, self.spec = spark, spec
        self.dimension = SnapshotStore(spark, f"{root}/dimension", dimension_schema(spec))
        self.applied = SnapshotStore(spark, f"{root}/applied", T.StructType([
            T.StructField("key_norm", T.StringType()), T.StructField("applied_last_modified", T.TimestampNTZType()),
        ]))
        self.quarantine = SnapshotStore(spark, f"{root}/quarantine")
        self.log = RunLogWriter(spark, f"{root}/run_log")

    def apply_day(self, changes: DataFrame, day: dt.date) -> tuple[int, int]:
        """Apply the images that arrived on ``day`` (as of the next midnight); returns (inserts, updates)."""
        run_id = self.log.next_id()
        step = Step(self.log, run_id, "usp_LoadDimCustomer", f"Batch {day.isoformat()}")
        self.log.flush()
        try:
            batch = changes.filter(F.to_date("received_at") == F.lit(day))
            valid, bad = split_quarantine(batch, self.spec)
            batch_no = batch_number(day)
            if batch_no not in {s.last_batch for s in self.quarantine.snapshots()}:
                self.quarantine.write(bad, last_batch=batch_no)
            best = newest_per_batch(valid, self.spec)
            applied_snap, dim_snap = self.applied.latest(), self.dimension.latest()
            applied = self.applied.read(applied_snap) if applied_snap else self.applied.empty()
            known = applied.withColumn("_known", F.lit(True))
            kept = best.join(known, "key_norm", "left").filter(
                F.col("_known").isNull() | newer("last_modified_date", "applied_last_modified")
            )
            dim = self.dimension.read(dim_snap) if dim_snap else self.dimension.empty()
            as_of = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            max_key = int(dim_snap.details.get("max_key", 0)) if dim_snap else 0
            result = scd1_merge(dim, kept.select(*self.spec.source_names), as_of, self.spec, start_key=max_key)
            counts = result.counts().first()
            inserts, updates = int(counts["inserts"]), int(counts["updates"])
            self.dimension.write(result.dimension, last_batch=batch_no, details={"max_key": max_key + inserts})
            newest = applied.unionByName(kept.select("key_norm", F.col("last_modified_date").alias("applied_last_modified")))
            self.applied.write(
                newest.groupBy("key_norm").agg(F.max("applied_last_modified").alias("applied_last_modified")),
                last_batch=batch_no,
            )
            result.classified.unpersist()
            step.success(rows=inserts + updates, step_name=counts["label"])
            return inserts, updates
        except Exception as e:
            step.failed(str(e))
            raise
        finally:
            self.log.flush()
