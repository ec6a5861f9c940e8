"""Keep the customer dimension current from a stream of change images.

Per micro-batch: quarantine rows with a NULL key or an over-long value, keep
each key's newest image of the batch (an aggregation that combines
map-side, so a hot key is cheap), and join it to the dimension rows of the
same keys.  Only rows that the batch adds or changes are written; see
``dimloom.sources.keyed``.  The newest image wins whatever the arrival order (greatest last_modified_date, then
change_id); a winning image that differs in any copied column rewrites the
row (exact mode), new keys get the next surrogate keys.  Each write records
its micro-batch, so a batch replayed after a restart is
skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.time import ntz_literal
from dimloom.functions.text import norm_key
from dimloom.operators.compare import EXACT, comparison_struct, differs
from dimloom.operators.keys import assign_surrogate_keys
from dimloom.plans.incremental import split_quarantine
from dimloom.sources.keyed import COMPLETE_EVERY, KeyedTable
from dimloom.sources.snapshots import SnapshotStore
from dimloom.spec import CUSTOMER, TableSpec, dimension_schema
from dimloom.streaming.sources import run_available


def _state_schema(spec: TableSpec) -> T.StructType:
    fields = [
        T.StructField("key_norm", T.StringType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("last_modified_date", T.TimestampNTZType()),
    ]
    return T.StructType(fields + dimension_schema(spec).fields)


def upsert_change_stream(changes: DataFrame, root: str, spec: TableSpec = CUSTOMER, complete_every: int = COMPLETE_EVERY) -> DataFrame:
    spark = changes.sparkSession
    dimension = KeyedTable(spark, f"{root}/dimension", _state_schema(spec), "key_norm", complete_every)
    quarantine = SnapshotStore(spark, f"{root}/quarantine")
    schema = _state_schema(spec)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = dimension.latest()
        if latest is not None and latest.last_batch is not None and latest.last_batch >= batch_id:
            return  # already applied before a restart
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        valid, bad = split_quarantine(batch, spec)
        refused = quarantine.latest()
        if refused is None or refused.last_batch < batch_id:
            quarantine.write(bad, last_batch=batch_id)
        cols = [c for c in spec.source_names if c != "last_modified_date"]
        best = (
            valid.groupBy(norm_key(spec.key).alias("key_norm"))
            .agg(F.max(F.struct("last_modified_date", "change_id", "received_at", *cols)).alias("_b"))
            .select("key_norm", "_b.*")
            .drop("received_at").persist()
        )
        current = dimension.rows(keys=best)
        max_key = int(latest.details.get("max_key", 0)) if latest else 0
        j = best.alias("s").join(current.alias("d"), "key_norm", "left")
        in_d = F.col(f"d.{spec.surrogate_key}").isNotNull()
        newer = in_d & (F.struct("s.last_modified_date", "s.change_id") > F.struct("d.last_modified_date", "d.change_id"))
        rewrite = newer & differs(
            comparison_struct(spec, EXACT, lambda c: F.col(f"d.{c}")),
            comparison_struct(spec, EXACT, lambda c: F.col(f"s.{c}")),
            EXACT,
        )
        j = j.withColumn("_newer", newer).withColumn("_rewrite", rewrite).persist()
        derived = spec.derive(ntz_literal(as_of), F.col)
        from_source = spec.derive(ntz_literal(as_of), lambda c: F.col(f"s.{c}"))

        kept_cols = []
        for f in schema.fields:
            c = f.name
            if c == "key_norm":
                kept_cols.append(F.col("key_norm"))
            elif c in ("change_id", "last_modified_date"):
                kept_cols.append(F.when(F.col("_newer"), F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c))
            elif c in (spec.surrogate_key, spec.key):
                kept_cols.append(F.col(f"d.{c}").alias(c))
            elif c == spec.load_date:
                kept_cols.append(F.when(F.col("_rewrite"), ntz_literal(as_of)).otherwise(F.col(f"d.{c}")).alias(c))
            elif c in derived:
                kept_cols.append(F.when(F.col("_rewrite"), from_source[c]).otherwise(F.col(f"d.{c}")).alias(c))
            else:
                kept_cols.append(F.when(F.col("_rewrite"), F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c))
        kept = j.filter("_newer").select(*kept_cols)
        new_rows = j.filter(~in_d).select(
            "key_norm", *[F.col(f"s.{c}").alias(c) for c in ["change_id", "last_modified_date", *spec.copied]]
        )
        inserted = assign_surrogate_keys(new_rows, ["key_norm"], spec.surrogate_key, start=max_key)
        inserted = inserted.select(*[
            derived[f.name].alias(f.name) if f.name in derived
            else ntz_literal(as_of).alias(f.name) if f.name == spec.load_date
            else F.col(f.name)
            for f in schema.fields
        ])
        n_new = inserted.count()
        dimension.write(kept.unionByName(inserted), last_batch=batch_id, details={"max_key": max_key + n_new})
        j.unpersist()
        best.unpersist()

    run_available(
        changes.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_progress/upsert")
    )
    return dimension.rows()
