"""Repairs of a loaded dimension: take out a load that proved wrong, and catch up from the change log.

Both publish a new complete snapshot and log what they did. Surrogate keys
once given stay with their customers, and a key that is no longer in use is
never given to another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators.history import Load, final_state, replay_loads
from dimloom.plans.incremental import newer, split_quarantine
from dimloom.plans.refresh import DimensionRefresh
from dimloom.plans.runlog_writer import Step
from dimloom.sources.snapshots import SnapshotStore

BATCH = "extract_id"


def withdraw_load(refresh: DimensionRefresh, extract_id: int) -> None:
    """Make the dimension what it would be had this extract never been loaded, but for its surrogate keys.

    The other loaded extracts are replayed from staging in one pass. Customers that only the withdrawn extract had
    are gone. Later refreshes and restarts leave the extract out, and withdrawing it again changes nothing. What was
    brought in from the change log has to be caught up again. The dimension's key must be one column.
    """
    current, withdrawn = refresh.dimension.latest(), refresh.withdrawn()
    if current is None or extract_id in withdrawn:
        return
    spec = refresh.spec
    if len(spec.keys) > 1 or spec.source_rows:
        raise ValueError(f"loads of {spec.name} cannot be withdrawn: its rows are not those of the extracts")
    step = Step(refresh.log, refresh.log.next_id(), refresh.load_procedure, f"Withdraw extract {extract_id}")
    refresh.log.flush()
    try:
        rest = {s.last_batch: s for s in refresh.staging.snapshots()
                if s.last_batch not in {*withdrawn, extract_id} and s.last_batch <= current.last_batch}
        loads = [Load(i + 1, b, dt.datetime.fromisoformat(rest[b].details["extracted_at"])) for i, b in enumerate(sorted(rest))]
        dimension = refresh.dimension.empty()
        if loads:
            staged = refresh.staging.read_all(BATCH).filter(F.col(BATCH).isin(list(rest)))
            state = final_state(replay_loads(staged, loads, spec, refresh.mode, BATCH)).drop(spec.surrogate_key)
            keys = refresh.dimension.read(current).select(spec.match_key().alias("key_norm"), spec.surrogate_key)
            dimension = state.join(keys, "key_norm").select(*spec.dimension_columns)
        written = refresh.dimension.write(dimension, current.last_batch, details={**current.details, "withdrawn": extract_id})
        step.success(rows=written.rows)
    except Exception as e:
        step.failed(str(e))
        raise
    finally:
        refresh.log.flush()


def newest_images(changes: DataFrame, refresh: DimensionRefresh) -> DataFrame:
    """Each customer's newest change image; of equally new ones the greatest change_id, then the one that came first."""
    spec = refresh.spec
    before_the_end = F.expr("timestamp_ntz'9999-12-31 00:00:00' - received_at")
    order = F.struct("last_modified_date", "change_id", before_the_end)
    images = changes.groupBy(spec.match_key().alias("key_norm")).agg(F.max_by(F.struct(*spec.source_names), order).alias("image"))
    return images.select("key_norm", "image.*")


def catch_up_from_changes(refresh: DimensionRefresh, changes: DataFrame, as_of: dt.datetime) -> tuple[int, int]:
    """Merge change images that are newer than what the extracts say; returns (inserts, updates).

    An image counts if it is newer than its customer's row in the newest accepted extract that has the customer, or
    if none has. Images without a key or with values over their limits go to the store ``change_quarantine`` with their reason.
    """
    step = Step(refresh.log, refresh.log.next_id(), refresh.load_procedure, "Catch up from change log")
    refresh.log.flush()
    try:
        valid, bad = split_quarantine(changes, refresh.spec)
        current = refresh.dimension.latest()
        last_batch = current.last_batch if current else None
        SnapshotStore(refresh.spark, f"{refresh.root}/change_quarantine").write(bad, last_batch)
        extracted = refresh.staging.read_all(BATCH).filter(~F.col(BATCH).isin(list(refresh.withdrawn())))
        seen = extracted.groupBy(refresh.spec.match_key().alias("key_norm")).agg(
            F.max_by("last_modified_date", BATCH).alias("_extracted"), F.lit(True).alias("_known"),
        )
        images = newest_images(valid, refresh).join(seen, "key_norm", "left")
        due = images.filter(F.col("_known").isNull() | newer("last_modified_date", "_extracted"))
        return refresh.merge_source(step, due.select(*refresh.spec.source_names), as_of, last_batch)
    except Exception as e:
        step.failed(str(e))
        raise
    finally:
        refresh.log.flush()
