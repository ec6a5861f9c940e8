"""The history of weekly full extracts and its replay.

``ExtractHistory`` validates every extract in one pass, lists the accepted
ones in order (a short list: one entry per extract) and replays their loads
with ``replay_loads``.  All per-load reports (actions, counts, the dimension
after each load) are selections over that one replay.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators.constraints import extract_verdicts
from dimloom.operators.history import (
    INSERT,
    RETAINED,
    UNCHANGED,
    UPDATE,
    Load,
    expand_over_loads,
    final_state,
    replay_loads,
)
from dimloom.operators.compare import TRACKED
from dimloom.spec import CUSTOMER, TableSpec

BATCH = "extract_id"


@dataclass
class ExtractHistory:
    snapshots: DataFrame
    spec: TableSpec = CUSTOMER
    mode: str = TRACKED
    _verdicts: list | None = field(default=None, repr=False)
    _facts: DataFrame | None = field(default=None, repr=False)

    @property
    def verdicts(self) -> list:
        """One row per extract (extract_id, extracted_at, accepted, rows_staged, violations)."""
        if self._verdicts is None:
            times = self.snapshots.groupBy(BATCH).agg(F.min("extracted_at").alias("extracted_at"))
            rows = extract_verdicts(self.snapshots, self.spec, BATCH).join(times, BATCH)
            self._verdicts = sorted(rows.collect(), key=lambda r: r[BATCH])
        return self._verdicts

    def verdicts_frame(self) -> DataFrame:
        spark = self.snapshots.sparkSession
        return spark.createDataFrame(
            [(r[BATCH], r["extracted_at"], r["accepted"], r["rows_staged"], r["violations"]) for r in self.verdicts],
            f"{BATCH} int, extracted_at timestamp_ntz, accepted boolean, rows_staged bigint, violations array<string>",
        )

    @property
    def loads(self) -> list[Load]:
        accepted = [r for r in self.verdicts if r["accepted"]]
        return [Load(i + 1, r[BATCH], r["extracted_at"]) for i, r in enumerate(accepted)]

    def staged(self) -> DataFrame:
        """Rows of accepted extracts, as staged."""
        ids = [ld.batch_id for ld in self.loads]
        return self.snapshots.filter(F.col(BATCH).isin(ids))

    @property
    def facts(self) -> DataFrame:
        if self._facts is None:
            self._facts = replay_loads(self.staged(), self.loads, self.spec, self.mode, BATCH)
        return self._facts

    def final_dimension(self) -> DataFrame:
        if not self.loads:
            from dimloom.spec import dimension_schema

            return self.snapshots.sparkSession.createDataFrame([], dimension_schema(self.spec))
        return final_state(self.facts).select(*self.spec.dimension_columns)

    def dimension_after_each_load(self) -> DataFrame:
        return expand_over_loads(self.facts, self.loads, BATCH)

    def action_counts(self) -> DataFrame:
        """Per accepted load: inserts, updates, unchanged, retained and dimension size after it."""
        spark = self.snapshots.sparkSession
        per_load = self.facts.groupBy("_ord").agg(
            F.count_if(F.col("action") == INSERT).alias("inserts"),
            F.count_if(F.col("action") == UPDATE).alias("updates"),
            F.count_if(F.col("action") == UNCHANGED).alias("unchanged"),
        )
        loads = spark.createDataFrame([(ld.ord, ld.batch_id) for ld in self.loads], f"_ord int, {BATCH} int")
        counts = loads.join(per_load, "_ord", "left").fillna(0, ["inserts", "updates", "unchanged"])
        # One row per load: a running sum over this short list gives the
        # dimension size after each load.
        from pyspark.sql import Window

        size = F.sum("inserts").over(Window.orderBy("_ord").rowsBetween(Window.unboundedPreceding, 0))
        return counts.select(
            BATCH,
            "_ord",
            F.col("inserts").cast("long").alias("inserts"),
            F.col("updates").cast("long").alias("updates"),
            F.col("unchanged").cast("long").alias("unchanged"),
            (size - F.col("inserts") - F.col("updates") - F.col("unchanged")).cast("long").alias("retained"),
            size.cast("long").alias("dimension_rows"),
        )

    def classified(self) -> DataFrame:
        """Every key of every load with its action (RETAINED for keys the load lacks)."""
        expanded = self.dimension_after_each_load()
        return expanded.select(
            BATCH,
            "load_ord",
            "key_norm",
            F.when(F.col("load_action") == INSERT, F.col("source_customer_id"))
            .otherwise(F.col(self.spec.key))
            .alias(self.spec.key),
            F.col("load_action").alias("action"),
            self.spec.surrogate_key,
        )


__all__ = ["ExtractHistory", "INSERT", "UPDATE", "UNCHANGED", "RETAINED", "BATCH"]
