"""Type 1 upsert of one source batch into a dimension.

``scd1_merge`` is the whole load: one full outer join on the normalised
business key labels every key (INSERT, UPDATE, UNCHANGED, RETAINED), and the
new dimension, the action list and the counts are all selections over that
one labelled join.  Nothing is ever deleted, and repeating a load changes
nothing.  ``MERGE INTO`` is not available on plain Parquet, so the merged
dimension is written as a new snapshot by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.time import ntz_literal
from dimloom.operators.compare import TRACKED, row_changed
from dimloom.operators.history import INSERT, RETAINED, UNCHANGED, UPDATE
from dimloom.operators.keys import assign_surrogate_keys
from dimloom.spec import CUSTOMER, TableSpec, dimension_schema


def merge_label(inserts: str | Column, updates: str | Column) -> Column:
    """The log label ``Inserts: n, Updates: m`` in plain decimal digits."""
    i = F.col(inserts) if isinstance(inserts, str) else inserts
    u = F.col(updates) if isinstance(updates, str) else updates
    return F.concat(F.lit("Inserts: "), i.cast("string"), F.lit(", Updates: "), u.cast("string"))


def classify_changes(dim: DataFrame, src: DataFrame, spec: TableSpec = CUSTOMER, mode: str = TRACKED) -> DataFrame:
    """Full outer join of dimension (``d``) and source (``s``) on the normalised key, with ``action``.

    Both sides hold each normalised key once (the source is validated before
    it is staged), so the join cannot multiply rows or concentrate a key.
    """
    d = dim.withColumn("key_norm", spec.match_key()).withColumn("_in_d", F.lit(True))
    s = src.select(*spec.copied).withColumn("key_norm", spec.match_key()).withColumn("_in_s", F.lit(True))
    j = d.alias("d").join(s.alias("s"), "key_norm", "full_outer")
    in_d = F.coalesce(F.col("d._in_d"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    action = (
        F.when(~in_d, F.lit(INSERT))
        .when(~in_s, F.lit(RETAINED))
        .when(row_changed(spec, mode, case_sensitive=spec.case_sensitive), F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )
    return j.withColumn("action", action)


def _merged_columns(spec: TableSpec, as_of: datetime) -> list[Column]:
    """Dimension columns after the load, for every labelled key except inserts."""
    upd = F.col("action") == F.lit(UPDATE)
    derived = spec.derive(ntz_literal(as_of), lambda c: F.col(f"s.{c}"))
    cols = []
    for c in spec.dimension_columns:
        if c == spec.surrogate_key or c in spec.keys:
            new = F.col(f"d.{c}")
        elif c == spec.load_date:
            cols.append(stamp_load_date(F.col(f"d.{c}"), as_of).alias(c))
            continue
        elif c in derived:
            new = derived[c]
        else:
            new = F.col(f"s.{c}")
        cols.append(F.when(upd, new).otherwise(F.col(f"d.{c}")).alias(c))
    return cols


@dataclass
class MergeResult:
    dimension: DataFrame
    classified: DataFrame

    def actions(self, spec: TableSpec = CUSTOMER) -> DataFrame:
        return merge_actions(self.classified, spec)

    def counts(self) -> DataFrame:
        return merge_counts(self.classified)


def stamp_load_date(previous: Column, as_of: datetime) -> Column:
    """Load time of a row after the load: ``as_of`` for inserted and updated rows, else unchanged."""
    written = F.col("action").isin(INSERT, UPDATE)
    return F.when(written, ntz_literal(as_of)).otherwise(previous)


def update_matched(classified: DataFrame, as_of: datetime, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Dimension rows of every labelled key except inserts, as they are after the load.

    Updated rows take all copied columns from the source, derived columns
    recomputed at ``as_of`` and ``load_date = as_of``; both keys are kept.
    Unchanged and retained rows stay as they were.
    """
    return classified.filter(F.col("action") != INSERT).select(*_merged_columns(spec, as_of))


def insert_new(classified: DataFrame, as_of: datetime, start_key: int, spec: TableSpec = CUSTOMER) -> DataFrame:
    """New dimension rows for keys not yet in the dimension, with the next surrogate keys."""
    derived = spec.derive(ntz_literal(as_of), F.col)
    inserts = classified.filter(F.col("action") == INSERT).select(
        "key_norm", *[F.col(f"s.{c}").alias(c) for c in spec.copied]
    )
    keyed = assign_surrogate_keys(inserts, ["key_norm"], spec.surrogate_key, start=start_key)
    return keyed.withColumn("action", F.lit(INSERT)).select(*[
        derived[c].alias(c) if c in derived
        else stamp_load_date(F.lit(None), as_of).alias(c) if c == spec.load_date
        else F.col(c)
        for c in spec.dimension_columns
    ])


def scd1_merge(
    dim: DataFrame,
    src: DataFrame,
    as_of: datetime,
    spec: TableSpec = CUSTOMER,
    mode: str = TRACKED,
    start_key: int | None = None,
) -> MergeResult:
    """Upsert ``src`` into ``dim`` as of ``as_of`` (one clock reading for the whole load).

    New keys get ``max(existing key) + rank by normalised key``; matched rows
    are rewritten only when ``row_changed`` holds, keeping both keys; keys
    missing from the source are kept as they are.  ``start_key`` is the
    highest key already given, when the caller knows it.
    """
    # The labelled join feeds the new dimension, the actions and the counts:
    # compute it once.  It is deterministic, so a lost cached block is simply
    # recomputed.
    classified = classify_changes(dim, src, spec, mode).persist()
    if start_key is None:
        start_key = dim.agg(F.max(spec.surrogate_key)).first()[0] or 0
    schema = dimension_schema(spec)
    out = update_matched(classified, as_of, spec).unionByName(insert_new(classified, as_of, start_key, spec))
    return MergeResult(out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), classified)


def merge_actions(classified: DataFrame, spec: TableSpec = CUSTOMER) -> DataFrame:
    """One row per inserted or updated key: key_norm, the business key as stored and action."""
    return classified.filter(F.col("action").isin(INSERT, UPDATE)).select(
        "key_norm",
        *[F.coalesce(F.col(f"d.{k}"), F.col(f"s.{k}")).alias(k) for k in spec.keys],
        "action",
    )


def merge_counts(classified: DataFrame) -> DataFrame:
    """Inserts, updates, their total and the log label; zeros on an empty load."""
    agg = classified.agg(
        F.count_if(F.col("action") == INSERT).cast("long").alias("inserts"),
        F.count_if(F.col("action") == UPDATE).cast("long").alias("updates"),
    )
    return agg.select(
        "inserts", "updates", (F.col("inserts") + F.col("updates")).alias("total"),
        merge_label("inserts", "updates").alias("label"),
    )
