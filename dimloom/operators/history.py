"""Replay a whole load history in one shuffle.

A type 1 load sequence is usually run one load at a time (see
``dimloom.plans.refresh``).  To answer questions about every load at once
(what each load inserted, updated, kept; the dimension after each load) this
module replays the history declaratively:

* rows of all accepted loads are shuffled once by normalised business key and
  ordered by load;
* a row is an INSERT when it is the key's first, an UPDATE when it differs
  (in the mode's normal form) from the key's previous row, else UNCHANGED;
* the dimension row after a load is the key's last written (inserted or
  updated) row, found with ``last(..., ignorenulls)`` over the same window;
* keys absent from a load are RETAINED, produced by exploding each state over
  the loads it survives.

Accepted loads hold each normalised key once, so a window partition holds at
most one row per load: no key can be hot.  Surrogate keys are the global rank
of (first load, normalised key), assigned by ``assign_surrogate_keys``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.text import norm_key
from dimloom.operators.compare import EXACT, TRACKED, comparison_struct, differs
from dimloom.operators.keys import assign_surrogate_keys
from dimloom.spec import CUSTOMER, TableSpec

INSERT, UPDATE, UNCHANGED, RETAINED = "INSERT", "UPDATE", "UNCHANGED", "RETAINED"


@dataclass(frozen=True)
class Load:
    """One accepted load: its position in the history, its batch id and as-of time."""

    ord: int
    batch_id: object
    as_of: object


def loads_frame(spark, loads: list[Load], batch: str) -> DataFrame:
    import datetime as dt

    first = loads[0].batch_id if loads else 0
    kind = "date" if isinstance(first, dt.date) else "int" if isinstance(first, int) else "string"
    return spark.createDataFrame(
        [(ld.ord, ld.batch_id, ld.as_of) for ld in loads],
        f"_ord int, {batch} {kind}, _as_of timestamp_ntz",
    )


def dimension_select(spec: TableSpec = CUSTOMER, load_date: str | Column = "load_date") -> list[Column]:
    """Columns of a dimension row, in declared order, from copied columns and ``_as_of``."""
    derived = spec.derive(F.col("_as_of"), F.col)
    cols = []
    for c in spec.dimension_columns:
        if c == spec.load_date:
            cols.append(F.col("_as_of").alias(c))
        elif c in derived:
            cols.append(derived[c].alias(c))
        else:
            cols.append(F.col(c))
    return cols


def replay_loads(
    staged: DataFrame,
    loads: list[Load],
    spec: TableSpec = CUSTOMER,
    mode: str = TRACKED,
    batch: str = "extract_id",
) -> DataFrame:
    """Per (load, key) facts of a history: action, change flags and the row after the load.

    ``staged`` holds the rows of accepted loads only, each normalised key at
    most once per load.  Output columns: ``batch``, ``_ord``, ``key_norm``,
    ``source_customer_id``, ``action``, ``changed``, ``changed_exact``,
    ``_next_ord``, ``_as_of`` (as-of of the load that last wrote the row),
    ``_written_ord`` and the dimension columns.
    """
    spark = staged.sparkSession
    lf = F.broadcast(loads_frame(spark, loads, batch))
    base = (
        staged.join(lf.withColumnRenamed("_as_of", "_load_as_of"), batch)
        .withColumn("key_norm", norm_key(spec.key))
    )
    w = Window.partitionBy("key_norm").orderBy("_ord")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    cmp_mode = comparison_struct(spec, mode)
    is_first = F.lag("_ord").over(w).isNull()
    action = (
        F.when(is_first, F.lit(INSERT))
        .when(differs(F.lag(cmp_mode).over(w), cmp_mode, mode), F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )
    step1 = base.withColumn("action", action).withColumn("_next_ord", F.lead("_ord").over(w))

    written = F.col("action") != F.lit(UNCHANGED)
    copied = spec.non_key_copied
    state = F.struct(*[F.col(c) for c in copied], F.col("_load_as_of").alias("_as_of"), F.col("_ord").alias("_written_ord"))
    exact_now = comparison_struct(spec, EXACT)
    ref_now = comparison_struct(spec, TRACKED)
    last_exact = F.last(F.when(written, exact_now), ignorenulls=True).over(before)
    last_ref = F.last(F.when(written, ref_now), ignorenulls=True).over(before)
    step2 = step1.select(
        batch,
        "_ord",
        "_next_ord",
        "key_norm",
        F.col(spec.key).alias("source_customer_id"),
        "action",
        F.when(~is_first, differs(last_ref, ref_now, TRACKED)).alias("changed"),
        F.when(~is_first, differs(last_exact, exact_now, EXACT)).alias("changed_exact"),
        F.first(spec.key).over(upto).alias(spec.key),
        F.last(F.when(written, state), ignorenulls=True).over(upto).alias("_state"),
    ).select("*", *[F.col(f"_state.{c}").alias(c) for c in [*copied, "_as_of", "_written_ord"]]).drop("_state")

    new_keys = assign_surrogate_keys(
        step2.filter(F.col("action") == INSERT).select("key_norm", "_ord"),
        ["_ord", "key_norm"],
        spec.surrogate_key,
    ).select("key_norm", spec.surrogate_key)
    facts = step2.join(new_keys, "key_norm")
    return facts.select(
        batch, "_ord", "_next_ord", "key_norm", "source_customer_id", "action", "changed",
        "changed_exact", "_as_of", "_written_ord", *dimension_select(spec),
    )


def expand_over_loads(facts: DataFrame, loads: list[Load], batch: str = "extract_id") -> DataFrame:
    """The dimension after every load: each state repeated until the key's next row.

    Adds ``load_ord``, ``batch`` of that load and ``load_action`` (the row's
    own action at its load, RETAINED at later loads).
    """
    n = len(loads)
    ids = F.array(*[F.lit(ld.batch_id) for ld in loads])
    span = F.sequence(F.col("_ord"), F.coalesce(F.col("_next_ord") - 1, F.lit(n)))
    return (
        facts.drop(batch)
        .withColumn("load_ord", F.explode(span))
        .withColumn(batch, F.element_at(ids, F.col("load_ord")))
        .withColumn(
            "load_action",
            F.when(F.col("load_ord") == F.col("_ord"), F.col("action")).otherwise(F.lit(RETAINED)),
        )
    )


def final_state(facts: DataFrame) -> DataFrame:
    """Each key's row after the last load."""
    return facts.filter(F.col("_next_ord").isNull())


def row_versions(facts: DataFrame, spec: TableSpec = CUSTOMER, batch: str = "extract_id") -> DataFrame:
    """Every version of every dimension row, as the load that wrote it left it.

    ``version`` counts from 1; ``replaced_by`` is the load that overwrote it
    (NULL: current); ``changed`` names the copied columns that differ from the
    version before. A key has at most one version per load, so the window is small.
    """
    order = Window.partitionBy("key_norm").orderBy("_ord")
    copied = sorted(spec.non_key_copied)
    before = F.lag(F.struct(*copied)).over(order)
    written = facts.filter(F.col("action").isin(INSERT, UPDATE)).withColumns({
        "version": F.row_number().over(order), "replaced_by": F.lead(batch).over(order), "_before": before,
    })
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in copied]))
    return written.select(
        spec.surrogate_key, "version", batch, "replaced_by", F.when(F.col("version") > 1, differing).alias("changed"),
        *[c for c in spec.dimension_columns if c != spec.surrogate_key],
    )
