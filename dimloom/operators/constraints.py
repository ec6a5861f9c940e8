"""Schema and constraint enforcement on staged extracts.

Parquet accepts NULLs in NOT NULL columns and has no primary keys, so the
constraints of the staging table are operators here.  Each check returns the
offending rows; a load refuses the whole extract if any check returns rows.
Checks group by ``batch`` columns (the extract id) so one pass validates any
number of extracts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.text import longer_than, norm_key
from dimloom.spec import CUSTOMER, TableSpec

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
TOO_LONG = "too_long"


def _labels(pairs: Sequence[tuple[Column, str]]) -> Column:
    """Sorted array of the labels whose condition holds."""
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in pairs])))


def too_long_columns(spec: TableSpec = CUSTOMER) -> list[tuple[Column, str]]:
    return [(longer_than(c, n), c) for c, n in spec.limits.items()]


def any_too_long(spec: TableSpec = CUSTOMER) -> Column:
    out = F.lit(False)
    for c, _ in too_long_columns(spec):
        out = out | c
    return F.coalesce(out, F.lit(False))


def conform_schema(df: DataFrame, spec: TableSpec = CUSTOMER, keep: Sequence[str] = ("extract_id",)) -> DataFrame:
    """Rows with a value that does not fit its declared type or length.

    Typed columns pass the type test as they are; text columns are tried as
    the declared type with ``try_cast``.  NULL never violates.  ``errors`` is
    the sorted list of offending column names.
    """
    checks = []
    present = dict(df.dtypes)
    for c in spec.source_columns:
        if c.name not in present:
            continue
        bad = F.lit(False)
        if present[c.name] != c.dtype.simpleString():
            bad = F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.dtype).isNull()
        if c.max_length:
            bad = bad | F.coalesce(longer_than(c.name, c.max_length), F.lit(False))
        checks.append((bad, c.name))
    errors = _labels(checks)
    return (
        df.select(*keep, spec.key, errors.alias("errors"))
        .filter(F.size("errors") > 0)
    )


def enforce_not_null(df: DataFrame, cols: Sequence[str] = CUSTOMER.required) -> DataFrame:
    """Rows with a NULL in a required column (an empty or blank key is not NULL)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def enforce_unique(df: DataFrame, key: str = CUSTOMER.key, batch: Sequence[str] = ("extract_id",)) -> DataFrame:
    """Normalised keys held by more than one row of a batch; never picks a survivor.

    The aggregation combines map-side, so a key held by a large share of the
    rows still reduces to one small partial row per task before the shuffle.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(*batch, norm_key(key).alias("key_norm"))
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set(key)).alias("spellings"))
        .filter(F.col("rows") > 1)
    )


def quarantine_reasons(df: DataFrame, spec: TableSpec = CUSTOMER, batch: Sequence[str] = ("extract_id",)) -> DataFrame:
    """Every input row with all its reasons (null_key, duplicate_key, too_long).

    Duplicate keys are found by aggregation and joined back rather than by a
    window, so a hot key is pre-aggregated before the shuffle and the join can
    be split by adaptive skew handling.  Rows without a reason get an empty
    array; callers filter on ``size(reasons) > 0``.
    """
    keyed = df.withColumn("_key_norm", norm_key(spec.key))
    dups = (
        keyed.filter(F.col("_key_norm").isNotNull())
        .groupBy(*batch, "_key_norm")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*batch, "_key_norm", F.lit(True).alias("_dup"))
    )
    joined = keyed.join(dups, [*batch, "_key_norm"], "left")
    reasons = _labels([
        (F.coalesce(F.col("_dup"), F.lit(False)), DUPLICATE_KEY),
        (F.col(spec.key).isNull(), NULL_KEY),
        (any_too_long(spec), TOO_LONG),
    ])
    return joined.withColumn("reasons", reasons).drop("_key_norm", "_dup")


def row_measures(spec: TableSpec = CUSTOMER) -> dict[str, Column]:
    """Aggregates that one pass over an extract can take: rows that break a row-level rule, and the extract's fingerprint.

    The fingerprint is a sum of row hashes, so it does not depend on the order
    of rows.  NULLs leave a hash as it is, hence the flags beside the values.
    """
    names = [c.name for c in spec.source_columns]
    row = F.xxhash64(*names, F.array(*[F.col(c).isNull() for c in names]))
    missing = F.lit(False)
    for k in spec.keys:
        missing = missing | F.col(k).isNull()
    return {
        NULL_KEY: F.count_if(missing),
        TOO_LONG: F.count_if(any_too_long(spec)),
        "fingerprint": F.sum(row.cast("decimal(38,0)")).cast("string"),
    }


def extract_verdicts(df: DataFrame, spec: TableSpec = CUSTOMER, batch: str = "extract_id") -> DataFrame:
    """One row per batch: accepted, rows_staged (NULL when refused) and violation labels.

    Two aggregations, both combined map-side: duplicate groups per batch, and
    row-level NULL-key and length violations per batch.
    """
    dup_groups = (
        df.filter(F.col(spec.key).isNotNull())
        .groupBy(batch, norm_key(spec.key).alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(batch)
        .agg(F.count_if(F.col("n") > 1).alias("dup_groups"))
    )
    rows = df.groupBy(batch).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(spec.key).isNull()).alias("null_keys"),
        F.count_if(any_too_long(spec)).alias("too_long_rows"),
    )
    v = rows.join(dup_groups, batch, "left").fillna(0, ["dup_groups"])
    violations = _labels([
        (F.col("dup_groups") > 0, DUPLICATE_KEY),
        (F.col("null_keys") > 0, NULL_KEY),
        (F.col("too_long_rows") > 0, TOO_LONG),
    ])
    return v.select(
        batch,
        (F.size(violations) == 0).alias("accepted"),
        F.when(F.size(violations) == 0, F.col("rows")).alias("rows_staged"),
        violations.alias("violations"),
    )


def apply_defaults(df: DataFrame, spec: TableSpec = CUSTOMER, load_time: Column | None = None) -> DataFrame:
    """Add omitted columns with their declared default; explicit NULLs stay NULL.

    The only default of the customer source is the load time for
    ``last_modified_date``; columns that are present are never touched, so
    this is not a NULL replacement.
    """
    present = set(df.columns)
    fills = {}
    for name, default in spec.defaults.items():
        if name in present:
            continue
        value = load_time if default == "load_time" else F.lit(default)
        fills[name] = value.cast(spec.types[name])
    return df.withColumns(fills) if fills else df


def map_columns(df: DataFrame, spec: TableSpec = CUSTOMER, keep: Sequence[str] = ()) -> DataFrame:
    """Staged rows projected to the columns the dimension copies, values untouched.

    Columns staged only for the load (contact method, modification time) are dropped.
    """
    return df.select(*keep, *spec.copied)
