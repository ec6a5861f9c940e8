"""Jobs that measure the customer load's data contract and run its health checks.

The dimension is the one the extract history produces (replayed in one
pass); the source is the newest accepted extract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.time import ntz_literal
from dimloom.functions import derive as D
from dimloom.functions.text import norm_key
from dimloom.jobs.refresh import refreshed
from dimloom.operators import contract as K
from dimloom.operators import checks as CK
from dimloom.operators.check_suite import Check, count_where, run_checks
from dimloom.operators.checks import status_domain_violation
from dimloom.operators.runlog import FAILED, STARTED, run_log
from dimloom.plans.extracts import BATCH, ExtractHistory
from dimloom.plans.profile import RunningProfile
from dimloom.sources.tables import read_table
from dimloom.spec import CUSTOMER
from dimloom.workspace import ensure_rdd_checkpoint_dir, new_work_dir

SNAPSHOTS = "crm_snapshots"
EVENTS = "etl_log_events"


class _Load:
    """The replayed history with its newest accepted extract."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.snapshots = read_table(spark, data_dir, SNAPSHOTS)
        self.history = ExtractHistory(self.snapshots)
        loads = self.history.loads
        if loads:
            self.last_id, self.last_as_of = loads[-1].batch_id, loads[-1].as_of
            self.newest = self.snapshots.filter(F.col(BATCH) == self.last_id)
        else:
            # Every extract was refused: the dimension and the staging are empty.
            self.last_id, self.last_as_of = None, None
            self.newest = self.snapshots.filter(F.lit(False))
        # Profiles and checks ask several questions of the same dimension:
        # write it once to the checkpoint folder and read it from there.
        ensure_rdd_checkpoint_dir(spark)
        self.dimension = self.history.final_dimension().checkpoint(eager=True)


def profile_datasets(spark: SparkSession, data_dir: str, load: _Load | None = None) -> DataFrame:
    ld = load or _Load(spark, data_dir)
    events = read_table(spark, data_dir, EVENTS)
    parts = [
        ld.snapshots.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(SNAPSHOTS).alias("name"), F.lit("source").alias("role"), "row_count"),
        ld.newest.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("staging").alias("name"), F.lit("staging").alias("role"), "row_count"),
        ld.dimension.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("dimension").alias("name"), F.lit("target").alias("role"), "row_count"),
        events.agg(F.count_distinct("log_id").alias("row_count")).select(F.lit("run_log").alias("name"), F.lit("log").alias("role"), "row_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_columns(spark: SparkSession, data_dir: str, load: _Load | None = None) -> DataFrame:
    ld = load or _Load(spark, data_dir)
    src_roles = {c: (K.BUSINESS if c == CUSTOMER.key else K.SOURCE) for c in CUSTOMER.source_names}
    tgt_roles = {c: K.target_role(c) for c in CUSTOMER.dimension_columns}
    src = K.profile_columns(ld.newest.select(*CUSTOMER.source_names), "source", src_roles)
    tgt = K.profile_columns(ld.dimension, "target", tgt_roles)
    return src.unionByName(tgt)


def data_dictionary(spark: SparkSession, data_dir: str, load: _Load | None = None) -> DataFrame:
    return K.data_dictionary((load or _Load(spark, data_dir)).dimension)


def mapping_report(spark: SparkSession, data_dir: str, load: _Load | None = None) -> DataFrame:
    ld = load or _Load(spark, data_dir)
    return K.mapping_report(ld.dimension, ld.newest, F.to_date(ntz_literal(ld.last_as_of)))


def transformation_examples(spark: SparkSession, data_dir: str, load: _Load | None = None) -> DataFrame:
    """A real example row for every outcome of every derivation rule."""
    ld = load or _Load(spark, data_dir)
    d = D.derive_columns(F.to_date(ntz_literal(ld.last_as_of)))
    src = ld.newest

    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))

    def inputs(*cols):
        return F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), txt(c)) for c in cols])

    rules = F.array(
        F.struct(F.lit("income_category").alias("rule"), d["income_category"].alias("outcome"),
                 d["income_category"].alias("out"), inputs("annual_income").alias("inp")),
        F.struct(F.lit("customer_segment").alias("rule"), d["customer_segment"].alias("outcome"),
                 d["customer_segment"].alias("out"), inputs("total_purchase_amount").alias("inp")),
        F.struct(F.lit("is_active").alias("rule"), d["is_active"].cast("string").alias("outcome"),
                 d["is_active"].cast("string").alias("out"), inputs("account_status").alias("inp")),
        F.struct(F.lit("full_name").alias("rule"),
                 F.when(d["full_name"] == "", F.lit("empty")).otherwise(F.lit("value")).alias("outcome"),
                 d["full_name"].alias("out"), inputs("first_name", "last_name").alias("inp")),
        F.struct(F.lit("age").alias("rule"),
                 F.when(d["age"].isNull(), F.lit("NULL")).otherwise(F.lit("value")).alias("outcome"),
                 d["age"].cast("string").alias("out"), inputs("date_of_birth").alias("inp")),
    )
    return (
        src.select(norm_key("customer_id").alias("k"), "customer_id", F.inline(rules))
        .groupBy("rule", "outcome")
        .agg(F.min(F.struct("k", "customer_id", "out", "inp")).alias("_e"))
        .select("rule", "outcome", F.col("_e.customer_id").alias("customer_id"),
                F.coalesce(F.col("_e.out"), F.lit("")).alias("example_output"),
                F.col("_e.inp").alias("example_input"))
    )


def approx_profile_columns(spark: SparkSession, data_dir: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct values per source column, estimated with HyperLogLog++.

    Columns whose estimate is small are counted exactly in a second, cheap
    aggregation, so low-cardinality columns are always exact.
    """
    snaps = read_table(spark, data_dir, SNAPSHOTS).select(*CUSTOMER.source_names)
    est = snaps.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in CUSTOMER.source_names]).first()
    small = [c for c in CUSTOMER.source_names if est[c] <= exact_below]
    exact = snaps.agg(*[F.count_distinct(c).alias(c) for c in small]).first() if small else {}
    rows = [(c, float(exact[c] if c in small else est[c])) for c in CUSTOMER.source_names]
    return spark.createDataFrame(rows, "column_name string, distinct_estimate double")


def running_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each extract, the profile of all source columns so far."""
    snapshots = read_table(spark, data_dir, SNAPSHOTS)
    profile = RunningProfile(spark, new_work_dir(spark, "column_profile"))
    for extract_id in sorted(r[0] for r in snapshots.select(BATCH).distinct().collect()):
        profile.add(snapshots.filter(F.col(BATCH) == extract_id), extract_id)
    return profile.profiles(BATCH)


def measure_data_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole measured contract, saved; returns one row per section with its row count."""
    root = new_work_dir(spark, "data_contract")
    load = _Load(spark, data_dir)
    sections = {
        "data_sets": profile_datasets(spark, data_dir, load),
        "columns": profile_columns(spark, data_dir, load),
        "data_dictionary": data_dictionary(spark, data_dir, load),
        "mapping": mapping_report(spark, data_dir, load),
        "transformations": transformation_examples(spark, data_dir, load),
    }
    rows = []
    for name, df in sections.items():
        df.write.mode("errorifexists").json(f"{root}/{name}")
        rows.append((name, spark.read.json(f"{root}/{name}").count(), f"{root}/{name}"))
    return spark.createDataFrame(rows, "section string, rows bigint, path string")


# ---- health checks -----------------------------------------------------------

def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted extract: source rows, staged rows, staged keys missing from the dimension after it."""
    r = refreshed(spark, data_dir, "check_row_counts")
    accepted = spark.createDataFrame([(int(s.last_batch),) for s in r.staging.snapshots()], f"{BATCH} int")
    source = read_table(spark, data_dir, SNAPSHOTS).join(F.broadcast(accepted), BATCH)
    return CK.check_row_counts(source, r.staging.read_all(BATCH), r.dimension.read_all(BATCH), BATCH)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.check_duplicates(_Load(spark, data_dir).dimension)


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.check_nulls(_Load(spark, data_dir).dimension)


def check_transformations(spark: SparkSession, data_dir: str) -> DataFrame:
    ld = _Load(spark, data_dir)
    as_of = F.to_date(ntz_literal(ld.last_as_of))
    return CK.check_transformations(ld.dimension, as_of, D.derive_columns(as_of))


def dimension_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows that no longer match the newest accepted extract, and in which columns."""
    ld = _Load(spark, data_dir)
    cols = CUSTOMER.non_key_copied
    src = ld.newest.select(norm_key("customer_id").alias("_k"), *[F.col(c).alias(f"_s_{c}") for c in cols])
    j = ld.dimension.withColumn("_k", norm_key("customer_id")).join(src, "_k")
    # Stored age against the age the stored birth date gives at the newest load.
    age_now = D.age_years(F.col("date_of_birth"), F.to_date(ntz_literal(ld.last_as_of)))
    names = sorted([*cols, "age"])
    checks = {c: ~F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in cols}
    checks["age"] = ~F.col("age").eqNullSafe(age_now)
    drifted = F.array_compact(F.array(*[F.when(checks[c], F.lit(c)) for c in names]))
    return j.select("customer_key", "customer_id", drifted.alias("drifted")).filter(F.size("drifted") > 0)


# Made from the stored tables by ``checked_tables``; every expected value is 0.
CHECKS = (
    (Check(1, "Row Counts", "staged_vs_source", "Critical", "load", "sum(source_rows) - sum(staged_rows)"), "Rows of the newest accepted extract minus rows staged from it", "source rows - staged rows = 0"),
    (Check(2, "Row Counts", "staged_keys_missing", "Critical", "keys", count_where("source_rows > 0 and dimension_rows = 0")), "Staged business keys with no dimension row", "every source key is among the dimension's"),
    (Check(3, "Duplicates", "business_key", "Critical", "keys", count_where("dimension_rows > 1")), "Normalised business keys held by more than one dimension row", "group by lower(rtrim(customer_id)) having count > 1"),
    (Check(4, "Duplicates", "surrogate_key", "Critical", "surrogates", count_where("dimension_rows > 1")), "Surrogate keys held by more than one dimension row", "group by customer_key having count > 1"),
    (Check(5, "NULL Checks", "null_business_key", "High", "dimension", count_where("customer_id is null")), "Dimension rows without a business key", "customer_id is null"),
    (Check(6, "NULL Checks", "null_load_date", "High", "dimension", count_where("load_date is null")), "Dimension rows without a load date", "load_date is null"),
    (Check(7, "Transformations", "derived_mismatch", "High", "dimension", count_where("derived_differs")), "Rows whose stored derived columns differ from the rules at the newest load", "any derived column differs"),
    (Check(8, "ETL Audit", "failed_steps", "Medium", "log", count_where(f"status = '{FAILED}'")), "Run-log steps that ended Failed", "status = 'Failed'"),
    (Check(9, "ETL Audit", "open_steps", "Low", "log", count_where(f"status = '{STARTED}'")), "Run-log steps that never closed", "status = 'Started'"),
    (Check(10, "Data Quality", "status_domain", "Medium", "dimension", count_where("status_outside")), "Dimension rows with an account status outside the domain", "lower(rtrim(account_status)) not in domain"),
)


def checked_tables(source: DataFrame, staged: DataFrame, dim: DataFrame, log: DataFrame, as_of) -> dict[str, DataFrame]:
    """What ``CHECKS`` run on: the newest extract and its staged rows, the dimension with flags, its keys, and the run log."""
    derived = D.derive_columns(F.to_date(ntz_literal(as_of)))
    differs = F.lit(False)
    for c in CUSTOMER.derived:
        differs = differs | ~F.col(c).eqNullSafe(derived[c])

    def rows(df: DataFrame, side: str, *columns: F.Column) -> DataFrame:
        return df.select(*columns, *[F.lit(int(side == s)).alias(f"{s}_rows") for s in ("source", "staged", "dimension")])

    key = norm_key("customer_id").alias("k")
    keys = rows(source, "source", key).unionByName(rows(dim, "dimension", key)).where("k is not null")
    return {
        "load": rows(source, "source").unionByName(rows(staged, "staged")),
        "keys": keys.groupBy("k").agg(F.sum("source_rows").alias("source_rows"), F.sum("dimension_rows").alias("dimension_rows")),
        "surrogates": dim.groupBy("customer_key").agg(F.count("*").alias("dimension_rows")),
        "dimension": dim.select(
            "customer_id", "load_date", differs.alias("derived_differs"), F.coalesce(status_domain_violation(), F.lit(False)).alias("status_outside")
        ),
        "log": log,
    }


def observe_checks(source: DataFrame, staged: DataFrame, dim: DataFrame, log: DataFrame, as_of) -> dict[int, int]:
    """What each of ``CHECKS`` counts, by its number."""
    report = run_checks(checked_tables(source, staged, dim, log, as_of), [c for c, *_ in CHECKS])
    return {r["check_number"]: r["observed"] or 0 for r in report.collect()}


def run_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preset checks of the customer load, one report row each, on what a refresh staged and loaded."""
    r = refreshed(spark, data_dir, "run_health_checks")
    newest = r.staging.latest()
    staged = r.staging.read(newest) if newest else r.staging.empty()
    source = read_table(spark, data_dir, SNAPSHOTS).filter(F.col(BATCH) == F.lit(newest.last_batch if newest else None))
    as_of = dt.datetime.fromisoformat(newest.details["extracted_at"]) if newest else None
    observed = observe_checks(source, staged, r.current_dimension(), run_log(read_table(spark, data_dir, EVENTS)), as_of)
    rows = [
        (c.number, c.category, c.name, c.severity, c.expected, observed[c.number], observed[c.number] == c.expected, description, rule, "Every load")
        for c, description, rule in CHECKS
    ]
    return spark.createDataFrame(
        rows,
        "check_number int, check_category string, check_name string, severity string, expected bigint, "
        "observed bigint, passed boolean, description string, rule string, frequency string",
    )
