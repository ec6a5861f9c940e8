"""Jobs over the weekly customer extracts (``crm_snapshots``).

Row-level jobs (derivations, projections, constraint reports) are single
scans.  Per-load jobs select from one replay of the extract history
(``ExtractHistory``), which shuffles the accepted rows once by normalised key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions import derive as D
from dimloom.functions.text import norm_key
from dimloom.operators import constraints as C
from dimloom.operators.compare import EXACT
from dimloom.operators.history import INSERT, UPDATE, row_versions
from dimloom.plans.extracts import BATCH, ExtractHistory
from dimloom.sources import tables as TB
from dimloom.sources.tables import read_table
from dimloom.spec import CUSTOMER

SNAPSHOTS = "crm_snapshots"


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOTS)


def _as_of() -> F.Column:
    return F.to_date("extracted_at")


# ---- row-level derivations -------------------------------------------------

def derive_dimension_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five derived columns for every extract row, at the extract date."""
    d = D.derive_columns(_as_of())
    return _snapshots(spark, data_dir).select(BATCH, "customer_id", *[d[c].alias(c) for c in CUSTOMER.derived])


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshots(spark, data_dir).select(BATCH, "customer_id", D.full_name("first_name", "last_name").alias("full_name"))


def age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshots(spark, data_dir).select(BATCH, "customer_id", D.age_years("date_of_birth", _as_of()).alias("age"))


def income_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshots(spark, data_dir).select(BATCH, "customer_id", D.income_category("annual_income").alias("income_category"))


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshots(spark, data_dir).select(
        BATCH, "customer_id", D.customer_segment("total_purchase_amount").alias("customer_segment")
    )


def is_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshots(spark, data_dir).select(BATCH, "customer_id", D.is_active("account_status").alias("is_active"))


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows projected to the 18 copied columns."""
    return C.map_columns(_snapshots(spark, data_dir), CUSTOMER, keep=(BATCH,))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row with the 20 source columns in declared order."""
    return TB.scan_table(_snapshots(spark, data_dir), CUSTOMER)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """An upstream that omits last_modified_date: filled with the load time."""
    omitted = _snapshots(spark, data_dir).drop("last_modified_date")
    filled = C.apply_defaults(omitted, CUSTOMER, load_time=F.col("extracted_at"))
    return filled.select(BATCH, "customer_id", "account_status", "last_modified_date")


# ---- constraints -------------------------------------------------------------

def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.conform_schema(_snapshots(spark, data_dir), CUSTOMER)


def enforce_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.enforce_not_null(TB.scan_table(_snapshots(spark, data_dir), CUSTOMER))


def enforce_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.enforce_unique(_snapshots(spark, data_dir))


def key_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys spelt differently across extracts, which the load treats as one."""
    return (
        _snapshots(spark, data_dir)
        .filter(F.col("customer_id").isNotNull())
        .groupBy(norm_key("customer_id").alias("key_norm"))
        .agg(
            F.array_sort(F.collect_set("customer_id")).alias("spellings"),
            F.array_sort(F.collect_set(BATCH)).alias("extracts"),
        )
        .filter(F.size("spellings") > 1)
    )


def extract_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or refused per extract, with the rows it would stage."""
    return ExtractHistory(_snapshots(spark, data_dir)).verdicts_frame().select(
        BATCH, "accepted", "rows_staged", "violations"
    )


def check_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and rule, rows with values outside their domain, range or pattern."""
    from dimloom.operators.checks import check_data_quality as quality
    from dimloom.operators.checks import quality_rules

    return quality(_snapshots(spark, data_dir), quality_rules(as_of=F.to_date("extracted_at")), BATCH)


# ---- the replayed load history ----------------------------------------------

def _history(spark: SparkSession, data_dir: str, mode: str = "tracked") -> ExtractHistory:
    return ExtractHistory(_snapshots(spark, data_dir), CUSTOMER, mode)


def scd1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension after every accepted load, tagged with that load's extract."""
    h = _history(spark, data_dir)
    return h.dimension_after_each_load().select(BATCH, *CUSTOMER.dimension_columns)


def scd1_merge_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final dimension when any difference in a copied column rewrites the row."""
    return _history(spark, data_dir, EXACT).final_dimension()


def replayed_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final dimension of the replayed history (tracked mode)."""
    return _history(spark, data_dir).final_dimension()


def row_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _history(spark, data_dir).facts
    return f.filter(F.col("changed").isNotNull()).select(
        BATCH, F.col("source_customer_id").alias("customer_id"), "changed", "changed_exact"
    )


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).classified().select(BATCH, "customer_id", "action")


def update_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _history(spark, data_dir).facts
    return f.filter(F.col("action") == UPDATE).select(BATCH, *CUSTOMER.dimension_columns)


def insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _history(spark, data_dir).facts
    return f.filter(F.col("action") == INSERT).select(BATCH, *CUSTOMER.dimension_columns)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _history(spark, data_dir).facts
    return f.filter(F.col("action") == INSERT).select(CUSTOMER.surrogate_key, BATCH, "customer_id")


def merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _history(spark, data_dir).facts
    return f.filter(F.col("action").isin(INSERT, UPDATE)).select(BATCH, CUSTOMER.surrogate_key, "customer_id", "action")


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from dimloom.operators.merge import merge_label

    c = _history(spark, data_dir).action_counts()
    return c.select(
        BATCH, "inserts", "updates", (F.col("inserts") + F.col("updates")).alias("total"),
        merge_label("inserts", "updates").alias("label"),
    )


def load_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _history(spark, data_dir)
    counts = h.action_counts().drop("_ord", "dimension_rows")
    verdicts = h.verdicts_frame().select(BATCH, "accepted")
    return verdicts.join(counts, BATCH, "left").select(BATCH, "accepted", "inserts", "updates", "unchanged", "retained")


def stamp_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _history(spark, data_dir).dimension_after_each_load()
    return e.select(BATCH, CUSTOMER.surrogate_key, "load_date")


def segment_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from dimloom.operators.checks import segment_band_summary as summary

    return summary(_history(spark, data_dir).final_dimension())


def dimension_history_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version each customer's dimension row has had, and what each load changed."""
    return row_versions(ExtractHistory(_snapshots(spark, data_dir)).facts)
