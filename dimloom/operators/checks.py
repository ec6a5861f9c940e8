"""Health checks of the customer load.

Each check is one aggregation (row-level checks are fused into a single
``agg`` per table), so running all of them costs one scan per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.text import norm_key

# Allowed account statuses and contact methods, compared after norm_key.
STATUS_DOMAIN = ("active", "inactive", "closed", "suspended")
CONTACT_DOMAIN = ("email", "phone", "mail", "sms")

# One '@' with text before it and a dot with text on both sides after it,
# and no white space anywhere.
EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


def status_domain_violation(c: str | Column = "account_status") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return ~norm_key(col).isin(*STATUS_DOMAIN)


def quality_rules(as_of: Column) -> list[tuple[str, Column]]:
    """Named row predicates that are true when a row breaks the rule (NULL never breaks)."""
    email = F.col("email")
    return [
        ("status_domain", status_domain_violation()),
        ("contact_domain", ~norm_key("preferred_contact_method").isin(*CONTACT_DOMAIN)),
        ("negative_income", F.col("annual_income") < 0),
        ("negative_purchases", F.col("total_purchase_amount") < 0),
        ("future_birth_date", F.col("date_of_birth") > as_of),
        ("email_pattern", ~email.rlike(EMAIL_PATTERN)),
    ]


def segment_band_summary(dim: DataFrame) -> DataFrame:
    """Customers and active customers per (segment, income band) pair that occurs."""
    return dim.groupBy("customer_segment", "income_category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_active")).alias("active_customers"),
    )


def slice_dimension(dim: DataFrame, cols: list[str], **equals) -> DataFrame:
    """Rows whose columns equal the given values, projected to ``cols``.

    On a snapshot laid out by the compared columns the filters become
    partition filters, so only the matching folders are read.
    """
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    return dim.filter(cond).select(*cols)


def check_row_counts(source: DataFrame, staged: DataFrame, dim: DataFrame, batch: str, key: str = "customer_id") -> DataFrame:
    """Per ``batch`` of ``source``: its rows, those staged, staged normalised keys missing from the dimension, passed.

    ``dim`` holds the dimension as it was after each batch.  It may have more
    rows than the source; only missing keys fail.
    """
    keys = staged.select(batch, norm_key(key).alias("_k"))
    missing = (
        keys.distinct().join(dim.select(batch, norm_key(key).alias("_k")), [batch, "_k"], "left_anti")
        .groupBy(batch).agg(F.count("*").alias("missing_keys"))
    )
    out = (
        source.groupBy(batch).agg(F.count("*").alias("source_rows"))
        .join(keys.groupBy(batch).agg(F.count("*").alias("staged_rows")), batch, "left")
        .join(missing, batch, "left").fillna(0, ["staged_rows", "missing_keys"])
    )
    return out.select(
        batch, "source_rows", "staged_rows", "missing_keys",
        ((F.col("source_rows") == F.col("staged_rows")) & (F.col("missing_keys") == 0)).alias("passed"),
    )


def check_duplicates(dim: DataFrame, business_key: str = "customer_id", surrogate_key: str = "customer_key") -> DataFrame:
    """One row: normalised business keys and surrogate keys held by more than one row, and passed."""
    bk = dim.groupBy(norm_key(business_key).alias("k")).count().filter(F.col("count") > 1).count()
    sk = dim.groupBy(surrogate_key).count().filter(F.col("count") > 1).count()
    return dim.sparkSession.createDataFrame(
        [(bk, sk, bk == 0 and sk == 0)],
        "duplicate_business_keys bigint, duplicate_surrogate_keys bigint, passed boolean",
    )


def check_nulls(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL count per column, in one aggregation turned into rows."""
    cols = cols or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count)")


def check_transformations(dim: DataFrame, as_of: Column, derived: dict[str, Column]) -> DataFrame:
    """Per derived column, rows whose stored value differs from the rule at ``as_of`` (NULL equal only to NULL)."""
    names = list(derived)
    counts = dim.agg(*[F.count_if(~F.col(c).eqNullSafe(derived[c])).cast("long").alias(c) for c in names])
    stack = ", ".join(f"'{c}', `{c}`" for c in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (column_name, mismatches)")


def check_data_quality(df: DataFrame, rules: list[tuple[str, Column]], batch: str) -> DataFrame:
    """Per batch and rule, rows breaking the rule (NULL never breaks one); zeros included."""
    counts = df.groupBy(batch).agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.selectExpr(batch, f"stack({len(rules)}, {stack}) as (rule, violations)")
