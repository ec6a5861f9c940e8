"""The source-to-target data contract, measured from the data.

Profiles are single aggregations per table (every column's statistics in
one ``agg``); value lists are collected only for columns already known to
have few distinct values, so no unbounded set is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.derive import derive_columns
from dimloom.functions.text import norm_key
from dimloom.operators.documents import record_forms
from dimloom.spec import CUSTOMER, TableSpec

SURROGATE, BUSINESS, COPY, TRANSFORMED, SYSTEM, SOURCE = (
    "Surrogate Key", "Business Key", "1:1 Mapping", "Transformed", "System", "Source",
)

# Source columns of each derived dimension column.
DERIVED_SOURCES = {
    "full_name": "first_name, last_name",
    "age": "date_of_birth",
    "income_category": "annual_income",
    "customer_segment": "total_purchase_amount",
    "is_active": "account_status",
}


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Value as contract text: decimals with their scale, dates yyyy-MM-dd,
    timestamps with a fraction only when non-zero, booleans true/false."""
    return c.cast("string")


def target_role(column: str, spec: TableSpec = CUSTOMER) -> str:
    if column == spec.surrogate_key:
        return SURROGATE
    if column == spec.key:
        return BUSINESS
    if column == spec.load_date:
        return SYSTEM
    if column in spec.derived:
        return TRANSFORMED
    return COPY


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values of every column: (column_index, distinct_count).

    Every value becomes a (column, text) pair (the text form is one-to-one
    for each column type); pairs are deduplicated, combining map-side, and
    counted per column.  One shuffle serves all columns, instead of one
    expanded copy of every row per distinct aggregate.
    """
    pairs = F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(f.name).cast("string").alias("v")) for i, f in enumerate(df.schema.fields)
    ])
    return (
        df.select(F.inline(pairs))
        .filter(F.col("v").isNotNull())
        .distinct()
        .groupBy("i").agg(F.count(F.lit(1)).alias("distinct_count"))
    )


def profile_columns(df: DataFrame, dataset: str, roles: dict[str, str]) -> DataFrame:
    """Per column: position, short type, NULLs, distinct values, uniqueness, role, smallest value."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), as_text(F.min(c), f.dataType).alias(f"m{i}")]
    stats = df.agg(*aggs).first()
    distinct = {r["i"]: r["distinct_count"] for r in distinct_counts(df).collect()}
    rows = []
    for i, f in enumerate(fields):
        d = int(distinct.get(i, 0))
        rows.append((
            dataset, i + 1, f.name, f.dataType.simpleString(), int(stats[f"n{i}"]), d,
            stats[f"n{i}"] == 0 and d == stats["_rows"], roles.get(f.name, SOURCE), stats[f"m{i}"],
        ))
    return df.sparkSession.createDataFrame(
        rows,
        "dataset string, column_number int, column_name string, data_type string, null_count bigint, "
        "distinct_count bigint, is_unique boolean, role string, sample_value string",
    )


def data_dictionary(dim: DataFrame, max_domain: int = 10) -> DataFrame:
    """Per column: longest value (strings, code points), distinct count and, when short, its values.

    Distinct counts come first; only columns with at most ``max_domain``
    values have their value sets collected, in a second aggregation.
    """
    fields = dim.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        is_text = isinstance(f.dataType, T.StringType)
        aggs.append((F.max(F.length(c)) if is_text else F.lit(None).cast("int")).alias(f"l{i}"))
    stats = {**dim.agg(*aggs).first().asDict()}
    counted = {r["i"]: r["distinct_count"] for r in distinct_counts(dim).collect()}
    for i in range(len(fields)):
        stats[f"d{i}"] = int(counted.get(i, 0))
    small = [i for i in range(len(fields)) if stats[f"d{i}"] <= max_domain]
    domains = {}
    if small:
        got = dim.agg(*[
            F.array_sort(F.collect_set(as_text(F.col(fields[i].name), fields[i].dataType))).alias(f"v{i}")
            for i in small
        ]).first()
        domains = {i: got[f"v{i}"] for i in small}
    spark = dim.sparkSession
    return spark.createDataFrame(
        [(f.name, stats[f"l{i}"], int(stats[f"d{i}"]), domains.get(i)) for i, f in enumerate(fields)],
        "column_name string, max_length int, distinct_count bigint, domain array<string>",
    )


def mapping_report(dim: DataFrame, src: DataFrame, as_of: Column, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Per dimension column: source, mapping type and rows disagreeing with the rule.

    Dimension rows are matched to the source on the normalised key; copied
    columns must equal the source value, derived columns the rule applied to
    the source at ``as_of`` (NULL equal only to NULL).  One join, one
    aggregation.
    """
    derived = derive_columns(as_of)
    expected = src.select(
        norm_key(spec.key).alias("_k"),
        *[(derived[c] if c in derived else F.col(c)).alias(f"_e_{c}") for c in spec.dimension_columns
          if c not in (spec.surrogate_key, spec.load_date)],
    )
    j = dim.withColumn("_k", norm_key(spec.key)).join(expected, "_k")
    aggs, meta = [], []
    for c in spec.dimension_columns:
        if c in (spec.surrogate_key, spec.load_date):
            meta.append((c, "", "System Generated", None))
            continue
        kind = "Transformation" if c in derived else "1:1 Direct"
        meta.append((c, DERIVED_SOURCES.get(c, c), kind, c))
        aggs.append(F.count_if(~F.col(c).eqNullSafe(F.col(f"_e_{c}"))).alias(c))
    counts = j.agg(*aggs).first()
    spark = dim.sparkSession
    return spark.createDataFrame(
        [(c, srcs, kind, int(counts[m]) if m else None) for c, srcs, kind, m in meta],
        "target_column string, source_columns string, mapping_type string, mismatches bigint",
    )


def _name_key(c: Column) -> Column:
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "")


def verify_document_columns(documents: DataFrame, resolved_targets: DataFrame, real_columns: Sequence[str]) -> DataFrame:
    """Per reply_id of ``documents``: target columns it lists that the dimension lacks, and real columns it omits.

    A document without a target section omits them all.

    Names compare after lower-casing and dropping everything but letters and
    digits, so ``CustomerKey`` and ``customer_key`` are the same column.
    """
    real = F.array(*[F.lit(c) for c in real_columns])
    real_norm = F.array(*[F.lit("".join(ch for ch in c.lower() if ch.isalnum())) for c in real_columns])
    listed = resolved_targets.groupBy("reply_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.nullif(_name_key(F.col("cells")[1]), F.lit(""))))).alias("_listed"),
        F.array_sort(F.collect_list(F.col("cells")[1])).alias("documented"),
    )
    missing = F.filter(F.arrays_zip(real.alias("name"), real_norm.alias("n")), lambda e: ~F.array_contains(F.col("_listed"), e["n"]))
    none = F.array().cast("array<string>")
    every = documents.select("reply_id").distinct().join(listed, "reply_id", "left").select(
        "reply_id", F.coalesce("_listed", none).alias("_listed"), F.coalesce("documented", none).alias("documented")
    )
    return every.select(
        "reply_id",
        F.size("documented").alias("documented_columns"),
        F.transform(missing, lambda e: e["name"]).alias("missing"),
        F.filter(F.col("_listed"), lambda n: ~F.array_contains(real_norm, n)).alias("invented"),
    )


# What a document may claim of a column: the field, ignoring case, spaces and '_', and the answer that makes the claim.
CLAIMS = {"not_null": ("nullable", False), "unique": ("isunique", True), "primary_key": ("primarykey", True)}
ANSWERS = {"true": True, "yes": True, "false": False, "no": False}


def _loose(name: Column) -> Column:
    return F.translate(F.lower(name), " _", "")


def column_claims(elements: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("reply_id", "position")) -> DataFrame:
    """One row per claim of the documents' column records about one of ``columns``: claim and column_name."""
    names = F.create_map(*[F.lit(x) for c in columns for x in (c.lower().replace("_", ""), c)])
    answers = F.create_map(*[F.lit(x) for item in ANSWERS.items() for x in item])

    def value(field: str) -> Column:
        return F.get(F.filter("_forms", lambda e: _loose(e["key"]) == field), 0)["value"]

    claims = F.array_compact(F.array(*[
        F.when(answers[F.lower(value(field))] == answer, F.lit(claim)) for claim, (field, answer) in CLAIMS.items()
    ]))
    named = elements.withColumn("_forms", record_forms()).withColumn("column_name", names[_loose(value("columnname"))])
    return named.filter("column_name is not null").select(*keep, F.explode(claims).alias("claim"), "column_name")


def claim_counterexamples(df: DataFrame) -> DataFrame:
    """(column_name, claim, counterexamples): rows that are NULL, share their value with another row, or either."""
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value")) for f in df.schema.fields])
    # One row per column and value is left after the first aggregation, however frequent a value is.
    counted = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    missing, shared = F.col("value").isNull(), F.col("value").isNotNull() & (F.col("n") > 1)
    found = counted.groupBy("column_name").agg(*[
        F.coalesce(F.sum(F.when(wrong, F.col("n"))), F.lit(0)).alias(claim)
        for claim, wrong in (("not_null", missing), ("unique", shared), ("primary_key", missing | shared))
    ])
    return found.unpivot("column_name", list(CLAIMS), "claim", "counterexamples").filter("counterexamples > 0")


def disproved_claims(elements: DataFrame, df: DataFrame) -> DataFrame:
    """The documents' claims about columns of ``df`` that its rows disprove, with the number of such rows."""
    claims = column_claims(elements, df.columns)
    wrong = F.broadcast(claim_counterexamples(df))  # three rows per column at most
    return claims.join(wrong, ["column_name", "claim"]).select("reply_id", "position", "claim", "column_name", "counterexamples")
