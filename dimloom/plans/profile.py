"""A column profile over all extracts so far, kept up to date from the newest extract alone.

Distinct values are counted with HyperLogLog sketches, which can be merged: a
value that occurs in several extracts counts once. Each extract's snapshot
holds, for every column, the counts and the merged sketch up to and including
it, a few kilobytes whatever the number of rows. The next extract adds its own
rows to the newest snapshot, so older extracts are never read again, and an
extract that was profiled before changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.sources.snapshots import SnapshotStore
from dimloom.spec import CUSTOMER, TableSpec

SKETCH_BITS = 14  # a standard error of 0.8 %; small numbers are exact
SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("null_count", T.LongType()), T.StructField("sketch", T.BinaryType()),
])


def sketch_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: row_count, null_count and the sketch of its values, in one pass over ``rows``."""
    # Sketches leave out empty text, hence the character before each value.
    figures = [F.struct(
        F.lit(c).alias("column_name"), F.count("*").alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_count"),
        F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(SKETCH_BITS)).alias("sketch"),
    ) for c in columns]
    return rows.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


class RunningProfile:
    def __init__(self, spark: SparkSession, root: str, spec: TableSpec = CUSTOMER):
        self.spec, self.store = spec, SnapshotStore(spark, f"{root}/profile", SCHEMA)

    def add(self, extract: DataFrame, extract_id: int) -> None:
        """Profile one extract; extracts come in ascending order."""
        latest = self.store.latest()
        if latest and extract_id <= latest.last_batch:
            return
        new = sketch_columns(extract, self.spec.source_names)
        if latest:
            new = new.unionByName(self.store.read(latest)).groupBy("column_name").agg(
                F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), F.hll_union_agg("sketch").alias("sketch")
            )
        self.store.write(new, extract_id)

    def profiles(self, batch: str = "extract_id") -> DataFrame:
        """Each extract's profile of all rows up to and including it."""
        estimate = F.hll_sketch_estimate("sketch").cast("double").alias("distinct_estimate")
        return self.store.read_all(batch).select(batch, "column_name", "row_count", "null_count", estimate)
