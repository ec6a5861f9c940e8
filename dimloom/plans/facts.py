"""Fact rows with the surrogate keys of a dimension, filled in as their customers arrive.

Facts often come before the customer they belong to. Such rows are kept
without a surrogate key and get it after the dimension load that brings the
customer. Each load writes only new facts and those still waiting; facts that
have their key are never read, joined or written again, so a load costs what is
new and not what the table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.sources.snapshots import SnapshotStore
from dimloom.spec import CUSTOMER, TableSpec


class FactTable:
    """Facts with one row per ``fact_key``; ``columns`` includes that key and the dimension's business key."""

    def __init__(self, spark: SparkSession, root: str, columns: T.StructType, fact_key: str, spec: TableSpec = CUSTOMER):
        self.spec, self.fact_key, self.columns = spec, fact_key, columns
        stored = T.StructType([*columns.fields, T.StructField(spec.surrogate_key, T.LongType()), T.StructField("waiting", T.BooleanType())])
        self.store = SnapshotStore(spark, root, stored, partition_by=("waiting",), sort_by=(fact_key,))

    def rows(self) -> DataFrame:
        """All facts: those with a key from every load, and those that still waited after the newest."""
        newest = self.store.latest()
        stored = self.store.read_all("load")
        return stored if newest is None else stored.filter(~F.col("waiting") | (F.col("load") == newest.last_batch))

    def load(self, dimension: DataFrame, facts: DataFrame | None = None) -> int:
        """Add the facts that the table lacks and give a key to all whose dimension row exists; returns how many still wait or are new.

        A key once given stays. Facts without a business key wait for ever.
        """
        newest = self.store.latest()
        due = self.rows().filter("waiting").select(*self.columns.names)
        if facts is not None:
            new = facts.select(*self.columns.names)
            due = due.unionByName(new.join(self.rows().select(self.fact_key), self.fact_key, "left_anti") if newest else new)
        keys = dimension.select(self.spec.match_key().alias("_key"), self.spec.surrogate_key)
        # Many facts may share a customer, but a key has one dimension row, so adaptive execution can split the hot side.
        found = due.withColumn("_key", self.spec.match_key()).join(keys, "_key", "left")
        rows = found.withColumn("waiting", F.col(self.spec.surrogate_key).isNull())
        return self.store.write(rows, last_batch=newest.last_batch + 1 if newest else 1).rows
