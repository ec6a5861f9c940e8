"""Small tables made by the driver: log events and manifests."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARROW_TYPES = {T.LongType(): pa.int64(), T.StringType(): pa.string(), T.TimestampNTZType(): pa.timestamp("us")}


def small_frame(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    """A one-partition DataFrame of a few rows; handed over as Arrow, so that no Python worker has to start for it."""
    columns = list(zip(*rows)) or [()] * len(schema.fields)
    table = pa.table([pa.array(c, ARROW_TYPES[f.dataType]) for c, f in zip(columns, schema.fields)], names=schema.names)
    return spark.createDataFrame(table, schema).coalesce(1)
