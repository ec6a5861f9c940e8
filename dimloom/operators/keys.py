"""Surrogate keys: a global, gap-free rank without a single-partition window.

``row_number()`` over a global order moves every row into one task, and
``monotonically_increasing_id`` alone depends on partitioning.  Instead the
rows are range-partitioned and sorted by the order columns, each row records
its partition and position, and the result is checkpointed so the partition
boundaries cannot change on recomputation.  A per-partition count (one row
per partition) gives each partition its starting offset; the key is
``start + offset + position``.  The result equals
``row_number() OVER (ORDER BY order_cols) + start`` for any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.workspace import ensure_rdd_checkpoint_dir

# Bits of monotonically_increasing_id that hold the record number.
_RECORD_BITS = 33


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str],
    key_col: str = "customer_key",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = ``start`` + rank (from 1) of each row by ``order_by``.

    Ties in ``order_by`` get distinct keys in an unspecified order, so pass a
    unique ordering (the normalised business key) for stable keys.
    """
    spark = df.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), _RECORD_BITS),
        )
    )
    # Fix partition boundaries and positions before they are counted and used.
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, so a global
    # running sum over it is cheap and safe to broadcast.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(key_col, (F.lit(start) + F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_pid", "_pos", "_offset")
    )
