"""Reports over the upstream change log.

One customer (the house account) can hold a large share of all change
images, so every per-key question here is an aggregation that combines
map-side (max of a struct, counts), never a window over raw rows: a hot key
is reduced to one partial row per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.text import norm_key
from dimloom.functions.time import whole_seconds

LATE_AFTER_SECONDS = 3600


def latest_versions(changes: DataFrame) -> DataFrame:
    """Per normalised key: the newest image (greatest last_modified_date, then change_id) and image count."""
    return (
        changes.filter(F.col("customer_id").isNotNull())
        .groupBy(norm_key("customer_id").alias("key_norm"))
        .agg(
            F.max(F.struct("last_modified_date", "change_id")).alias("_top"),
            F.count_distinct("change_id").alias("images"),
        )
        .select("key_norm", F.col("_top.change_id").alias("change_id"),
                F.col("_top.last_modified_date").alias("last_modified_date"), "images")
    )


def late_change_report(changes: DataFrame) -> DataFrame:
    """Per arrival day (first delivery): images, late images (over an hour) and the longest delay."""
    first = changes.groupBy("change_id").agg(
        F.min("received_at").alias("received_at"),
        F.max("last_modified_date").alias("last_modified_date"),
    )
    delay = whole_seconds(F.col("last_modified_date"), F.col("received_at"))
    return first.groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("images"),
        F.count_if(F.col("received_at") > F.col("last_modified_date") + F.make_dt_interval(secs=F.lit(LATE_AFTER_SECONDS))).alias("late_images"),
        F.max(delay).cast("long").alias("max_delay_seconds"),
    )


def duplicate_deliveries(changes: DataFrame) -> DataFrame:
    """Change images stored more than once, with their delivery count."""
    return (
        changes.groupBy("change_id")
        .agg(F.max("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("deliveries"))
        .filter(F.col("deliveries") > 1)
    )


def top_changed_customers(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most distinct images, ties by key (a top-k report)."""
    top = (
        latest_versions(changes)
        .select("key_norm", "images")
        .orderBy(F.desc("images"), F.asc("key_norm"))
        .limit(k)
    )
    # At most k rows remain, so ranking them in one partition is free.
    w = Window.orderBy(F.desc("images"), F.asc("key_norm"))
    return top.select(F.row_number().over(w).alias("rank"), "key_norm", "images")


def late_image_effect(valid: DataFrame) -> DataFrame:
    """Per arrival day, the images that came too late to be applied.

    ``valid`` holds change images with a key and fitting values. An image is
    stale if one at least as new (NULL is older than any time and equal to
    NULL) arrived for its customer on an earlier day; one that had arrived
    before itself is a repeat and not counted. ``dropped_customers`` are those
    whose images of a day are all stale.
    """
    rows = valid.select(
        F.to_date("received_at").alias("arrival_date"), norm_key("customer_id").alias("key_norm"), "change_id", "last_modified_date"
    )
    days = rows.groupBy("key_norm", "arrival_date").agg(F.max("last_modified_date").alias("newest"))
    earlier = Window.partitionBy("key_norm").orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("key_norm", "arrival_date", F.max("newest").over(earlier).alias("newest_before"), (F.count("*").over(earlier) > 0).alias("seen"))
    first = rows.groupBy("change_id").agg(F.min("arrival_date").alias("first_day"))
    stale = F.col("seen") & (F.col("last_modified_date").isNull() | F.coalesce(F.col("last_modified_date") <= F.col("newest_before"), F.lit(False)))
    images = (
        rows.distinct().join(first, "change_id").where("arrival_date = first_day").join(before, ["key_norm", "arrival_date"])
        .groupBy("arrival_date", "key_norm", "change_id").agg(F.max(stale).alias("stale"), F.min(stale).alias("all_stale"))
    )
    customers = images.groupBy("arrival_date", "key_norm").agg(F.min("all_stale").alias("dropped")).groupBy("arrival_date").agg(
        F.count_if("dropped").alias("dropped_customers")
    )
    counts = images.groupBy("arrival_date").agg(
        F.count_distinct("change_id").alias("images"), F.count_distinct(F.when(F.col("stale"), F.col("change_id"))).alias("stale_images")
    )
    return counts.join(customers, "arrival_date").select("arrival_date", "images", "stale_images", "dropped_customers")
