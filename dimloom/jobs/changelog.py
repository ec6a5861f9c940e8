"""Jobs over the upstream change log (``crm_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimloom.operators import changes as CH
from dimloom.plans.incremental import run_incremental, split_quarantine
from dimloom.sources.tables import read_table
from dimloom.workspace import new_work_dir

CHANGES = "crm_changes"


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHANGES)


def latest_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.latest_versions(_changes(spark, data_dir))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.late_change_report(_changes(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.duplicate_deliveries(_changes(spark, data_dir))


def top_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.top_changed_customers(_changes(spark, data_dir), 10)


def incremental_change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_incremental(_changes(spark, data_dir), new_work_dir(spark, "incremental_change_upsert"))


def late_image_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, how many change images the incremental upsert drops as stale."""
    return CH.late_image_effect(split_quarantine(_changes(spark, data_dir))[0])
