"""Jobs over the run-log events (``etl_log_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimloom.operators import runlog as R
from dimloom.sources.tables import read_table

EVENTS = "etl_log_events"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_log(read_table(spark, data_dir, EVENTS))


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir)


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_durations(_log(spark, data_dir))


def check_etl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.check_etl_audit(_log(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_outcomes(_log(spark, data_dir))
