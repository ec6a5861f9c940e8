"""Streaming jobs over the stored tables, each read as a stream of new files.

A table file is matched with a one-file glob so that it can be read by the
file stream source exactly like a landing folder would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimloom.streaming.intake import intake_scripts, unwrap_replies
from dimloom.streaming.runlog import fold_run_log_stream
from dimloom.streaming.sources import read_landing
from dimloom.streaming.upsert import upsert_change_stream
from dimloom.workspace import new_work_dir


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/{name}.parque[t]"
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    return read_landing(spark, path, schema)


def streaming_script_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake_scripts(_stream(spark, data_dir, "script_files"), new_work_dir(spark, "script_intake"))


def streaming_reply_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    replies, _errors = unwrap_replies(_stream(spark, data_dir, "mapping_replies"), new_work_dir(spark, "reply_unwrap"))
    return replies


def streaming_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_run_log_stream(_stream(spark, data_dir, "etl_log_events"), new_work_dir(spark, "run_log_stream"))


def streaming_change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from dimloom.spec import CUSTOMER

    dim = upsert_change_stream(_stream(spark, data_dir, "crm_changes"), new_work_dir(spark, "change_stream"))
    return dim.select("change_id", *CUSTOMER.dimension_columns)
