"""The execution log: append-only events folded into one row per step.

Each step instance (``log_id``) writes a Started event when it opens and, if
it closes, a Success or Failed event.  Events may be repeated or arrive late,
so the fold uses only order-insensitive, duplicate-insensitive aggregates
(min and max of structs): the result does not depend on stored order, and
the same aggregation runs unchanged as a streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.time import seconds_crossed

STARTED, SUCCESS, FAILED = "Started", "Success", "Failed"
MASTER_PROCEDURE = "usp_MasterETL_DimCustomer"
PIPELINE_START = "Pipeline Start"

RUN_LOG_COLUMNS = (
    "log_id", "run_id", "procedure_name", "step_name", "status", "rows_affected",
    "error_message", "start_time", "end_time",
)


def run_log_aggregates() -> list[Column]:
    closing = F.col("status").isin(SUCCESS, FAILED)
    started = F.col("status") == STARTED
    return [
        F.min("run_id").alias("run_id"),
        F.min("procedure_name").alias("procedure_name"),
        # Greatest event_time, ties by greatest event_id.
        F.max(F.when(closing, F.struct(
            "event_time", "event_id", "step_name", "status", "rows_affected", "error_message"
        ))).alias("_close"),
        F.min(F.when(started, F.struct("event_time", "event_id", "step_name"))).alias("_open"),
    ]


def finish_run_log(agg: DataFrame) -> DataFrame:
    closed = F.col("_close").isNotNull()
    return agg.select(
        "log_id",
        "run_id",
        "procedure_name",
        F.when(closed, F.col("_close.step_name")).otherwise(F.col("_open.step_name")).alias("step_name"),
        F.when(closed, F.col("_close.status")).otherwise(F.lit(STARTED)).alias("status"),
        F.col("_close.rows_affected").alias("rows_affected"),
        F.col("_close.error_message").alias("error_message"),
        F.col("_open.event_time").alias("start_time"),
        F.col("_close.event_time").alias("end_time"),
    )


def run_log(events: DataFrame) -> DataFrame:
    """One row per step: status, rows affected, error, start and end (NULL while open)."""
    return finish_run_log(events.groupBy("log_id").agg(*run_log_aggregates()))


def run_durations(log: DataFrame) -> DataFrame:
    """Elapsed whole seconds (boundaries crossed) and the start as ``yyyy-MM-dd HH:mm:ss``."""
    return log.select(
        "log_id",
        "procedure_name",
        "step_name",
        F.date_format("start_time", "yyyy-MM-dd HH:mm:ss").alias("start_text"),
        seconds_crossed(F.col("start_time"), F.col("end_time")).cast("long").alias("elapsed_seconds"),
    )


def check_etl_audit(log: DataFrame) -> DataFrame:
    """Per procedure: steps, failed and open steps, and the latest step's status and start."""
    last = F.max(F.struct(F.col("start_time"), F.col("log_id"), F.col("status")))
    return log.groupBy("procedure_name").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(F.col("status") == FAILED).alias("failed_steps"),
        F.count_if(F.col("status") == STARTED).alias("open_steps"),
        last.alias("_last"),
    ).select(
        "procedure_name", "steps", "failed_steps", "open_steps",
        F.col("_last.status").alias("last_status"), F.col("_last.start_time").alias("last_start_time"),
    )


def run_outcomes(log: DataFrame) -> DataFrame:
    """Per master run: outcome, step counts, first error and duration."""
    is_start = (F.col("procedure_name") == MASTER_PROCEDURE) & (F.col("step_name") == PIPELINE_START)
    failed = F.col("status") == FAILED
    elapsed = seconds_crossed(F.col("start_time"), F.col("end_time"))
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(failed).alias("failed_steps"),
        F.min(F.when(failed, F.struct(
            F.col("end_time").isNull().alias("_no_end"), "end_time", "log_id", "error_message"
        ))).alias("_err"),
        F.min(F.when(is_start, F.struct("log_id", "status", "start_time", elapsed.alias("secs")))).alias("_start"),
    ).select(
        "run_id",
        F.col("_start.status").alias("outcome"),
        "steps",
        "failed_steps",
        F.col("_err.error_message").alias("first_error"),
        F.col("_start.start_time").alias("run_start"),
        F.col("_start.secs").cast("long").alias("run_seconds"),
    )
