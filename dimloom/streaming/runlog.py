"""The run log folded from a stream of events.

A streaming aggregation by ``log_id`` keeps, per step, the earliest Started
event and the latest closing event; both aggregates ignore repeats and
order, so late events are applied whenever they arrive and no watermark
drops them.  Each micro-batch writes only the steps that it updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimloom.operators.runlog import finish_run_log, run_log_aggregates
from dimloom.sources.keyed import KeyedTable
from dimloom.streaming.sources import run_available

RUN_LOG_SCHEMA = (
    "log_id bigint, run_id bigint, procedure_name string, step_name string, status string, "
    "rows_affected bigint, error_message string, start_time timestamp_ntz, end_time timestamp_ntz"
)


def fold_run_log_stream(events: DataFrame, root: str) -> DataFrame:
    spark = events.sparkSession
    from pyspark.sql.types import _parse_datatype_string

    steps = KeyedTable(spark, f"{root}/run_log", _parse_datatype_string(RUN_LOG_SCHEMA), "log_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = steps.latest()
        if latest is not None and latest.last_batch is not None and latest.last_batch >= batch_id:
            return  # already applied before a restart
        steps.write(finish_run_log(batch), last_batch=batch_id)

    agg = events.groupBy("log_id").agg(*run_log_aggregates())
    run_available(
        agg.writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", f"{root}/_progress/run_log")
    )
    return steps.rows()
