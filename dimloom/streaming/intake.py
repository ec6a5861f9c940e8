"""Script intake and reply unwrapping as streams with exactly-once file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators.documents import unwrap_json_envelope
from dimloom.sources.tables import scan_text_files
from dimloom.streaming.sources import run_available


def intake_scripts(files: DataFrame, root: str) -> DataFrame:
    """Keep and decode newly listed SQL scripts; each file lands once even across restarts."""
    out = scan_text_files(files)
    run_available(
        out.writeStream.format("parquet").option("path", f"{root}/scripts")
        .option("checkpointLocation", f"{root}/_progress/scripts")
    )
    return files.sparkSession.read.parquet(f"{root}/scripts")


def unwrap_replies(replies: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Unwrap replies as they arrive; failures also go to an error table.

    Two queries share the source, each with its own progress and file sink,
    so both outputs are exactly once.
    """
    unwrapped = unwrap_json_envelope(replies, "reply")
    run_available(
        unwrapped.select("reply_id", "payload", "error").writeStream.format("parquet")
        .option("path", f"{root}/replies").option("checkpointLocation", f"{root}/_progress/replies")
    )
    run_available(
        unwrapped.filter(F.col("error").isNotNull()).select("reply_id", "procedure_name", "error")
        .writeStream.format("parquet").option("path", f"{root}/errors")
        .option("checkpointLocation", f"{root}/_progress/errors")
    )
    spark = replies.sparkSession
    return spark.read.parquet(f"{root}/replies"), spark.read.parquet(f"{root}/errors")
