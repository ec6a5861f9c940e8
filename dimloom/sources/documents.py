"""Sinks for contract documents and workbook rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.operators import documents as DOC


def write_contract(docs: DataFrame, root: str) -> DataFrame:
    """Save each payload as a JSON document and each section as a table; return the documents read back.

    Documents are JSON Lines: ``{"reply_id": n, "document": <payload>}`` with the
    payload embedded as JSON, so its key order survives.  Line breaks in valid
    JSON are only white space between tokens, so they are folded to spaces.
    Sections go to one table partitioned by section.
    """
    spark = docs.sparkSession
    line = F.concat(
        F.lit('{"reply_id":'), F.col("reply_id").cast("string"), F.lit(',"document":'),
        F.regexp_replace("payload", r"[\r\n]", " "), F.lit("}"),
    )
    docs.select(line.alias("value")).write.mode("errorifexists").text(f"{root}/documents")
    DOC.explode_sections(docs).write.mode("errorifexists").partitionBy("section").parquet(f"{root}/sections")
    back = spark.read.text(f"{root}/documents")
    return back.select(
        F.get_json_object("value", "$.reply_id").cast("long").alias("reply_id"),
        F.get_json_object("value", "$.document").alias("document"),
    )


def workbook_rows(docs: DataFrame) -> DataFrame:
    """(reply_id, sheet, row_no, cells): the Header sheet, then each table sheet with its header row."""
    header = DOC.unpivot_header(docs).select(
        "reply_id", F.lit("Header").alias("sheet"), "row_no", F.array("label", "value").alias("cells")
    )
    heads = F.array(*[
        F.struct(F.lit(sheet).alias("sheet"), F.lit(1).alias("row_no"), F.array(*[F.lit(h) for h in headers]).alias("cells"))
        for sheet, headers in DOC.SHEETS.values()
    ])
    # The header row of each of the seven table sheets, for every reply.
    table_heads = docs.select("reply_id", F.inline(heads))
    body = DOC.resolve_fields(DOC.explode_sections(docs)).select(
        "reply_id", "sheet", (F.col("position") + 1).alias("row_no"), "cells"
    )
    return header.unionByName(table_heads).unionByName(body)


def save_workbooks(docs: DataFrame, root: str) -> DataFrame:
    spark = docs.sparkSession
    rows = workbook_rows(docs)
    rows.write.mode("errorifexists").partitionBy("sheet").parquet(f"{root}/sheets")
    write_contract(docs, f"{root}/contract")
    return spark.read.parquet(f"{root}/sheets").select("reply_id", "sheet", "row_no", "cells")
