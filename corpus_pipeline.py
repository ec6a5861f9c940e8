"""Cleans a corpus of documents for language-model training.

``run(spark, data_dir)`` applies the stages in order to ``documents``. Each
stage's result is written as Parquet under ``spark.checkpoint.dir`` and read
again, so that the next one starts from a finished table. All stages but the
last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.decontamination import drop_leaking_documents
from dimloom.llm.jobs import piece_model, table
from dimloom.llm.line_dedup import remove_repeated_lines
from dimloom.llm.pieces import decode_pieces, encode_pieces
from dimloom.llm.quality_rules import fit_quality, keep_good_documents
from dimloom.llm.simhash import keep_one_of_each_group
from dimloom.llm.text import bound_batches, unused_names
from dimloom.workspace import new_work_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the classifier learns from the labelled rows of ``sf_dir``."""
    return keep_good_documents(docs, fit_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that repeat an earlier one; n_chars follows the text."""
    bound_batches(spark)
    (removed,) = unused_names(docs.columns, "_removed")
    cleaned = remove_repeated_lines(docs, into=removed)
    if "n_chars" in docs.columns:
        length = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    bound_batches(spark)
    return keep_one_of_each_group(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark items in ``sf_dir``."""
    return drop_leaking_documents(docs, table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the text again."""
    bound_batches(spark)
    model = piece_model()
    coded = decode_pieces(encode_pieces(docs.select("doc_id", "text"), model), model)
    return coded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("simhash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("sentencepiece tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, folder = table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
