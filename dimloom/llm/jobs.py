"""Jobs over a folder of Parquet tables: ``job(spark, data_dir) -> DataFrame``.

Each applies one operator of this package, with the parameters meant for
production, to its whole table. Digests stand for long texts in the results, so
that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.chat import conversation_digests, format_turns
from dimloom.llm.collocations import frequent_phrases, rank_collocations
from dimloom.llm.decontamination import find_leaks
from dimloom.llm.line_dedup import remove_repeated_lines
from dimloom.llm.lm_scoring import score_corpus
from dimloom.llm.main_text import extract_main_text
from dimloom.llm.pieces import decode_pieces, encode_pieces
from dimloom.llm.quality_classifier import fit_positive_unlabelled, score_quality
from dimloom.llm.quality_rules import COUNTS, apply_quality_rules, fit_quality
from dimloom.llm.sharding import shard_rows
from dimloom.llm.simhash import simhash_groups
from dimloom.llm.text import bound_batches
from dimloom.llm.url_filter import judge_urls
from dimloom.llm.whitening import whiten

PIECE_MODEL = "piece_bpe_32k.model"
CHAT_RANKS = "byte_bpe_50k.tiktoken"

URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A public vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_model(folder: str | None = None) -> bytes:
    return tokenizer_file(PIECE_MODEL, folder)


def remainder(modulus: int) -> F.Column:
    """crc32 of doc_id written as text, modulo ``modulus``: a split that does not depend on the order of rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that repeat an earlier one, and how many it lost."""
    return remove_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("_removed").cast("bigint").alias("n_removed_lines"), "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is let in, and the rule that decided."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's main text."""
    pages = extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted for training and read back, as counts and digests."""
    ranks = tokenizer_file(CHAT_RANKS)
    turns = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
    return conversation_digests(format_turns(turns, ranks), ranks)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability; a seventh of the documents is held out, to measure the model by."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    scores = score_corpus(documents, F.coalesce(remainder(7) != 2, F.lit(True)), piece_model())
    return scores.select("doc_id", F.coalesce(remainder(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near-duplicates."""
    found = simhash_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's repetition counts and whether it passes the quality rules."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(documents, table(spark, data_dir, "labels"))
    return apply_quality_rules(documents, model).select(
        "doc_id", *[f"rules.{c}" for c in COUNTS], "rules.base_failed", "rules.kept", "rules.probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score; a fifth of the labels is held out, to measure it by."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder(5) == 0
    model = fit_positive_unlabelled(documents, table(spark, data_dir, "labels").where(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each benchmark item found in a document."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(documents, table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded and decoded again, as counts and digests."""
    model = piece_model()
    coded = decode_pieces(encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), model), model)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most above chance."""
    return rank_collocations(frequent_phrases(table(spark, data_dir, "documents").select("lang", "text")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's first eight whitened components."""
    found = whiten(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.select("row.vec_id", *[c for c in found.columns if c != "row"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt evenly over 24 shards, equal texts together; row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text"),
    )
    return shard_rows(documents, F.col("text"), 24).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
