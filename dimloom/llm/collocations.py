"""Phrases whose words occur together far more often than apart, by counting ever longer ones.

A phrase can only be frequent if its parts are. So words are counted first, then
pairs of frequent words, then longer phrases made of frequent pairs. Up to here
phrases are hashes, which Spark adds up over all texts. What reaches the support
is a candidate, and all candidates are then counted by their words.

Between the steps, tasks get the candidates as a bitmap of hashes, 64 MB at most:
a phrase let through by mistake costs time, never a wrong count, as final counts
are grouped by the phrase itself. Tasks add up their texts in shards that fit in
memory. What they send on grows no faster than the texts.

Within a shard words are numbered, so that numpy finds equal phrases by sorting
integers. Texts without words (missing, empty) add nothing, repeated rows count
each time, and a missing language counts as ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.workspace import new_work_dir

LONGEST = 5
SUPPORT = 100
SHARD_WORDS = 3_000_000  # the most aimed at, so that a shard fits in memory
FILTER_BITS = 1 << 29
BREAK = b"."
# Lower-case A-Z; tabs are spaces; what ends a piece becomes one character.
CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9)

Keep = Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class _Numbers(dict):
    """Numbers the words of one language as they come; number 0 ends a piece."""

    def __init__(self, language: int, words: list[bytes], languages: list[int]):
        super().__init__({BREAK: 0})
        self.language, self.words, self.languages = language, words, languages

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        self.languages.append(self.language)
        return number


class Shard:
    """Texts as numbered words, and their frequent phrases."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.words, self.word_languages = [BREAK], [0]
        self.numbers: dict[str, _Numbers] = {}
        self.parts = [np.zeros(1, np.int32)]
        self.size = 0

    def add(self, language: str, texts: list[bytes]) -> None:
        if language not in self.numbers:
            self.numbers[language] = _Numbers(len(self.names), self.words, self.word_languages)
            self.names.append(language)
        found = BREAK.join([*texts, b""]).translate(CHARACTERS).replace(BREAK, b" . ").split()
        self.parts.append(np.fromiter(map(self.numbers[language].__getitem__, found), np.int32, len(found)))
        self.size += len(found)

    def phrases(self, longest: int, keep: Keep) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(length, first positions, hashes, counts) of the phrases that ``keep`` lets through.

        ``keep`` gets the length, hashes, counts and languages of all phrases of
        one length whose parts it let through before.
        """
        self.ids = ids = np.concatenate(self.parts)
        languages = np.array(self.word_languages)
        seeds = [xxhash.xxh64_intdigest(name) for name in self.names]
        hashes = word_hashes = np.fromiter(
            (xxhash.xxh64_intdigest(w, seeds[at]) for w, at in zip(self.words, self.word_languages)) if seeds else [0], np.uint64, len(self.words)
        )
        first = np.zeros(len(self.words), np.int64)
        first[ids[::-1]] = np.arange(len(ids) - 1, -1, -1)
        counts = np.bincount(ids, minlength=len(self.words))
        kept = keep(1, hashes, counts, languages)
        kept[0] = False
        yield 1, first[kept], hashes[kept], counts[kept]
        grams = np.where(kept, np.arange(len(kept)), 0)[ids]
        for length in range(2, longest + 1):
            at = np.flatnonzero((grams[:-1] > 0) & (grams[1:] > 0))
            pairs, first, inverse, counts = np.unique(
                grams[at].astype(np.int64) * len(self.words) + ids[at + length - 1], return_index=True, return_inverse=True, return_counts=True
            )
            hashes = _mixed(hashes[pairs // len(self.words)], word_hashes[pairs % len(self.words)])
            first = at[first]
            kept = keep(length, hashes, counts, languages[ids[first]])
            yield length, first[kept], hashes[kept], counts[kept]
            grams = np.zeros(len(ids), np.int64)
            grams[at] = np.where(kept, np.arange(1, len(kept) + 1), 0)[inverse]
            hashes = np.concatenate([hashes[:1], hashes])

    def text(self, start: int, length: int) -> bytes:
        return b" ".join([self.words[i] for i in self.ids[start:start + length].tolist()])

    def language_names(self, starts: np.ndarray) -> pa.Array:
        return pa.array(self.names, pa.string()).take(pa.array(np.array(self.word_languages)[self.ids[starts]]))


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[Shard]:
    shard = Shard()
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            texts.setdefault(language, []).append(text)
        for language, found in texts.items():
            shard.add(language, found)
        if shard.size >= most:
            yield shard
            shard = Shard()
    if shard.size:
        yield shard


def _contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _candidate_filter(keys: DataFrame) -> Broadcast:
    """A bitmap of the hashes in ``key``: 16 bits for each, rounded up, but FILTER_BITS at most."""
    size = min(max(1 << (16 * keys.count()).bit_length(), 1 << 15), FILTER_BITS)
    place = F.pmod("key", F.lit(size)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((size >> 15, 4096), np.uint8)
    for row in rows:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.ravel())


def count_phrases(texts: DataFrame, lengths: range, candidates: Broadcast | None, most: int) -> DataFrame:
    """Exact counts (lang, phrase, key, n) of the candidates (None: all) in ``texts`` (lang, text); phrase is null for all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keep(length: int, hashes: np.ndarray, counts: np.ndarray, languages: np.ndarray) -> np.ndarray:
            return np.ones(len(hashes), bool) if candidates is None else _contains(candidates.value, hashes)

        for shard in _shards(batches, most):
            for length, starts, hashes, counts in shard.phrases(lengths[-1], keep):
                if length in lengths:
                    found = pa.array([shard.text(start, length) for start in starts.tolist()], pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([shard.language_names(starts), found, pa.array(hashes.view(np.int64)), pa.array(counts)], names=["lang", "phrase", "key", "n"])
            if 1 in lengths:
                totals = np.bincount(np.array(shard.word_languages)[shard.ids], weights=shard.ids > 0, minlength=len(shard.names)).astype(np.int64)
                nothing = pa.nulls(len(totals))
                yield pa.RecordBatch.from_arrays([pa.array(shard.names, pa.string()), nothing.cast(pa.string()), nothing.cast(pa.int64()), pa.array(totals)], names=["lang", "phrase", "key", "n"])

    return texts.mapInArrow(count, "lang string, phrase string, key bigint, n bigint").groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def phrase_hashes(texts: DataFrame, lengths: range, candidates: Broadcast, most: int) -> DataFrame:
    """(key, n): counts, still apart for each shard, of the phrases whose parts shorter than ``lengths`` are candidates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keep(length: int, hashes: np.ndarray, counts: np.ndarray, languages: np.ndarray) -> np.ndarray:
            return _contains(candidates.value, hashes) if length < lengths[0] else np.ones(len(hashes), bool)

        for shard in _shards(batches, most):
            for length, _, hashes, counts in shard.phrases(lengths[-1], keep):
                if length in lengths:
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["key", "n"])

    return texts.mapInArrow(count, "key bigint, n bigint")


def frequent_phrases(documents: DataFrame, text: str = "text", language: str = "lang", support: int = SUPPORT, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(lang, phrase, n) for every phrase of up to LONGEST words with ``support`` occurrences; phrase is null for all words."""
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "phrases")
    texts = documents.select(F.coalesce(F.col(language), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(count_phrases(texts, range(1, 2), None, shard_words).where(F.col("phrase").isNull() | (F.col("n") >= support)), "words")
    keys = words.where("phrase IS NOT NULL").select("key")
    for name, lengths in (("pairs", range(2, 3)), ("longer", range(3, LONGEST + 1))):
        found = phrase_hashes(texts, lengths, _candidate_filter(keys), shard_words).groupBy("key").agg(F.sum("n").alias("n"))
        keys = keys.unionByName(stored(found.where(F.col("n") >= support).select("key"), name))
    counted = count_phrases(texts, range(2, LONGEST + 1), _candidate_filter(keys), shard_words).where(F.col("n") >= support)
    return stored(words.unionByName(counted).select("lang", "phrase", "n"), "phrases")


def _first_words(phrase: Column, words: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), F.lit(1), words), " ")


def rank_collocations(frequent: DataFrame, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase scores 1000 * a * n / (l * r), rounded down, at its lowest-scoring
    cut into two parts that occur l and r times; a is its own count and n that
    of all words. Left out are phrases that only occur inside one longer phrase.
    """
    totals = frequent.where("phrase IS NULL").select("lang", F.col("n").alias("all_words"))
    counts = frequent.where("phrase IS NOT NULL")
    size = F.size(F.split("phrase", " "))
    phrases = counts.withColumn("words", size).where("words > 1")
    rest = F.expr("substring(phrase, locate(' ', phrase) + 1)")
    # A longer phrase that is as frequent is also so through every length between.
    inside = phrases.where("words > 2").select("lang", F.explode(F.array(rest, _first_words(F.col("phrase"), F.col("words") - 1))).alias("phrase"), F.col("n").alias("within"))
    covered = inside.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    own = phrases.join(covered, ["lang", "phrase"], "left").where("within IS NULL OR within < n")
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    first = _first_words(F.col("phrase"), F.col("k"))
    cuts = cuts.withColumn("first", first).withColumn("rest", F.substr("phrase", F.length("first") + 2))
    parts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    parts = parts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    # Decimals of 38 digits hold what passes 64 bits; ``div`` keeps the whole part.
    score = F.expr("(1000BD * CAST(a AS DECIMAL(16,0)) * CAST(all_words AS DECIMAL(16,0))) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    lowest = parts.groupBy("lang", "phrase", "a", F.col("all_words").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
