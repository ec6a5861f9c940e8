"""Removes lines that repeat an earlier line of the corpus, exactly or but for one word.

White space around and between words does not count. Lines of ``min_words``
words or more are compared exactly; of ``near_words`` or more also with an edit
bound of one word added, left out or changed. The earliest line stays, in the
order of doc_id and place in the text; all later ones go.

Near lines are found through their deletion neighbourhood: each line is keyed
by the hashes of all texts that leaving out one of its words gives, and by its
own. Lines with equal keys are joined and their edit distance is verified.
Keys are only made for lines that can have a neighbour: lines one edit apart
share their first or their second half, so lines whose halves nobody shares are
left aside first. Groups of equal keys are reduced to their earliest member by
an aggregation, so frequent lines never form pairs with each other.

Missing texts stay missing. Rows equal in doc_id and text count as one
document. Rows without doc_id come last. A text that loses all its lines
becomes empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.text import unused_names
from dimloom.workspace import new_work_dir

MIN_WORDS = 3
NEAR_WORDS = 10
MARKS = 1 << 25  # lines that the table of possible neighbours tells apart, with two bits each: a fixed 8 MB
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

PLACE = ["no_id", "doc_id", "text_hash", "pos"]
PLACE_TYPE = "no_id boolean, doc_id bigint, text_hash bigint, pos int"


def _lines(batch: pa.RecordBatch, least: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """(row, place in the text, words) of every line with enough words."""
    for row, text in enumerate(batch.column("text")):
        if (value := text.as_py()) is not None:
            for pos, line in enumerate(value.encode().split(b"\n")):
                if len(words := line.split()) >= least:
                    yield row, pos, words


def _halves(words: list[bytes]) -> list[int]:
    """Hashes of the first and last half for the line's own length and one word less."""
    out = []
    for n in (len(words), len(words) - 1):
        first = n // 2
        out.append(xxhash.xxh3_64_intdigest(b" ".join(words[:first]), 2 * n))
        out.append(xxhash.xxh3_64_intdigest(b" ".join(words[len(words) - n + first:]), 2 * n + 1))
    return out


def _places(batch: pa.RecordBatch, rows: list[int], pos: list[int]) -> list[pa.Array]:
    at = pa.array(rows, pa.int64())
    ids = batch.column("doc_id").take(at)
    return [ids.is_null(), ids, batch.column("text_hash").take(at), pa.array(pos, pa.int32())]


def _mark(line: bytes, doc_id: int | None, pos: int) -> int:
    return xxhash.xxh3_64_intdigest(line, (hash((doc_id or 0, pos)) & 0xFFFFFFFF)) % MARKS


def _line_keys(documents: DataFrame, least: int, near_words: int | None = None) -> DataFrame:
    """One row per line: where it is and a 128-bit key; with ``near_words`` also its halves and its mark."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, digests, halves, marks = [], [], [], [], []
            ids = batch.column("doc_id").to_pylist()
            for row, pos, words in _lines(batch, least):
                line = b" ".join(words)
                rows.append(row)
                places.append(pos)
                digests.append(xxhash.xxh3_128_digest(line))
                if near_words is not None:
                    near = len(words) >= near_words
                    halves.append([x - (1 << 63) for x in _halves(words)] if near else None)
                    marks.append(_mark(line, ids[row], pos) if near else None)
            key = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            out = [*_places(batch, rows, places), pa.array(key[:, 0]), pa.array(key[:, 1])]
            if near_words is not None:
                out += [pa.array(halves, pa.list_(pa.int64())), pa.array(marks, pa.int64())]
            yield pa.RecordBatch.from_arrays(out, names=names)

    names = [*PLACE, "key1", "key2"] + (["halves", "mark"] if near_words is not None else [])
    schema = f"{PLACE_TYPE}, key1 bigint, key2 bigint" + (", halves array<bigint>, mark bigint" if near_words is not None else "")
    return documents.mapInArrow(keys, schema)


def _marked_lines(documents: DataFrame, first: DataFrame, near_words: int) -> DataFrame:
    """Place and words of the earliest copy of each line that shares a half with another line.

    The marks of these lines form a table of fixed size, which every task gets. Two lines may have the
    same mark; such a line only makes keys for nothing.
    """
    near = first.where("halves is not null").select("key1", "key2", "mark", "halves")
    shared = near.select(F.explode("halves").alias("half")).groupBy("half").count().where("count > 1").select("half")
    # Two bits for each mark: whether a first half is shared, and whether a last half is.
    chosen = near.select("mark", F.posexplode("halves").alias("side", "half")).join(shared, "half", "left_semi")
    place = chosen.select((2 * F.col("mark") + F.col("side") % 2).alias("bit"))
    words = place.select(F.expr("bit div 64").alias("word"), F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(2 * MARKS // 64, np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    table = documents.sparkSession.sparkContext.broadcast(table.view(np.uint8))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = table.value
        for batch in batches:
            rows, places, texts, shared_halves = [], [], [], []
            ids = batch.column("doc_id").to_pylist()
            for row, pos, words in _lines(batch, near_words):
                line = b" ".join(words)
                bit = 2 * _mark(line, ids[row], pos)
                if halves := marks[bit >> 3] >> (bit & 7) & 3:
                    shared_halves.append(int(halves))
                    rows.append(row)
                    places.append(pos)
                    texts.append(line.decode())
            yield pa.RecordBatch.from_arrays(
                [*_places(batch, rows, places), pa.array(texts, pa.string()), pa.array(shared_halves, pa.int32())], names=[*PLACE, "line", "shared"]
            )

    return documents.mapInArrow(lines, f"{PLACE_TYPE}, line string, shared int").select(F.struct(*PLACE).alias("at"), "line", "shared")


def _deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of a line: without word i where only i was changed; without any one word; and as it is.

    Where only the first half is shared, the edit lies in the last, and the other way round.
    """
    for batch in batches:
        rows, keys, changed, whole = [], [], [], []
        for row, (line, shared) in enumerate(zip(batch.column("line").to_pylist(), batch.column("shared").to_pylist())):
            words = line.encode().split(b" ")
            n = len(words)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
            total = np.append(np.uint64(0), np.cumsum(hashes * np.power(BASE, np.arange(n, dtype=np.uint64))))
            less = total[:n] + (total[n] - total[1:]) * BASE_INVERSE
            edited = np.arange((n - 1) // 2 if shared == 1 else 0, min(n, n // 2 + 2) if shared == 2 else n)
            less, k = less[edited], len(edited)
            rows.append(np.full(2 * k + 1, row))
            keys += [less, less, total[n:]]
            changed += [edited, np.full(k + 1, -1)]
            whole.append(np.arange(2 * k + 1) == 2 * k)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [batch.column("at").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(keys).view(np.int64)),
                 pa.array(np.concatenate(changed).astype(np.int32)), pa.array(np.concatenate(whole))],
                names=["at", "key", "changed", "whole"],
            )


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether one word added, left out or changed turns a into b."""
    if abs(len(a) - len(b)) > 1:
        return False
    short = min(len(a), len(b))
    front = next((i for i in range(short) if a[i] != b[i]), short)
    back = next((i for i in range(short - front) if a[-1 - i] != b[-1 - i]), short - front)
    return max(len(a), len(b)) - front - back <= 1


def _near_an_earlier_line(lines: DataFrame) -> DataFrame:
    """Places of the lines that are one edit from an earlier one."""
    place = f"struct<{PLACE_TYPE.replace(' ', ':').replace(',:', ',')}>"
    keys = lines.mapInArrow(_deletions, f"at {place}, key bigint, changed int, whole boolean")
    earliest = keys.groupBy("key", "changed").agg(
        F.min(F.when(F.col("whole"), F.col("at"))).alias("as_is"),
        F.min(F.when(~F.col("whole"), F.col("at"))).alias("without"), F.count("*").alias("n"),
    ).where("n > 1").drop("n")
    other = F.when(F.col("changed") >= 0, F.least("as_is", "without")).when(F.col("whole"), F.col("without")).otherwise(F.col("as_is"))
    pairs = (
        keys.join(earliest, ["key", "changed"]).select("at", other.alias("other"))
        .where("other < at").groupBy("at").agg(F.min("other").alias("other"))
    )

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_one_edit(x.split(" "), y.split(" ")) for x, y in zip(a, b)], dtype=bool)

    others = lines.select(F.col("at").alias("other"), F.col("line").alias("other_line"))
    return pairs.join(lines, "at").join(others, "other").where(near("line", "other_line")).select("at")


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows read back from a new table, which takes less room than a checkpoint."""
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS, near_words: int = NEAR_WORDS) -> DataFrame:
    """(doc_id, text_hash, pos) of every line to remove; pos counts the text's lines from 0."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
    found = _line_keys(texts, min_words, near_words)
    first = _stored(
        found.groupBy("key1", "key2")
        .agg(F.min(F.struct(*PLACE, "halves", "mark")).alias("first"), F.count("*").alias("n"))
        .select("key1", "key2", "n", F.struct(*[f"first.{c}" for c in PLACE]).alias("first"), "first.halves", "first.mark"),
        new_work_dir(spark, "lines"),
    )
    lines = _stored(_marked_lines(texts, first, near_words), new_work_dir(spark, "near_lines"))
    near = _near_an_earlier_line(lines).select(F.col("at").alias("first"), F.lit(True).alias("near"))
    gone = first.select("key1", "key2", "n", "first").join(near, "first", "left").where("n > 1 or near")
    at = F.struct(*PLACE)
    return (
        _line_keys(texts, min_words).join(gone, ["key1", "key2"])
        .where(F.col("near") | (at != F.col("first"))).select("doc_id", "text_hash", "pos")
    )


def remove_repeated_lines(
    documents: DataFrame, min_words: int = MIN_WORDS, near_words: int = NEAR_WORDS, into: str = "_removed"
) -> DataFrame:
    """The documents with their columns, ``text`` without repeated lines, and in ``into`` the number of lines gone."""
    doc, text_hash, lines_gone = unused_names(documents.columns, "_id", "_hash", "_gone")
    gone = (
        repeated_lines(documents, min_words, near_words).groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias(lines_gone))
        .select(F.col("doc_id").alias(doc), F.col("text_hash").alias(text_hash), lines_gone)
    )
    joined = documents.join(
        gone, F.col("doc_id").cast("bigint").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(text_hash)), "left"
    )
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains(lines_gone, i)), "\n")
    text = F.when(F.col(lines_gone).isNull(), F.col("text")).otherwise(kept)
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    return joined.select(*columns, F.when(F.col(lines_gone).isNull(), 0).otherwise(F.size(lines_gone)).alias(into))
