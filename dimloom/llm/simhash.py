"""SimHash near-duplicates by exact, tiled comparison of all fingerprints.

Fingerprints that differ in at most ``radius`` bits are linked, and documents
that links connect form a group. Every distinct fingerprint lies in one tile,
named by the population counts of its four 16-bit parts. The counts of two
fingerprints differ in sum by no more than their bits do, so a tile is compared
only with the tiles whose counts are within the radius; all others are skipped
without missing a link. Within a pair of tiles numpy compares every
fingerprint with every other by exclusive-or and bit counts.

Large tiles are dealt over several tasks by slot: the number of slots follows
from the tile's measured size, so a task holds about ``TILE_ROWS`` fingerprints
and streams the rest past them. The comparison emits links that join what was
not joined yet, at most one for each fingerprint that it reads, never all pairs.

Missing and empty texts have fingerprint zero, which links like any other.
Repeated documents share one fingerprint. Rows without doc_id get a
fingerprint and, as a group's name is its smallest doc_id, the group's name if
any of its rows has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.components import connected_components
from dimloom.llm.text import shingle_hashes, split_words, unused_names
from dimloom.workspace import ensure_rdd_checkpoint_dir

SHINGLE = 3
RADIUS = 3
TILE_ROWS = 1 << 16
PARTS = 4
BLOCK = 1 << 17  # comparisons at once, so that they stay in the processor's cache


def fingerprint_of(hashes: np.ndarray) -> int:
    """64 bits, each set if it is set in over half the hashes; as a signed number."""
    if not len(hashes):
        return 0
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Add ``fingerprint`` (bigint) of the text's lower-cased word shingles."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(shingle_hashes(split_words(t, lower=True), shingle)) for t in texts], dtype="int64")

    return documents.withColumn("fingerprint", F.pandas_udf(fingerprints, "bigint").asNondeterministic()("text"))


def _tile(counts: list) -> F.Column:
    tile = F.lit(0)
    for count in counts:
        tile = tile * 17 + count
    return tile


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``fingerprint`` as all pairs within ``radius`` would."""
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)) for i in range(PARTS)]
    own = fingerprints.select("fingerprint", F.array(*counts).alias("counts"), _tile(counts).alias("tile"))
    # At most 17 ** 4 rows, whatever the number of fingerprints.
    slots = own.groupBy("tile").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("slots"))
    steps = [s for s in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, s)) <= radius and s > (0,) * PARTS]
    near = F.array(*[F.array(*map(F.lit, s)) for s in steps])
    visits = (
        own.select("fingerprint", "counts", F.explode(near).alias("step"))
        .select("fingerprint", F.zip_with("counts", "step", lambda a, b: a + b).alias("at"))
        .where(~F.exists("at", lambda c: (c < 0) | (c > 16)))
        .select("fingerprint", _tile([F.col("at")[i] for i in range(PARTS)]).alias("tile"))
        .join(F.broadcast(slots), "tile")
        .select("tile", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"), F.lit(1).alias("visitor"), "fingerprint")
    )
    homes = (
        own.join(F.broadcast(slots), "tile")
        .withColumn("home", F.pmod(F.xxhash64("fingerprint"), F.col("slots")).cast("int"))
        .select("tile", F.explode(F.sequence("home", F.col("slots") - 1)).alias("slot"), "home", "fingerprint")
        .select("tile", "slot", (F.col("slot") > F.col("home")).cast("int").alias("visitor"), "fingerprint")
    )
    return (
        homes.unionByName(visits).repartition("tile", "slot").sortWithinPartitions("tile", "slot", "visitor")
        .mapInArrow(lambda batches: _compare(batches, radius), "a bigint, b bigint")
    )


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows come by tile and slot, those at home there before the visitors."""
    tile, key = None, None
    for batch in batches:
        at = batch.column("tile").to_numpy().astype(np.int64) << 32 | batch.column("slot").to_numpy()
        visitor = batch.column("visitor").to_numpy()
        values = batch.column("fingerprint").to_numpy().view(np.uint64)
        cuts = np.flatnonzero((at[1:] != at[:-1]) | (visitor[1:] != visitor[:-1])) + 1
        found: list[np.ndarray] = []
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
            if start == end:
                continue
            if at[start] != key:
                tile, key = _Tile(radius), at[start]
            found += tile.visit(values[start:end]) if visitor[start] else tile.settle(values[start:end])
        links = np.concatenate([np.empty((0, 2), np.uint64), *found]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


class _Tile:
    """Fingerprints at home in one slot of a tile, and which of them are joined already."""

    def __init__(self, radius: int):
        self.radius, self.home, self.group = radius, np.empty(0, np.uint64), np.empty(0, np.int64)

    def settle(self, values: np.ndarray) -> list[np.ndarray]:
        before = len(self.home)
        self.home = np.concatenate([self.home, values])
        self.group = np.arange(len(self.home)) if not before else np.concatenate([self.group, np.arange(before, len(self.home))])
        return self._join(values)

    def visit(self, values: np.ndarray) -> list[np.ndarray]:
        return self._join(values) if len(self.home) else []

    def _join(self, values: np.ndarray) -> list[np.ndarray]:
        """Link each value to one fingerprint near it, and join all the others near it to that one."""
        links, rows = [], max(1, BLOCK // len(self.home))
        for at in range(0, len(values), rows):
            part = values[at:at + rows]
            near = np.flatnonzero(np.bitwise_count(part[:, None] ^ self.home[None, :]) <= self.radius)
            if not len(near):
                continue
            row, column = np.divmod(near, len(self.home))
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            links.append(np.stack([part[row[first]], self.home[column[first]]], axis=1))
            anchor = column[first][np.cumsum(np.append(True, row[1:] != row[:-1])) - 1]
            apart = self.group[anchor] != self.group[column]
            if apart.any():
                pairs = np.unique(np.stack([self.group[anchor[apart]], self.group[column[apart]]], axis=1), axis=0)
                links.append(self._merge(pairs))
        return links

    def _merge(self, pairs: np.ndarray) -> np.ndarray:
        """Join groups, named by the place of one of their fingerprints."""
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        made = []
        for a, b in pairs.tolist():
            if (a := root(a)) != (b := root(b)):
                parent[max(a, b)] = min(a, b)
                made.append((a, b))
        names = np.arange(len(self.home))
        old = np.fromiter(parent, np.int64, len(parent))
        names[old] = [root(x) for x in old.tolist()]
        self.group = names[self.group]
        return self.home[np.array(made, np.int64).reshape(-1, 2)]


def _with_roots(marked: DataFrame, first: Column, radius: int, tile_rows: int) -> DataFrame:
    """(fingerprint, first, root) of each distinct fingerprint; equal roots mean one group. ``first`` aggregates its rows."""
    distinct = marked.groupBy("fingerprint").agg(first.alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(distinct, radius, tile_rows))
    return distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def simhash_groups(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; component_id is the smallest doc_id of its group."""
    ensure_rdd_checkpoint_dir(documents.sparkSession)
    marked = add_fingerprints(documents.select("doc_id", "text"), shingle).select("doc_id", "fingerprint").checkpoint()
    grouped = _with_roots(marked, F.min("doc_id"), radius, tile_rows)
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    by_fingerprint = grouped.join(names, "root").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of each group, the one with the smallest doc_id, with the columns it came with.

    A row without doc_id only stays if its whole group has none. Rows are told apart by doc_id and
    text: of rows equal in both, any one stays.
    """
    ensure_rdd_checkpoint_dir(documents.sparkSession)
    # Together 128 bits, so that two rows with the same keys are equal.
    hashes, names = (F.xxhash64("doc_id", "text"), F.xxhash64(F.lit(1), "doc_id", "text")), unused_names(documents.columns, "_key1", "_key2")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", hashes[0].alias("key1"), hashes[1].alias("key2"))
    marked = add_fingerprints(documents.select("doc_id", "text"), shingle).select("fingerprint", row.alias("row"))
    firsts = _with_roots(marked, F.min("row"), radius, TILE_ROWS).groupBy("root").agg(F.min("first").alias("first"))
    first = firsts.select(F.col("first.key1").alias(names[0]), F.col("first.key2").alias(names[1]))
    kept = documents.select("*", *[h.alias(n) for h, n in zip(hashes, names)]).join(first, names)
    # The join has dealt and sorted the rows by their keys already.
    (nth,) = unused_names(documents.columns, "_nth")
    return kept.withColumn(nth, F.row_number().over(Window.partitionBy(*names).orderBy(names[0]))).where(F.col(nth) == 1).select(*[F.col(f"`{c}`") for c in documents.columns])
