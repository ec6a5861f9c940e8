"""Finds passages of benchmark items in documents.

Every window of a document as long as an item, in words, gets a SimHash
fingerprint of its five-word shingles. Fingerprints of windows and items are
cut into ``RADIUS + 1`` blocks: two that differ in at most ``RADIUS`` bits agree
in at least one block, so looking up equal blocks misses none of them. The
shingles of these candidates are then compared exactly: the sum of the smaller
counts over the sum of the larger ones must reach ``similarity``.

Windows that hold too few shingles of any item to reach it are not fingerprinted.
Items come in blocks of ``block_items``, each sent to all tasks; every block
sees all documents, so the number of items is not limited.

Words are lower-cased (A-Z). Missing or empty documents and items match
nothing. Items of fewer than five words are one shingle and match exactly. A
document shorter than an item is one window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.text import shingle_hashes, split_words, unused_names

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 20
BLOCK_ITEMS = 20_000
WINDOWS = 1 << 13  # windows that are fingerprinted at once

LEAKS = "array<struct<item_id:bigint,start_word:int,n_words:int,similarity:double>>"


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of the windows of ``width`` shingles at ``starts``, which rise."""
    low, out = starts[0], np.zeros(len(starts), np.uint64)
    bits = np.unpackbits(hashes[low:starts[-1] + width].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=votes[1:])
    over = 2 * (votes[starts - low + width] - votes[starts - low]) > width
    out[:] = np.packbits(over, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def near_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in a and b of all fingerprints that differ in at most ``radius`` bits."""
    found, edges = [], np.linspace(0, 64, radius + 2).astype(int)
    for low, high in zip(edges, edges[1:]):
        mask = np.uint64((1 << int(high - low)) - 1)
        left, right = a >> np.uint64(low) & mask, b >> np.uint64(low) & mask
        order = np.argsort(right, kind="stable")
        start = np.searchsorted(right[order], left, "left")
        count = np.searchsorted(right[order], left, "right") - start
        i = np.repeat(np.arange(len(a)), count)
        j = order[np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)]
        close = np.bitwise_count(a[i] ^ b[j]) <= radius
        found.append(i[close] * len(b) + j[close])
    return np.divmod(np.unique(np.concatenate(found)), len(b))


def shingle_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over the sum of the larger counts of all shingles."""
    names, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(place[:len(a)], minlength=len(names)), np.bincount(place[len(a):], minlength=len(names))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class Items:
    """A block of benchmark items, grouped by the size of their shingles."""

    def __init__(self, rows: list[tuple[int, str | None]]):
        by: dict[int, list[tuple[int, int, np.ndarray]]] = {}
        for item, text in rows:
            if words := split_words(text, lower=True):
                by.setdefault(min(SHINGLE, len(words)), []).append((item, len(words), shingle_hashes(words, SHINGLE)))
        self.groups = []
        for size, group in by.items():
            ids, lengths, shingles = zip(*group)
            prints = np.array([_fingerprints(h, np.zeros(1, np.int64), len(h))[0] for h in shingles], np.uint64)
            self.groups.append((size, ids, np.array(lengths), shingles, prints, np.unique(np.concatenate(shingles))))

    def find(self, text: str | None, similarity: float, radius: int) -> list[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of each item's best window; the first of equals."""
        words, best = split_words(text, lower=True), {}
        for size, ids, lengths, shingles, prints, known in self.groups:
            if len(words) < size:
                continue
            hashes = shingle_hashes(words, size)
            hit = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            if not hit.any():
                continue
            for starts, length, marks in _windows(hashes, hit, np.unique(lengths), size, similarity):
                window, item = near_pairs(marks, prints, radius)
                same = length[window] == lengths[item]
                for at, n, i in zip(starts[window[same]].tolist(), length[window[same]].tolist(), item[same].tolist()):
                    score = shingle_similarity(hashes[at:at + n - size + 1], shingles[i])
                    if score >= similarity and score > best.get(ids[i], (0, 0, 0.0))[2]:
                        best[ids[i]] = (at, min(n, len(words)), score)
        return [(item, *found) for item, found in sorted(best.items())]


def _windows(
    hashes: np.ndarray, hit: np.ndarray, lengths: np.ndarray, size: int, similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First shingle, length in words and fingerprint of the windows with enough shingles of any item."""
    hits, found, n = np.append(0, np.cumsum(hit)), [], 0
    for length in lengths.tolist():
        width = min(length - size + 1, len(hashes))
        starts = np.flatnonzero(hits[width:] - hits[:-width] >= similarity * (length - size + 1) - 1e-9)
        for at in range(0, len(starts), WINDOWS):
            part = starts[at:at + WINDOWS]
            found.append((part, np.full(len(part), length), _fingerprints(hashes, part, width)))
            n += len(part)
            if n >= WINDOWS:
                yield tuple(map(np.concatenate, zip(*found)))
                found, n = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def _blocks(items: DataFrame, size: int) -> Iterator[Items]:
    rows = ((r["item_id"], r["text"]) for r in items.where("item_id is not null").select("item_id", "text").distinct().toLocalIterator())
    while block := list(islice(rows, size)):
        yield Items(block)


def find_leaks(
    documents: DataFrame, items: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS, block_items: int = BLOCK_ITEMS,
    into: str = "leaks",
) -> DataFrame:
    """Add a column, named by ``into``: for every item found in the text its id, the first word and length of the window, and the similarity."""
    context = documents.sparkSession.sparkContext

    def leaks(block: Items) -> Column:
        sent = context.broadcast(block)

        def find(texts: pd.Series) -> pd.Series:
            names = ("item_id", "start_word", "n_words", "similarity")
            return pd.Series([[dict(zip(names, x)) for x in sent.value.find(t, similarity, radius)] for t in texts], dtype=object)

        return F.pandas_udf(find, LEAKS).asNondeterministic()("text")

    found = [leaks(block) for block in _blocks(items, block_items)]
    return documents.withColumn(into, F.concat(*found) if found else F.array().cast(LEAKS))


def drop_leaking_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any passage of an item, with the columns they came with."""
    (leaks,) = unused_names(documents.columns, "leaks")
    clean = find_leaks(documents, items, into=leaks).where(F.size(leaks) == 0)
    return clean.select(*[F.col(f"`{c}`") for c in documents.columns])
