"""A linear text classifier over hashed word and character n-grams.

A text becomes two histograms: its words, and its runs of 2, 3 and 4 UTF-8
bytes, each hashed to ``BUCKETS`` places and divided by their number. A few
places more tell how much a text repeats its words. A score is the dot product
with the weights plus a bias, so it does not depend on the length of a text.
An empty text has empty histograms and scores the bias.

Training is full-batch gradient descent in numpy on a bounded sample, with the
loss given by its gradient; scoring runs wherever the text is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.text import split_words

BUCKETS = 1 << 16
REPEATS = 9  # share of words equal to the one before; then one place for each band of distinct words
SIZE = 2 * BUCKETS + REPEATS
PIECE = 1 << 20  # bytes handled at once, so that very long texts need bounded memory


def _byte_runs(data: np.ndarray) -> list[np.ndarray]:
    """Buckets of all runs of 2, 3 and 4 bytes."""
    wide = data.astype(np.uint32)
    runs, value = [], wide
    for n in (2, 3, 4):
        value = value[:-1] * np.uint32(256) + wide[n - 1:] if len(wide) >= n else np.empty(0, np.uint32)
        runs.append((value * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(16))
    return runs


def _repeats(words: list[bytes]) -> tuple[float, int]:
    """Share of words equal to the one before, and the band of the share of distinct words."""
    same = sum(map(bytes.__eq__, words[1:], words)) / len(words)
    return same, min(7, int(-2 * np.log2(len(set(words)) / len(words))))


def text_histogram(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, shares) of a text; character buckets come after the word buckets."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.zeros(SIZE)
    words = data.split()
    if words:
        ids = np.fromiter(map(crc32, words), np.uint32, len(words)) & np.uint32(BUCKETS - 1)
        counts[:BUCKETS] = np.bincount(ids, minlength=BUCKETS) / len(words)
        same, band = _repeats(words)
        counts[2 * BUCKETS] = same
        counts[2 * BUCKETS + 1 + band] = 1
    n = 0
    for at in range(0, len(data), PIECE):
        for ids in _byte_runs(np.frombuffer(data[at:at + PIECE + 3], np.uint8)):
            counts[BUCKETS:2 * BUCKETS] += np.bincount(ids, minlength=BUCKETS)
            n += len(ids)
    counts[BUCKETS:2 * BUCKETS] /= max(n, 1)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class LinearModel:
    weights: np.ndarray  # float32, SIZE
    bias: float = 0.0
    at: np.ndarray | None = None  # scores and the share of positives at each
    share: np.ndarray | None = None
    middle: float = 0.0
    spread: float = 1.0

    def score(self, text: str | None) -> float:
        """The same value as the dot product with ``text_histogram``, without building it."""
        data = (text or "").encode("utf-8", "replace")
        words, total, n, result = data.split(), 0.0, 0, self.bias
        if words:
            ids = np.fromiter(map(crc32, words), np.uint32, len(words)) & np.uint32(BUCKETS - 1)
            result += float(self.weights[ids].mean(dtype=np.float64))
            same, band = _repeats(words)
            result += float(self.weights[2 * BUCKETS] * same + self.weights[2 * BUCKETS + 1 + band])
        characters = self.weights[BUCKETS:2 * BUCKETS]
        for at in range(0, len(data), PIECE):
            for ids in _byte_runs(np.frombuffer(data[at:at + PIECE + 3], np.uint8)):
                total += float(characters[ids].sum(dtype=np.float64))
                n += len(ids)
        return result + total / max(n, 1)

    def probability(self, text: str | None) -> float:
        """The calibrated share of positives; a fiftieth of it follows the score itself, so that no two scores tie."""
        score = self.score(text)
        smooth = float(1 / (1 + np.exp(-np.clip((score - self.middle) / self.spread, -60, 60))))
        return smooth if self.at is None else 0.98 * float(np.interp(score, self.at, self.share)) + 0.02 * smooth


@dataclass
class Sample:
    """Histograms of some documents, end to end."""

    label: np.ndarray
    length: np.ndarray  # places of each histogram
    bucket: np.ndarray
    share: np.ndarray

    def __len__(self) -> int:
        return len(self.length)

    def pick(self, rows: np.ndarray) -> Sample:
        places = np.repeat(rows, self.length)
        return Sample(self.label[rows], self.length[rows], self.bucket[places], self.share[places])

    def __add__(self, other: Sample) -> Sample:
        pairs = zip((self.label, self.length, self.bucket, self.share), (other.label, other.length, other.bucket, other.share))
        return Sample(*(np.concatenate(p) for p in pairs))


def _read_sample(chosen: DataFrame) -> Sample:
    """``chosen`` has doc_id, _label and text, and few rows; they come in the order of a hash of doc_id."""
    histogram = F.pandas_udf(_histograms, "buckets array<int>, shares array<float>")
    rows = chosen.select("doc_id", "_label", histogram("text").alias("h")).select("doc_id", "_label", "h.*")
    table = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "buckets").toArrow()
    buckets, shares = (table.column(c).combine_chunks() for c in ("buckets", "shares"))
    return Sample(
        table.column("_label").to_numpy().astype(float), buckets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64),
        buckets.flatten().to_numpy(), shares.flatten().to_numpy(),
    )


def training_rows(documents: DataFrame, labels: DataFrame, column: str, limit: int) -> Sample:
    """At most ``limit`` labelled documents, chosen by a hash of their id.

    ``labels`` needs doc_id and ``column``; rows that lack either are left out.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
        .groupBy("doc_id").agg((F.max(column) > 0).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return _read_sample(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(limit))


def unlabelled_rows(documents: DataFrame, limit: int) -> Sample:
    """At most ``limit`` documents, chosen by a hash of their id; their label is 0."""
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).distinct()
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(limit)
    return _read_sample(rows.withColumn("_label", F.lit(0)))


def _histograms(texts: pd.Series) -> pd.DataFrame:
    rows = [text_histogram(t) for t in texts]
    return pd.DataFrame({"buckets": [b.astype(np.int32) for b, _ in rows], "shares": [s.astype(np.float32) for _, s in rows]})


class Rows:
    """Histograms stacked for training, once by row and once by bucket."""

    def __init__(self, sample: Sample):
        self.n, self.bucket, self.share = len(sample), sample.bucket, sample.share
        row = np.repeat(np.arange(self.n, dtype=np.int32), sample.length)
        lengths = sample.length
        self.full = np.flatnonzero(lengths)
        self.starts = (np.cumsum(lengths) - lengths)[self.full]
        order = np.argsort(self.bucket, kind="stable")
        self.row_by_bucket, self.share_by_bucket = row[order], self.share[order]
        self.used, self.bucket_starts = np.unique(self.bucket[order], return_index=True)

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        out = np.full(self.n, bias)
        if len(self.full):
            out[self.full] += np.add.reduceat(self.share * weights[self.bucket], self.starts)
        return out

    def gradient(self, by_row: np.ndarray) -> np.ndarray:
        out = np.zeros(SIZE)
        if len(self.used):
            out[self.used] = np.add.reduceat(self.share_by_bucket * by_row.astype(np.float32)[self.row_by_bucket], self.bucket_starts)
        return out


def train(rows: Rows, slope: Callable[[np.ndarray], np.ndarray], steps: int = 60, rate: float = 0.1, decay: float = 1e-5) -> LinearModel:
    """Adam on the weights; ``slope`` gives the loss's derivative for each row's score."""
    weights, bias = np.zeros(SIZE), 0.0
    first, second, b1, b2 = np.zeros(SIZE + 1), np.zeros(SIZE + 1), 0.9, 0.99
    for step in range(1, steps + 1):
        by_row = slope(rows.scores(weights.astype(np.float32), bias))
        grad = np.append(rows.gradient(by_row) + decay * weights, by_row.sum())
        first = b1 * first + (1 - b1) * grad
        second = b2 * second + (1 - b2) * grad * grad
        move = rate * (first / (1 - b1**step)) / (np.sqrt(second / (1 - b2**step)) + 1e-8)
        weights -= move[:-1]
        bias -= 0.1 * move[-1]
    return LinearModel(weights.astype(np.float32), float(bias))


def calibrate(model: LinearModel, scores: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit the rising curve from score to share of positives that is closest to the labels (isotonic regression)."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, sum of scores; shares must rise
    for score, label in zip(scores[order].tolist(), labels[order].tolist()):
        blocks.append([label, 1.0, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last)]
    model.at = np.array([b[2] / b[1] for b in blocks])
    model.share = np.array([b[0] / b[1] for b in blocks])
    model.middle, model.spread = float(scores.mean()), float(scores.std() or 1.0)
    return model
