"""Whitening of embeddings: decorrelated components of unit variance, from exact sums.

Entries become integers, floor(1024 * entry) + 100000, so their cross-products
can be summed exactly and in any order. Every task cuts each dimension, shifted
to start at zero, into bit planes and packs a plane's bits of 64 rows into one
word. The cross-product of two dimensions is then the sum over their planes of
2 ** (a + b) times the number of bits set in both, so one AND and one bit count
handle 64 rows. Spark adds up the tasks' sums. What reaches the driver is one
row for each pair of dimensions, whatever the number of vectors; it centres the
sums as integers and only then turns them into floating-point numbers for the
eigenvectors.

Left out are missing vectors, empty ones, vectors with a missing or non-finite
entry or one of 2 ** 50 or more, and vectors shorter or longer than most (of
lengths equally common the longer one counts). Repeated rows each count. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
OFFSET = 100_000
LARGEST = float(1 << 50)
BLOCK = 4096  # rows packed at once, so that their planes stay in the processor's cache
LIMB = 60  # bits of a sum's lower part, as sums may need more than 64


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(dimension, plane, word): bit ``plane`` of every row's value; values (row, dimension) are not negative."""
    planes = max(int(values.max()).bit_length(), 1)
    rows = -(-len(values) // 64) * 64
    packed = np.zeros((values.shape[1], planes, rows // 64), np.uint64)
    for plane in range(planes):
        bits = np.zeros((values.shape[1], rows), np.uint8)
        bits[:, :len(values)] = (values.T >> plane) & 1
        packed[:, plane] = np.packbits(bits, axis=1).view(np.uint64)
    return packed


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the product of every two dimensions, as Python integers."""
    low = values.min(axis=0)
    shifted = values - low
    planes = bit_planes(shifted)
    size, depth, _ = planes.shape
    weights = np.array([1 << k for k in range(2 * depth - 1)], object)
    scatter = np.zeros((size, size), object)
    for i in range(size):
        by_weight = np.zeros((size - i, 2 * depth - 1), np.int64)
        for plane in range(depth):
            by_weight[:, plane:plane + depth] += np.bitwise_count(planes[i:] & planes[i, plane]).sum(axis=2, dtype=np.int64)
        scatter[i, i:] = scatter[i:, i] = by_weight.astype(object) @ weights
    # With x = u + p and y = v + q: sum xy = sum uv + q sum u + p sum v + n p q.
    total, low = shifted.sum(axis=0, dtype=object if depth > 50 else np.int64).astype(object), low.astype(object)
    return scatter + np.outer(total, low) + np.outer(low, total) + len(values) * np.outer(low, low)


def _entries(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def as_integers(entries: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * entries).astype(np.int64) + OFFSET


def usable_vectors(table: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows (row, v: array<double>) that can be whitened, and the length of their vectors (0 if there are none)."""
    entries = F.col("v")
    rows = table.select(F.struct("*").alias("row")).select("row", F.col("row").getField(vector).cast("array<double>").alias("v"))
    finite = rows.where((F.size("v") > 0) & F.forall(entries, lambda e: F.coalesce(F.abs(e) < LARGEST, F.lit(False))))
    common = finite.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return finite.where(F.size("v") == (common["size"] if common else 0)), common["size"] if common else 0


@dataclass(frozen=True)
class Whitening:
    """Mean and components of the vectors it was fitted on."""

    n: int
    sums: list[int]
    directions: np.ndarray  # (dimension, component), unit length
    eigenvalues: np.ndarray  # falling
    trace: float

    def components(self, integers: np.ndarray) -> np.ndarray:
        """(row, component): centred, projected and scaled; NaN for components along which nothing varies."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], object).T
        centred = (integers - whole.astype(np.int64)) - (rest / self.n).astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.eigenvalues > 0, centred @ self.directions / np.sqrt(self.eigenvalues), np.nan)

    def deviations(self, integers: np.ndarray) -> list[int]:
        """Sum over dimensions of (n * x - sum) ** 2, exact."""
        reach = max(abs(self.n * int(x) - s) for bound in (integers.min(axis=0), integers.max(axis=0)) for x, s in zip(bound, self.sums))
        exact = np.int64 if reach * reach * integers.shape[1] < 1 << 62 and max(map(abs, self.sums)) < 1 << 62 else object
        return ((integers.astype(exact) * self.n - np.array(self.sums, exact)) ** 2).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, size: int, components: int = 8) -> Whitening | None:
    """Fit on every row of ``vectors`` (v: array<double> of ``size`` finite entries); None if there is none."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Row ``size`` of the scatter is a dimension that is always one: its products are the sums and the count.
        scatter = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            integers = as_integers(_entries(batch.column(0), size))
            for at in range(0, len(integers), BLOCK):
                block = integers[at:at + BLOCK]
                scatter += cross_products(np.column_stack([block, np.ones(len(block), np.int64)]))
        if scatter[size, size]:
            i, j = np.triu_indices(size + 1)
            high, low = zip(*(divmod(int(s), 1 << LIMB) for s in scatter[i, j]))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(high, pa.int64()), pa.array(low, pa.int64())], names=["i", "j", "high", "low"])

    sums = vectors.select("v").mapInArrow(partial_sums, "i int, j int, high bigint, low bigint").groupBy("i", "j").agg(
        F.sum(F.col("high").cast("decimal(20,0)")).alias("high"), F.sum(F.col("low").cast("decimal(20,0)")).alias("low")
    )
    scatter = np.zeros((size + 1, size + 1), object)
    for row in sums.collect():
        scatter[row["i"], row["j"]] = scatter[row["j"], row["i"]] = (int(row["high"]) << LIMB) + int(row["low"])
    n = scatter[size, size]
    if not n:
        return None
    total = scatter[size, :size]
    centred = n * scatter[:size, :size] - np.outer(total, total)
    covariance = np.array([[c / (n * n) for c in row] for row in centred], np.float64)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    noise = trace * size * np.finfo(np.float64).eps
    return Whitening(int(n), [int(s) for s in total], directions, np.where(values > noise, values, 0.0), trace)


def identity_error(vectors: DataFrame, size: int, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, measured on every vector.

    Components along which nothing varies are left out.
    """
    real = np.flatnonzero(model.eigenvalues > 0)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(real) + 1, len(real) + 1))
        for batch in batches:
            whitened = model.components(as_integers(_entries(batch.column(0), size)))[:, real]
            whitened = np.column_stack([whitened, np.ones(len(whitened))])
            total += whitened.T @ whitened
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], names=["i", "j", "s"])

    if not len(real):
        return 0.0
    total = np.zeros((len(real) + 1, len(real) + 1))
    for row in vectors.select("v").mapInArrow(moments, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        total[row["i"], row["j"]] = row["s"]
    mean = total[-1, :-1] / total[-1, -1]
    return float(np.abs(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean) - np.eye(len(real))).max())


def whiten(table: DataFrame, vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row for each usable row of ``table`` and each of its first ``components`` components.

    Columns: ``row`` (the input row as a struct, so that no name can clash),
    ``component`` (from 1, by falling variance), ``n`` (vectors fitted on),
    ``deviation`` (exact; null beyond a bigint) and ``deviation_digits`` (the
    same as text), ``whitened`` (null where nothing varies), ``explained`` (share
    of the whole variance) and ``identity_error``.
    """
    vectors, size = usable_vectors(table, vector)
    model = fit_whitening(vectors, size, components) if size else None
    schema = "deviation bigint, deviation_digits string, whitened array<double>"
    error = identity_error(vectors, size, model) if model else 0.0

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            integers = as_integers(_entries(column, size))
            exact = model.deviations(integers) if len(integers) else []
            values = model.components(integers)
            flat = pa.array(values.ravel(), from_pandas=True)
            yield pa.StructArray.from_arrays([
                pa.array([d if d < 1 << 63 else None for d in exact], pa.int64()), pa.array(map(str, exact), pa.string()),
                pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat),
            ], names=["deviation", "deviation_digits", "whitened"])

    if model is None:
        scored, n, shares = vectors.select("row", F.from_json(F.lit(None).cast("string"), schema).alias("s")), 0, []
    else:
        scored = vectors.select("row", F.arrow_udf(score, schema)("v").alias("s"))
        n, shares = model.n, [float(v / model.trace) if model.trace else 0.0 for v in model.eigenvalues]
    explained = F.array(*map(F.lit, shares)) if shares else F.lit(None).cast("array<double>")
    return scored.select("row", F.col("s.deviation"), F.col("s.deviation_digits"), F.posexplode("s.whitened").alias("at", "whitened")).select(
        "row", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "deviation_digits",
        "whitened", F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"),
    )
