"""Words and shingles of one text, as bytes and numpy arrays.

Words are runs of anything but the six ASCII white-space characters, which is
exactly how ``bytes.split()`` cuts UTF-8 text. A missing text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import SparkSession

BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in small batches, so that long texts need little memory; smaller settings stay."""
    for name, most in BATCH.items():
        now = spark.conf.get(name, None)
        if now is None or not now.lstrip("-").isdigit() or not 0 < int(now) <= most:
            spark.conf.set(name, str(most))


def unused_names(columns: Iterable[str], *wanted: str) -> list[str]:
    """The ``wanted`` column names, with underscores added to those that ``columns`` has already, in whatever case."""
    taken, names = {c.lower() for c in columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        names.append(name)
    return names


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words of a text in UTF-8; ``lower`` lower-cases A-Z only."""
    data = (text or "").encode("utf-8", "replace")
    return (data.lower() if lower else data).split()


def shingle_hashes(words: list[bytes], size: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``size`` words joined by one space, repeats included.

    Fewer words than ``size`` make one shingle of all of them; no words make none.
    """
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts, ends[size - 1:].tolist())), np.uint64, len(starts)
    )

