"""Judges URLs by rules and, where no rule fits, by two character models.

A rule is a host and the start of a path; it fits the host, all its subdomains
and every path that starts like it, and the longest rule that fits decides.
URLs that rules allow and URLs that they block train one variable-order Markov
model each. A character's probability after up to four others is smoothed with
that after one fewer, and so on down to the character alone. The mean
difference of the two log-likelihoods per character is compared with a
threshold that separates held-out URLs of both kinds best.

Character runs are counted in tables of a fixed size over all URLs, so the
models do not grow. A missing URL, or one without ``://``, has an empty host
and path. Without URLs of both kinds all that no rule fits are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5
SLOTS = 1 << 16  # counters for runs of each length
PRIOR = 4.0  # weight of the shorter context, in characters
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the (verdict, rule) pairs that fits, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(action)).otherwise(verdict)
    return rule, verdict


def _runs(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Slots of the run of 1 to ORDER characters that ends at each character; starts and lengths of the texts."""
    pad = b"\x02" * (ORDER - 1)
    parts = [pad + t.encode("utf-8", "replace") + b"\x03" for t in texts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    slots, value = [], np.zeros(len(data), np.uint64)
    for n in range(ORDER):
        value = value + np.roll(data, n) * np.uint64(257**n)
        slots.append((value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64))
    return slots, np.cumsum(lengths) - lengths, lengths


def _counted(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of the characters themselves, without the padding before each text."""
    keep = np.ones(int(lengths.sum()), bool)
    for n in range(ORDER - 1):
        keep[starts + n] = False
    return keep


@dataclass
class UrlModel:
    counts: np.ndarray  # [blocked or allowed, length of run - 1, slot]
    threshold: float = 0.0

    def difference(self, texts: list[str]) -> np.ndarray:
        """Mean log-likelihood per character as allowed less that as blocked."""
        if not texts:
            return np.empty(0)
        slots, starts, lengths = _runs(texts)
        keep, logs = _counted(starts, lengths), []
        for table in self.counts:
            p = (table[0][slots[0]] + PRIOR / 256) / (table[0].sum() + PRIOR)
            for n in range(1, ORDER):
                before = np.roll(table[n - 1][slots[n - 1]], 1)
                p = (np.minimum(table[n][slots[n]], before) + PRIOR * p) / (before + PRIOR)
            logs.append(np.log(p))
        return np.add.reduceat(np.where(keep, logs[1] - logs[0], 0), starts) / (lengths - ORDER + 1)


def fit_url_model(urls: DataFrame) -> UrlModel | None:
    """``urls`` has text and allowed (boolean). A fifth of the texts, by their hash, sets the threshold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * ORDER * SLOTS, np.int64)
        for batch in batches:
            texts, allowed = batch.column("text").to_pylist(), np.array(batch.column("allowed").to_pylist(), np.int64)
            if texts:
                slots, starts, lengths = _runs(texts)
                keep, kind = _counted(starts, lengths), np.repeat(allowed, lengths)
                for n, slot in enumerate(slots):
                    counts += np.bincount(((kind * ORDER + n) * SLOTS + slot)[keep], minlength=len(counts))
        slot = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[slot])], names=["slot", "n"])

    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    rows = urls.where(~held).mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * ORDER * SLOTS, np.float32)
    counts[rows["slot"].to_numpy(np.int64)] = rows["n"]
    model = UrlModel(counts.reshape(2, ORDER, SLOTS))
    if not model.counts[:, 0].sum(axis=1).all():
        return None
    # The difference is cut into hundredths, so this has few rows however many URLs there are.
    seen = urls.where(held).select((F.round(url_difference(model)(F.col("text")), 2)).alias("at"), "allowed")
    curve = seen.groupBy("at", "allowed").count().toPandas().sort_values("at")
    if curve["allowed"].nunique() == 2:
        good = (curve["count"] * curve["allowed"]).to_numpy() / curve["count"][curve["allowed"]].sum()
        bad = (curve["count"] * ~curve["allowed"]).to_numpy() / curve["count"][~curve["allowed"]].sum()
        wrong = np.append(0, np.cumsum(good)) + 1 - np.append(0, np.cumsum(bad))  # cut before each row, or after all
        at = int(wrong.argmin())
        edges = curve["at"].to_numpy()
        model.threshold = float(edges[-1] + 0.01 if at == len(edges) else (edges[max(at - 1, 0)] + edges[at]) / 2)
    return model


def url_difference(model: UrlModel):
    return F.pandas_udf(lambda texts: pd.Series(model.difference(texts.fillna("").tolist()), dtype="float64"), "double")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) for the column ``url``."""
    host, path = split_url(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    marked = pages.withColumns({"host": host, "path": path}).withColumns({"rule": rule, "verdict": verdict})
    text = F.concat("host", "path")
    model = fit_url_model(marked.where("verdict is not null").select(text.alias("text"), (F.col("verdict") == "allow").alias("allowed")))
    if model is None:
        return marked.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    learnt = F.when(url_difference(model)(text) >= model.threshold, "allow").otherwise("block")
    return marked.withColumn("verdict", F.coalesce("verdict", learnt))
