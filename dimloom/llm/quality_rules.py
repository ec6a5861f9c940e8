"""Quality rules: repetition counts and a calibrated classifier against fixed thresholds.

A document is rejected when it is too short, repeats itself too much, or a
logistic regression over hashed word and character n-grams, trained on the
labelled documents, gives it too low a probability of being good.

Missing and empty texts have no words and fail. Repeated rows are judged alike.
Without labelled rows of both kinds only the counting rules apply.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.linear import LinearModel, Rows, calibrate, train, training_rows
from dimloom.llm.text import split_words, unused_names

WHITE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_PROBABILITY = 0.5
TRAINING_ROWS = 1500  # most labelled documents that the classifier is fitted on

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice, the first time included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
        runs ^= runs >> np.uint64(29)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(runs, twice))
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + window, -1)
    return int((np.cumsum(cover) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def fit_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> LinearModel | None:
    """Logistic regression on labelled documents, calibrated on a quarter that it has not seen."""
    sample = training_rows(documents, labels, "quality", limit)
    label, held = sample.label, np.arange(len(sample)) % 4 == 3
    if min(label[~held].sum(), (1 - label[~held]).sum(), label[held].sum(), (1 - label[held]).sum()) < 1:
        return None
    y = label[~held]
    weight = np.where(y > 0, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    model = train(Rows(sample.pick(~held)), lambda s: weight * (1 / (1 + np.exp(-np.clip(s, -60, 60))) - y))
    return calibrate(model, Rows(sample.pick(held)).scores(model.weights, model.bias), label[held])


def apply_quality_rules(
    documents: DataFrame,
    model: LinearModel | None,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    min_probability: float = MIN_PROBABILITY,
    into: str = "rules",
) -> DataFrame:
    """Add one struct column, named by ``into``: the five counts, base_failed, probability and kept."""

    def judge(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS).astype("int64")
        out["base_failed"] = (out.n_words < min_words) | (100 * out.n_repeat_words > max_repeated_percent * out.n_words)
        out["probability"] = [model.probability(t) if model else 1.0 for t in texts]
        out["kept"] = ~out.base_failed & (out.probability >= min_probability)
        return out

    schema = ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, probability double, kept boolean"
    # Nondeterministic only in name: it keeps a filter on the verdict from judging every text twice.
    return documents.withColumn(into, F.pandas_udf(judge, schema).asNondeterministic()("text"))


def keep_good_documents(documents: DataFrame, model: LinearModel | None) -> DataFrame:
    """The rows that pass every rule, with the columns they came with."""
    (rules,) = unused_names(documents.columns, "rules")
    return apply_quality_rules(documents.select("*"), model, into=rules).where(f"{rules}.kept").select(*[F.col(f"`{c}`") for c in documents.columns])
