"""Quality classifier learnt from trusted positives and unlabelled web text.

Labels tell which documents are good, while a random web document may be
either. The model minimises the non-negative unbiased risk: the loss of calling
positives negative, weighted with the class prior, plus the loss of unlabelled
text as negative less the part of it that positives make up, which is kept from
falling below zero. The prior is the share of good rows among the labelled.

Scores are calibrated to probabilities on labelled rows that the risk did not
see. Missing and empty texts get the calibrated score of an empty histogram.
Without positives and unlabelled rows every document scores the prior.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.linear import SIZE, LinearModel, Rows, calibrate, train, training_rows, unlabelled_rows

TRAINING_ROWS = 1500  # most labelled documents read for fitting, and as many unlabelled ones
THRESHOLD = 0.3


def fit_positive_unlabelled(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> LinearModel:
    """``labels`` holds the rows that may be learnt from: doc_id and quality (1 good, 0 not)."""
    known = training_rows(documents, labels, "quality", limit)
    good = known.label > 0
    prior = float((good.sum() + 1) / (len(good) + 2))
    held = np.arange(len(known)) % 3 == 2
    positives, unlabelled = known.pick(good & ~held), unlabelled_rows(documents, limit)
    constant = LinearModel(np.zeros(SIZE, np.float32), float(np.log(prior / (1 - prior))))
    if not len(positives) or not len(unlabelled):
        return constant
    rows = Rows(positives + unlabelled)
    n, m = len(positives), len(unlabelled)

    def slope(scores: np.ndarray) -> np.ndarray:
        """Logistic loss: calling a row negative costs log(1 + exp(score)), calling it positive that less the score."""
        share = 1 / (1 + np.exp(-np.clip(scores, -60, 60)))
        cost = np.logaddexp(0, scores)
        out = np.empty(n + m)
        if cost[n:].mean() >= prior * cost[:n].mean():
            out[:n], out[n:] = -prior / n, share[n:] / m
        else:  # the part of the risk that stands for bad rows has gone below zero: climb back
            out[:n], out[n:] = prior * share[:n] / n, -share[n:] / m
        return out

    model = train(rows, slope)
    label = good[held].astype(float)
    if 0 < label.sum() < len(label):
        calibrate(model, Rows(known.pick(held)).scores(model.weights, model.bias), label)
    return model


def score_quality(documents: DataFrame, model: LinearModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add score (0 to 1, higher is better) and predicted (1 from ``threshold`` on)."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.probability(t) for t in texts], dtype="float64")

    scored = documents.withColumn("score", F.pandas_udf(score, "double").asNondeterministic()("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
