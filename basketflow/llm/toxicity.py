"""Toxicity scores from a linear classifier over character n-grams.

A text becomes the set of its hashed byte n-grams, letters lower-cased. Naive
Bayes supplies a log-count ratio per n-gram -- how much likelier a toxic text
holds it than a clean one -- and logistic regression is fitted on the features
scaled by these ratios. Scoring reads whole texts in Arrow batches with a table
of fixed size, so it needs no shuffle and no memory that grows with the corpus.

Defined results: a null or empty text has no feature and gets the score of the
bias alone; labels that are null are not learned from; without a label of both
kinds every score is the share of toxic labels (0 for none).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 18
ORDERS = (3, 4, 5)
CHUNK = 1 << 20


@dataclass(frozen=True)
class LinearModel:
    """One weight per feature bucket, and the log odds of a text without features."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        logit = self.bias + float(self.weights[gram_buckets(text)].sum())
        return 1.0 / (1.0 + float(np.exp(-np.clip(logit, -500, 500))))


def gram_buckets(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of the n-grams of the whole text."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    seen = np.zeros(1 << BUCKET_BITS, bool)
    for start in range(0, len(data), CHUNK):
        part = data[start : start + CHUNK + max(ORDERS) - 1].astype(np.uint32)
        rolled = part
        for order in range(2, max(ORDERS) + 1):
            if len(part) < order:
                break
            rolled = rolled[:-1] * np.uint32(0x01000193) + part[order - 1 :]
            if order in ORDERS:
                seen[((rolled + np.uint32(order)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)] = True
    return np.flatnonzero(seen)


def fit(texts: list[str | None], toxic: np.ndarray, smoothing: float = 1.0, features: int = 2000, penalty: float = 0.01, steps: int = 300) -> LinearModel:
    """Learn from labelled texts (``toxic``: 0 or 1), keeping the ``features`` surest log-count ratios."""
    toxic = np.asarray(toxic, np.float64)
    size = 1 << BUCKET_BITS
    share = toxic.mean() if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return LinearModel(np.zeros(size, np.float32), 500.0 if share else -500.0)
    in_toxic, in_clean = np.zeros(size), np.zeros(size)
    for text, label in zip(texts, toxic):
        (in_toxic if label else in_clean)[gram_buckets(text)] += 1
    p, q = in_toxic + smoothing, in_clean + smoothing
    ratio = np.log((p / p.sum()) / (q / q.sum()))
    # A ratio counts by how many standard errors it lies from that of an n-gram that tells nothing.
    centred = np.log((p / (toxic.sum() + 2)) / (q / (len(toxic) - toxic.sum() + 2)))
    surety = np.abs(centred) / np.sqrt(1 / p + 1 / q)
    ratio[np.argsort(-surety, kind="stable")[features:]] = 0.0
    # Texts are hashed a second time, so that only the buckets of chosen features are ever held.
    buckets = [found[ratio[found] != 0] for found in map(gram_buckets, texts)]
    row = np.repeat(np.arange(len(texts)), [len(found) for found in buckets])
    column = np.concatenate(buckets)
    scale = ratio[column]

    # Nesterov's method on the mean log loss; the step follows from the largest squared row norm.
    norm = np.bincount(row, scale * scale, minlength=len(texts)).max() + 1.0
    step = 4.0 / norm
    weights, bias = np.zeros(size), float(np.log(share / (1 - share)))
    look_w, look_b = weights, bias
    for t in range(steps):
        logit = look_b + np.bincount(row, look_w[column] * scale, minlength=len(texts))
        error = 1 / (1 + np.exp(-np.clip(logit, -500, 500))) - toxic
        slope = np.bincount(column, error[row] * scale, minlength=size) / len(texts) + penalty / len(texts) * look_w
        new_w, new_b = look_w - step * slope, look_b - step * error.mean()
        push = t / (t + 3)
        look_w, look_b = new_w + push * (new_w - weights), new_b + push * (new_b - bias)
        weights, bias = new_w, new_b
    return LinearModel((weights * ratio).astype(np.float32), bias)


def fit_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_rows: int = 12_000) -> LinearModel:
    """Fit on at most ``max_rows`` labelled texts, drawn by the hash of their identifier.

    The draw reads only the labels; its bound lets it be broadcast to the texts.
    """
    drawn = (
        labels.where(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = sorted(texts.join(F.broadcast(drawn), "id").select("id", "text", "label").collect(), key=lambda r: (r.id, r.text or "", r.label))
    return fit([r.text for r in rows], np.array([r.label for r in rows], np.float64))


def score_column(model: LinearModel, text_col: str) -> Column:
    """A column with the probability that the text is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(F.col(text_col))
