"""Toxicity scores from a linear classifier over character n-grams.

Every n-gram present in a text is a feature, scaled by its naive Bayes
log-count ratio: how much more often it occurs in toxic than in other
labelled texts.  Logistic regression on the scaled features gives the weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.language import held_out
from txwatch.llm.storage import read

SIZES = (4, 5, 6)
#: Hashes are this long, so that the millions of n-grams of a large collection seldom share one.
BITS = 24
#: About so many labelled texts are read to fit the classifier.
SAMPLE = 8_000
#: A feature needs this share of the labelled texts (three at least) and an absolute log-count ratio of LEAST_RATIO:
#: rarer n-grams tell single texts apart, not toxic ones.
LEAST_SHARE = 0.005
LEAST_RATIO = 1.0
PENALTY = 1e-3
STEPS = 300
TOXIC = 0.3


def ngrams(text: str | None) -> list[np.ndarray]:
    """Hashes of the text's character n-grams, an array per size; the text is
    lower-cased and padded with a space on both sides."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
    out, rolled = [], codes.copy()
    for n in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * np.uint32(0x9E3779B1) + codes[n - 1 :]
        if n in SIZES:
            out.append((rolled ^ np.uint32(n * 0x05EBCA6B)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BITS))
    return out


@dataclass
class Classifier:
    """A bias, and a weight for each of the sorted hashes in ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def known(self) -> np.ndarray:
        known = np.zeros(1 << BITS, bool)
        known[self.features] = True
        return known

    def score(self, text: str | None) -> float:
        hashes = np.concatenate(ngrams(text))
        present = np.unique(hashes[self.known[hashes]])
        total = self.bias + self.weights[np.searchsorted(self.features, present)].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(texts: list[str], labels: np.ndarray) -> Classifier:
    """Fit on labelled texts (1: toxic).  If only one class is there, every
    score is that class's share after smoothing."""
    labels = np.asarray(labels, float)
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if labels.sum() in (0, len(labels)):
        return Classifier(np.empty(0, np.uint32), np.empty(0), bias)
    # The n-grams of all texts take far more memory than the texts, so they are hashed anew for each pass.
    seen = np.zeros((2, 1 << BITS), np.float32)
    for t, y in zip(texts, labels):
        seen[int(y), np.unique(np.concatenate(ngrams(t)))] += 1
    common = np.flatnonzero(seen.sum(axis=0) >= max(3, LEAST_SHARE * len(labels)))
    totals = seen.sum(axis=1)
    ratio = np.zeros(1 << BITS, np.float32)
    ratio[common] = np.log((seen[1, common] + 0.5) / totals[1]) - np.log((seen[0, common] + 0.5) / totals[0])
    del seen
    ratio[np.abs(ratio) < LEAST_RATIO] = 0
    telling = ratio != 0
    used = [np.unique(hashes[telling[hashes]]) for hashes in (np.concatenate(ngrams(t)) for t in texts)]
    row = np.repeat(np.arange(len(used)), [len(f) for f in used])
    kept, column = np.unique(np.concatenate(used), return_inverse=True)
    value = ratio[kept][column]
    # Adam on the regularised logistic loss.
    w, first, second = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    w[-1] = bias
    for step in range(1, STEPS + 1):
        margin = np.bincount(row, value * w[column], len(labels)) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels
        gradient = np.append(np.bincount(column, value * error[row], len(kept)), error.sum()) / len(labels)
        gradient[:-1] += PENALTY * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Classifier(kept, w[:-1] * ratio[kept], float(w[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Fit on about ``sample`` of the labelled documents, chosen by a hash of
    doc_id.  ``labels`` has doc_id and toxic (0 or 1); null labels and texts
    are passed over."""
    usable = labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, sample / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # At most about ``sample`` narrow rows, so small enough to send to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(F.col("text").isNotNull()).toPandas()
    rows = rows.sort_values(["doc_id", "text", "toxic"])
    return fit(list(rows["text"]), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, classifier: Classifier, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic.  Null counts as
    an empty text.  A column already called ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score, scored(F.col(text)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters."""
    docs = read(spark, data_dir, "documents")
    classifier = learn_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out("doc_id", 4, 2)))
    return score_toxicity(docs.select("doc_id", "text", held_out("doc_id", 4, 2).alias("held_out")), classifier).select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )
