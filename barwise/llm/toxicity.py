"""Toxicity scores from a linear classifier over character n-grams.

Features are the distinct n-grams of a text, hashed into a fixed table.  Each is
scaled by its naive Bayes log-count ratio, so the logistic regression on top
starts from the evidence of the counts and mainly corrects it.  The model is one
array of weights that every task gets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 20
SIZES = (3, 5, 7)


class Ngrams:
    """Finds the table places of a text's distinct character n-grams, lower-cased, with a space at each end."""

    def __init__(self) -> None:
        self.last = np.zeros(1 << TABLE_BITS, np.int64)

    def __call__(self, text: str | None) -> np.ndarray:
        chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        found, code = [], chars
        for size in range(2, SIZES[-1] + 1):
            code = code[:-1] * np.uint32(0x01000193) + chars[size - 1 :]
            if size in SIZES:
                found.append((code + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS))
        places = np.concatenate(found)
        order = np.arange(len(places))
        self.last[places] = order  # of equal places, one wins
        return places[self.last[places] == order]


class Model(NamedTuple):
    """Table places with a weight, their weights with the log-count ratio included, and the intercept."""

    places: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to its probability."""
        ngrams, table = Ngrams(), np.zeros(1 << TABLE_BITS, np.float32)
        table[self.places] = self.weights
        return lambda text: float(logistic(table[ngrams(text)].sum(dtype=float) + self.bias))


def log_odds(toxic: float, rows: float) -> float:
    """Log-odds that one of ``rows`` texts is toxic, finite also if all or none are."""
    return float(np.log((toxic + 0.5) / (rows - toxic + 0.5)))


def logistic(margin: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(texts: Iterable[str | None], labels: Sequence[int], clear: float = 4.0, steps: int = 60, decay: float = 1e-4) -> Model:
    """Fits the model to labelled texts.

    Only n-grams whose count among toxic texts is ``clear`` standard deviations
    from what the share of toxic texts predicts get a weight, so a long text's
    many ordinary n-grams add no noise.  With one class only, or no text at all,
    there are no weights and the intercept tells the class's share.
    """
    ngrams, y = Ngrams(), np.asarray(labels, float)
    rows, toxic, seen = [], np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS)
    for text, label in zip(texts, y):
        rows.append(found := ngrams(text))
        seen[found] += 1
        toxic[found] += label
    share = (y.sum() + 0.5) / (len(y) + 1)
    expected = seen * share
    far = np.abs(toxic - expected) > clear * np.sqrt(expected * (1 - share))
    names = np.flatnonzero(far & (seen >= 3) & (0 < y.sum() < len(y)))
    toxic, seen = toxic[names], seen[names]
    ratio = np.log((toxic + 1) / (y.sum() + 2)) - np.log((seen - toxic + 1) / (len(y) - y.sum() + 2))
    number = np.full(1 << TABLE_BITS, -1)
    number[names] = np.arange(len(names))
    rows = [(n := number[r])[n >= 0] for r in rows]
    columns, mine = np.concatenate([*rows, number[:0]]), np.repeat(np.arange(len(y)), [len(r) for r in rows])
    # logistic regression on the scaled features, by Adam over the whole sample; the last weight is the intercept
    weights, moment, spread = np.append(np.zeros(len(names)), np.log(share / (1 - share))), 0.0, 0.0
    for step in range(1, steps + 1 if len(names) else 1):
        error = logistic(np.bincount(mine, (weights[:-1] * ratio)[columns], len(y)) + weights[-1]) - y
        slope = np.append(np.bincount(columns, error[mine], len(names)) * ratio, error.sum()) / len(y)
        slope[:-1] += decay * weights[:-1]
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(names.astype(np.int32), (weights[:-1] * ratio).astype(np.float32), float(weights[-1]))


def train(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column,
    max_rows: int = 5000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Model:
    """Fits the model to labelled rows of ``docs``.

    ``usable`` is a condition on the labels' columns.  ``max_rows`` bounds the
    sample, which is drawn by hash of the id.  Up to half of it are toxic texts,
    so rare wording is seen often enough; the intercept is then set back to the
    toxic share of all usable labels.  Rows without a label or an id are left
    out.  An id labelled twice is toxic if one of its labels says so, and of
    different texts with one id the first in order counts.  Texts are used
    whole, however long.
    """
    known = (
        labels.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("known_id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("known_label"))
    )
    toxic, n = known.agg(F.coalesce(F.sum("known_label"), F.lit(0)), F.count("*")).first()
    by_hash = [F.xxhash64("known_id"), "known_id"]
    drawn = [known.where(F.col("known_label") == label).orderBy(*by_hash).limit(max_rows // 2) for label in (0, 1)]
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("row_text")).join(
        F.broadcast(drawn[0].union(drawn[1])), F.col("row_id") == F.col("known_id")
    )
    sample = rows.groupBy("row_id", "known_label").agg(F.min("row_text")).collect()
    sample.sort(key=lambda r: r[0])
    model = fit([r[2] for r in sample], [r[1] for r in sample])
    shift = log_odds(toxic, n) - log_odds(sum(r[1] for r in sample), len(sample))
    return model._replace(bias=model.bias + shift)


def toxicity(text: Column, model: Model) -> Column:
    """Probability, from 0 to 1, that a text is toxic, over the whole text; empty and null texts get one too."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = model.scorer()
        for texts in batches:
            yield pa.array([one(t.as_py()) for t in texts], pa.float64())

    return score(text)
