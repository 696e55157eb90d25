"""A quality classifier: naive Bayes support vectors.

A text is the set of its byte n-grams (one to four bytes) and of its repetition n-grams: runs of
six words, each marked as equal to the word before it or not. Each indicator is scaled by
the log ratio of its frequencies in the two classes, each document to length one, and a linear
hinge-loss model is fitted to them by dual coordinate descent. A logistic curve, fitted to
documents that the model has not seen, turns margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrow import map_slices
from quire.llm.labelled import held_out, training_labels

HASH_BITS = 18
#: Words in a repetition n-gram; their patterns are the lowest indicators.
REPEAT_WINDOW = 6
#: Bytes of a text that are hashed together; the sets of all parts are merged.
PART_BYTES = 1 << 20


def indicators(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashed n-grams of a whole text; none for a null or empty text."""
    seen = np.zeros(1 << HASH_BITS, dtype=bool)
    data = np.frombuffer(text or b"", np.uint8)
    for start in range(0, len(data), PART_BYTES):
        part = data[start:start + PART_BYTES + 3].astype(np.uint32)
        code = np.zeros(len(part), dtype=np.uint32)
        for size in range(1, min(4, len(part)) + 1):
            code = (code[:len(part) - size + 1] << np.uint32(8)) | part[size - 1:]
            mixed = (code + np.uint32(size)) * np.uint32(0x9E3779B1)
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77)
            seen[np.maximum(mixed >> np.uint32(32 - HASH_BITS), 1 << REPEAT_WINDOW)] = True
    words = (text or b"").split()
    again = np.fromiter(map(eq, words, words[1:]), dtype=bool)
    if len(again) >= REPEAT_WINDOW:
        views = np.lib.stride_tricks.sliding_window_view(again, REPEAT_WINDOW)
        seen[np.unique(views @ (1 << np.arange(REPEAT_WINDOW)))] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """Weights per indicator (class ratios included), and the curve from margin to score."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        length = np.sqrt(np.square(self.ratios[found]).sum()) or 1.0
        return float(self.weights[found].sum() / length) + self.bias

    def score(self, text: bytes | None) -> float:
        """The probability of good quality, from 0 to 1."""
        return float(1 / (1 + np.exp(-(self.slope * self.margin(indicators(text)) + self.shift))))


def class_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each indicator's smoothed frequency in good and in other documents."""
    logs = []
    for kind in (True, False):
        count = np.ones(1 << HASH_BITS)
        for row, is_good in zip(rows, good, strict=True):
            if is_good == kind:
                count[row] += 1
        logs.append(np.log(count / count.sum()))
    return logs[0] - logs[1]


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray,
                            cost: float = 1.0, passes: int = 20, seed: int = 3
                            ) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model with hinge loss, one document at a time. Both classes
    weigh the same in total."""
    sign = np.where(good, 1.0, -1.0)
    share = np.where(good, good.mean(), 1 - good.mean())
    most = cost / (2 * share)
    weights, bias, alpha = np.zeros(1 << HASH_BITS), 0.0, np.zeros(len(rows))
    norms = np.array([np.square(v).sum() + 1 for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = min(max(alpha[i] - gradient / norms[i], 0.0), most[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * sign[i] * values[i]
                bias += step * sign[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def fit_quality_model(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on three quarters of the rows and set the curve on the rest. With one class only
    (or no rows) every text gets that class's smoothed share as its score."""
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        zero = np.zeros(1 << HASH_BITS)
        return QualityModel(zero, zero, 0.0, 0.0, float(np.log(share / (1 - share))))
    unseen = np.arange(len(rows)) % 4 == 3
    if len(set(good[unseen])) < 2 or len(set(good[~unseen])) < 2:
        unseen = np.zeros(len(rows), dtype=bool)
    fit = [row for row, skip in zip(rows, unseen, strict=True) if not skip]
    ratios = class_ratios(fit, good[~unseen])
    values = [(ratios[row] / (np.sqrt(np.square(ratios[row]).sum()) or 1.0)).astype(np.float32)
              for row in fit]
    weights, bias = dual_coordinate_descent(fit, values, good[~unseen])
    model = QualityModel(ratios, weights * ratios, bias, 1.0, 0.0)
    tried = unseen if unseen.any() else ~unseen
    margins = np.array([model.margin(row) for row, take in zip(rows, tried, strict=True) if take])
    model.slope, model.shift = _logistic(margins, good[tried])
    return model


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve for these margins, by Newton steps towards
    slightly softened labels."""
    hits, misses = good.sum(), (~good).sum()
    wanted = np.where(good, (hits + 1) / (hits + 2), 1 / (misses + 2))
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (guess - wanted) + 1e-3 * found
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        found = found - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(found[0], 0.0)), float(found[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 5_000
                        ) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled documents outside the held-out fifth. Only
    their indicator sets reach the driver."""
    sample = docs.select("doc_id", F.col("text").cast("binary")).join(
        F.broadcast(training_labels(labels, sample_rows)), "doc_id")

    def read(columns):
        ids, texts, quality = columns
        return ids, quality, [indicators(text).tobytes() for text in texts]

    known = sorted(map(tuple, map_slices(sample, read, "doc_id long, quality int, found binary",
                                         1).collect()))
    return fit_quality_model([np.frombuffer(found, np.int32) for _, _, found in known],
                             np.array([quality == 1 for _, quality, _ in known], dtype=bool))


def score_quality(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out`` (no model learns from the document),
    ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``least`` on), one row per
    input row. Null and empty texts get the score of a text without n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(columns):
        ids, texts = columns
        return ids, [shared.value.score(text) for text in texts]

    return (map_slices(docs.select("doc_id", F.col("text").cast("binary")), score,
                       "doc_id long, score double", 1)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= least).cast("int").alias("predicted")))


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with all their columns. The texts are scored
    where they lie, without a join."""
    shared, text_at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            texts = batch.column(text_at).cast(pa.binary())
            yield batch.filter(pa.array([shared.value.score(text.as_py()) >= least for text in texts],
                                        pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
