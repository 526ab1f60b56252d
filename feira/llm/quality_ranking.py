"""Quality scores learned from preference pairs in the Bradley-Terry model.

The model says that text a is preferred to text b with probability
sigmoid(s(a) - s(b)), where s is linear in measures of the text. All labelled
documents are dealt into small groups, and in each group every low-quality document
is paired with every good one. The logistic loss on the differences of their measures
is minimised by Newton steps, whose sums are made where the groups lie. Such a score
has no natural zero, so the threshold is a quantile of the labelled documents' scores:
as many fall below it as there are low-quality ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.arrow import map_batches, utf8
from feira.llm.labelled import known_labels
from feira.sources.workspace import store

#: Documents of the commoner label in a group, and of the rarer one at least; both on average.
COMMON, RARE = 64, 16

#: Strength of the L2 penalty; Newton steps at most.
L2, STEPS = 1e-3, 12

#: Bytes that each share counts: (name, members).
BYTE_CLASSES = {
    "symbols": b"#*$%&|<>~^_=+\\/@{}[]", "exclamation": b"!?", "capitals": bytes(range(65, 91)), "digits": bytes(range(48, 58)),
    "punctuation": b".,;:", "line_breaks": b"\n", "beyond_ascii": bytes(range(128, 256)),
}


def measures(text: bytes) -> np.ndarray:
    """What the score is made of: shares of byte classes and of repeated words, word length and length of the text."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n = max(len(words), 1)
    shares = [counts[list(members)].sum() / max(len(text), 1) for members in BYTE_CLASSES.values()]
    in_a_row = sum(map(bytes.__eq__, words, words[1:])) / n
    repeated = 1 - len(set(zip(words, words[1:]))) / max(len(words) - 1, 1) if len(words) > 1 else 0.0
    shares += [in_a_row, repeated, len(set(words)) / n]
    length = len(text) / n
    return np.array([*shares, *np.sqrt(np.maximum(shares, 0)), np.log1p(length), np.log1p(len(words)), float(not words)])


class QualityModel(NamedTuple):
    """Scales and weights of the measures, and the score that stands for 0.5."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -8, 8)

    def strength(self, rows: np.ndarray) -> np.ndarray:
        """The Bradley-Terry score; measures far outside those learned from count as their edge."""
        return self.scaled(rows) @ self.weights

    def score(self, texts: list[bytes]) -> np.ndarray:
        rows = np.array([measures(text) for text in texts])
        return 1 / (1 + np.exp(-np.clip(self.strength(rows) - self.threshold, -30, 30)))


def matrix(values: pa.Array) -> np.ndarray:
    """The measures in a flat array, a row per document."""
    return values.to_numpy(zero_copy_only=False).reshape(-1, len(measures(b"")))


def measured(documents: DataFrame) -> DataFrame:
    """doc_id and measures of every document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.array([measures(text) for text in utf8(batch.column(1))])
        ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, rows.ravel())], ["doc_id", "measures"])

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, measures array<double>")


def grouped(known: DataFrame, low: int, good: int) -> DataFrame:
    """The measures of low-quality and of good documents, a row per group.

    A document of the commoner label is in one group. One of the rarer label is in as many
    neighbouring groups as it takes for each to have some.
    """
    groups = -(-max(low, good) // COMMON)
    copies = min(groups, -(-RARE * groups // min(low, good)))
    span = F.when(F.col("label") == int(good < low), copies).otherwise(1)
    dealt = known.withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
    place = F.pmod(F.xxhash64("doc_id") + F.col("step"), F.lit(groups))
    of = lambda label: F.flatten(F.collect_list(F.when(F.col("label") == label, F.col("measures"))))
    return dealt.groupBy(place.alias("place")).agg(of(0).alias("low"), of(1).alias("good")).select("low", "good")


def pair_sums(groups: DataFrame, model: QualityModel) -> np.ndarray:
    """Number of pairs, then slope and curvature of their log-likelihood; each task returns its sums only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.weights)
        count, slope, curve = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            for low, good in zip(batch.column(0), batch.column(1)):
                low, good = model.scaled(matrix(low.values)), model.scaled(matrix(good.values))
                pairs = (good[:, None] - low[None]).reshape(-1, size)
                wins = 1 / (1 + np.exp(-np.clip(pairs @ model.weights, -30, 30)))
                count += len(pairs)
                slope += pairs.T @ (1 - wins)
                curve += (pairs * (wins * (1 - wins))[:, None]).T @ pairs
        yield pa.RecordBatch.from_arrays([pa.array([[count, *slope, *curve.ravel()]], pa.list_(pa.float64()))], ["sums"])

    return np.sum([row.sums for row in groups.mapInArrow(run, "sums array<double>").collect()], axis=0)


def middle(known: DataFrame, model: QualityModel, low: int, rows: int) -> float:
    """The value between the `low` smallest strengths and the others (to a hundred-thousandth of the rows)."""

    def run(batch: pa.RecordBatch, model: QualityModel) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(model.strength(matrix(batch.column(0).flatten())))], ["strength"])

    found = store(map_batches(known.select("measures"), run, "strength double", model), "strengths")
    below = found.agg(F.percentile_approx("strength", (low - 0.5) / rows, 100_000)).first()[0]
    above = found.filter(F.col("strength") > below).agg(F.min("strength")).first()[0]
    return below if above is None else (below + above) / 2


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all labelled documents; `labels` has doc_id and label, 1 for good.

    Without any good or any low-quality document, every text scores 0.5.
    """
    size = len(measures(b""))
    known = store(measured(documents).join(known_labels(labels), "doc_id"), "measures")
    counts = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    low, good = counts.get(0, 0), counts.get(1, 0)
    if not low or not good:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    spread = known.select(F.posexplode("measures")).groupBy("pos").agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("spread"))
    spread = sorted(spread.collect(), key=lambda row: row.pos)
    model = QualityModel(np.array([r["mean"] for r in spread]), np.array([r.spread for r in spread]) + 1e-6, np.zeros(size), 0.0)
    groups = store(grouped(known, low, good), "groups")
    for _ in range(STEPS):
        count, slope, curve = np.split(pair_sums(groups, model), [1, 1 + size])
        change = np.linalg.solve(curve.reshape(size, size) / count + L2 * np.eye(size), slope / count - L2 * model.weights)
        model = model._replace(weights=model.weights + change)
        if np.abs(change).max() < 1e-6:
            break
    return model._replace(threshold=middle(known, model, low, low + good))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher: likelier good) and predicted (1 from 0.5 on) of every row.

    Null and empty texts are scored like any other, as texts without words.
    """

    def run(batch: pa.RecordBatch, model: QualityModel) -> pa.RecordBatch:
        scores = model.score(utf8(batch.column(1)))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, score double, predicted int", model)
