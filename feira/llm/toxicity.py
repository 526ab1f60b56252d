"""Toxicity scores by FTRL-proximal logistic regression over hashed word patterns.

A text's features are the hashes of its words, of its neighbouring word pairs and
of pairs with one word skipped, each counted once. Training goes through the
sample document by document. Each coordinate has a learning rate of its own,
which falls as its gradients add up, and an L1 penalty keeps a weight at zero
until its evidence outweighs the penalty. Few weights remain, so the model is a
short list that travels with the task code. Both labels weigh the same in total,
however rare toxic documents are in the sample.

Features are 64-bit hashes, and only those found in a few documents of the sample
get a coordinate, so a long text doesn't gather weights of other features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from feira.llm.arrow import map_batches, utf8
from feira.llm.labelled import fit_in_one_task, labelled_sample

#: Documents of the sample that must have a feature before it can get a weight.
LEAST_DOCUMENTS = 3

#: Rate, its smoothing, and the L1 and L2 penalties of FTRL-proximal; passes over the sample.
ALPHA, BETA, L1, L2, PASSES = 1.0, 1.0, 16.0, 0.01, 8

#: Hashed words that a worker keeps at most; it forgets them all when full.
REMEMBERED_WORDS = 100_000

MARKS = ".,;:!?\"'()[]{}*#-_…«»“”¡¿"


class WordHashes(dict):
    """64-bit hashes of words regardless of case and of marks around them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        plain = word.decode("utf-8", "replace").lower()
        found = xxhash.xxh64_intdigest((plain.strip(MARKS) or plain).encode())
        if len(word) <= 64:
            self[word] = found
        return found


HASHES = WordHashes()


def features(text: bytes) -> np.ndarray:
    """Hashes of the words, neighbouring pairs and pairs with one word skipped, repeats included."""
    split = text.split()
    words = np.fromiter(map(HASHES.__getitem__, split), np.uint64, len(split))
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    skips = words[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]
    return np.concatenate([words, pairs ^ (pairs >> np.uint64(29)), skips ^ (skips >> np.uint64(31))])


class ToxicityModel(NamedTuple):
    """Bias, and the features with a weight in ascending order."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def score(self, text: bytes, near: np.ndarray) -> float:
        """Probability that the text is toxic. `near`: which leading 16 bits any feature has."""
        found = features(text)
        found = np.unique(found[near[found >> np.uint64(48)]])
        at = np.searchsorted(self.features, found)
        at[at == len(self.features)] = 0
        total = self.bias + (self.weights[at][self.features[at] == found].sum() if len(self.features) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    def leading_bits(self) -> np.ndarray:
        near = np.zeros(1 << 16, bool)
        near[self.features >> np.uint64(48)] = True
        return near


def train(texts: list[bytes], labels: list[int]) -> list[tuple[int, float]]:
    """(feature, weight) of every weight that isn't zero; the bias comes first, as feature 0."""
    # Most features are in one document. Counts by hash tell which ones, so that they are never held all at once.
    bins = np.zeros(1 << 24, np.int32)
    for text in texts:
        np.add.at(bins, np.unique(features(text)) >> np.uint64(40), 1)
    rows = []
    for text in texts:
        row = np.unique(features(text))
        rows.append(row[bins[row >> np.uint64(40)] >= LEAST_DOCUMENTS])
    named, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *rows]), return_counts=True)
    named = named[times >= LEAST_DOCUMENTS]

    def coordinates(row: np.ndarray) -> np.ndarray:
        at = np.searchsorted(named, row)
        at = at[at < len(named)]
        return np.append(at[named[at] == row[:len(at)]], len(named))

    rows = [coordinates(row) for row in rows]
    z, n, penalty = np.zeros(len(named) + 1), np.zeros(len(named) + 1), np.full(len(named) + 1, L1)
    penalty[-1] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        beyond = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0.0)
        return -beyond / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    share = {label: len(labels) / (2 * labels.count(label)) for label in set(labels)}
    for _ in range(PASSES):
        for at, label in zip(rows, labels):
            w = weights(at)
            gradient = share[label] * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label)
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient ** 2
    found = weights(slice(None))
    kept = np.flatnonzero(found[:-1])
    return [(0, float(found[-1])), *zip(named[kept].tolist(), found[kept].tolist())]


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents; `labels` has doc_id and label, 1 for toxic.

    Without any labelled document every text scores 0.5 less a bias of zero, that is 0.5.
    """
    signed = lambda texts, labels: [(int(np.uint64(f).view(np.int64)), w) for f, w in train(texts, labels)]
    rows = fit_in_one_task(labelled_sample(documents, labels), signed, "feature long, weight double")
    bias = next((r.weight for r in rows if r.feature == 0), 0.0)
    found = sorted((int(np.int64(r.feature).view(np.uint64)), r.weight) for r in rows if r.feature)
    return ToxicityModel(bias, np.array([f for f, _ in found], np.uint64), np.array([w for _, w in found], float))


def _scores(batch: pa.RecordBatch, column: int, model: ToxicityModel) -> np.ndarray:
    near = model.leading_bits()
    return np.array([model.score(text, near) for text in utf8(batch.column(column))])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher: likelier toxic) and predicted (1 from 0.5 on) of every row.

    Null and empty texts score by the bias alone. Equal texts score alike.
    """

    def run(batch: pa.RecordBatch, model: ToxicityModel) -> pa.RecordBatch:
        scores = _scores(batch, 1, model)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, score double, predicted int", model)


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows, with all their columns, whose text scores below 0.5."""
    column = documents.columns.index("text")

    def run(batch: pa.RecordBatch, model: ToxicityModel) -> pa.RecordBatch:
        return batch.filter(pa.array(_scores(batch, column, model) < 0.5))

    return map_batches(documents, run, documents.schema, model)
