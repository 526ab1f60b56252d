"""Labels, bounded training samples and models for document classifiers.

A classifier that fits in one task learns from at most SAMPLE_ROWS labelled documents: those whose ids
come first in a fixed hash order, whatever the size of the table. One task reads
their whole texts and fits; only the weights, whose number the model bounds,
come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feira.llm.arrow import utf8

SAMPLE_ROWS = 10_000


def known_labels(labels: DataFrame) -> DataFrame:
    """doc_id and label without nulls; the largest label holds for an id with several."""
    return labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, text and label of at most `rows` labelled documents.

    `labels` has doc_id and label (0 or 1); rows with a null in either are left
    out, and the largest label holds for an id with several.
    """
    known = known_labels(labels).withColumn("place", F.xxhash64("doc_id"))
    # Counts by the hash's leading 16 bits tell where the sample ends, so the final sort gets few other ids.
    bits = F.shiftright("place", 48)
    counts = known.groupBy(bits.alias("bits")).agg(F.count("*").alias("ids")).orderBy("bits").collect()
    reached = zip(counts, accumulate(row.ids for row in counts))
    last = next((row.bits for row, ids in reached if ids >= rows), None)
    if last is not None:
        known = known.filter(bits <= last)
    chosen = known.orderBy("place", "doc_id").limit(rows).select("doc_id", "label")
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[bytes], list[int]], list[tuple]], schema: str) -> list[Row]:
    """The rows that `fit(texts, labels)` returns for the whole sample, read in a fixed order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += utf8(batch.column(0))
            labels += batch.column(1).to_pylist()
        columns = list(zip(*fit(texts, labels)))
        if columns:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in schema.split(", ")])

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", "text"))
    return ordered.select("text", "label").mapInArrow(run, schema).collect()
