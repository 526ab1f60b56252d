"""From raw documents to training sequences.

STAGES names the steps in order: toxic documents go, lines and near copies that
documents share are kept once, so are long passages, and what is left is packed into
sequences. Each step takes (spark, docs, sf_dir), works on all that the step before
kept, and returns the same columns as `documents`, but for the last, which returns the
pieces of the sequences. `run` stores each step's result and reads it again, so a
lost executor never costs more than the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.llm.jobs import documents, toxicity_model
from feira.llm.line_dedup import drop_repeated_lines
from feira.llm.packing import pack_documents
from feira.llm.simhash import keep_one_of_each
from feira.llm.substring_dedup import remove_repeated_passages
from feira.llm.toxicity import drop_toxic
from feira.sources.workspace import scratch_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, lets pass."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each repeated line stays only in the document with the smallest id."""
    return drop_repeated_lines(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return keep_one_of_each(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each repeated passage of 13 words or more stays only in the document with the smallest id."""
    return remove_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences of 4096 tokens, with their token ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", dedup_lines),
    ("near-copy dedup", dedup_near_copies),
    ("passage dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
