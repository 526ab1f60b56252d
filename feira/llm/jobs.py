"""The text operators applied to the whole `documents` table of a folder.

Each function takes (spark, root), like the other jobs of this library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.bpe_automaton import verify_round_trip
from feira.llm.language_id import fit_languages, identify_languages
from feira.llm.line_dedup import repeated_lines
from feira.llm.outliers import judge_documents
from feira.llm.packing import pack_documents
from feira.llm.quality_ranking import fit_quality, score_quality
from feira.llm.simhash import near_duplicates
from feira.llm.spot_signatures import compare_with_edits
from feira.llm.substring_dedup import repeated_passages
from feira.llm.token_attribution import count_section_tokens
from feira.llm.tokenizer_alignment import align_tokenizers
from feira.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root}/documents.parquet")


def labels(spark: SparkSession, root: str, column: str) -> DataFrame:
    """doc_id and one of the labels quality and toxic."""
    return spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col(column).alias("label"))


def fold(parts: int) -> Column:
    """The part, out of `parts`, that a document belongs to for training and testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return count_section_tokens(documents(spark, root))


def toxicity_model(spark: SparkSession, root: str) -> ToxicityModel:
    """Toxicity weights learned from the labelled documents outside the held-out fold 0 of 5."""
    return fit_toxicity(documents(spark, root), labels(spark, root, "toxic").filter(fold(5) != 0))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out from training."""
    scored = score_toxicity(documents(spark, root), toxicity_model(spark, root))
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; fold 1 of 3 is held out from training."""
    found = documents(spark, root)
    model = fit_quality(found, labels(spark, root, "quality").filter(fold(3) != 1))
    return score_quality(found, model).select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document encoded and decoded by the token automaton."""
    return verify_round_trip(documents(spark, root))


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into training sequences of 4096 tokens."""
    return pack_documents(documents(spark, root))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that one with a smaller id holds."""
    return repeated_lines(documents(spark, root))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, root))


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that one with a smaller id has."""
    return repeated_passages(documents(spark, root))


def quality_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Every document judged by fixed rules and against its own language and source."""
    return judge_documents(documents(spark, root))


def spot_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, of an edited version, and how near both and the next one are."""
    return compare_with_edits(documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold 0 of 5."""
    found = documents(spark, root)
    return identify_languages(found, fit_languages(found.filter(fold(5) != 0))).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and which of their tokens correspond."""
    return align_tokenizers(documents(spark, root))
