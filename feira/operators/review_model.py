"""A sentiment classifier for review messages, learned from their star scores.

The lexicon scores only words that it lists. This model learns from the reviews
themselves which words and word pairs come with good and with bad scores: hashed terms
and a logistic regression, fitted and applied by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.numeric import ratio
from feira.functions.sentiment import CORE_LEXICON, Lexicon, score_tokens
from feira.functions.text import normalize_text
from feira.operators.clean import valid_reviews

#: Share of the reviews that the model learns from, the seed that picks them, and the number of hashed terms.
TRAIN_SHARE, SEED, TERMS = 0.8, 42, 1 << 18

#: Words and pairs of neighbouring words of a folded text; pairs keep what a negation refers to.
SPLIT_TERMS = """
SELECT *, concat(words, transform(sequence(1, size(words)), i -> concat(words[i - 1], ' ', coalesce(get(words, i), '')))) AS terms
FROM (SELECT *, split(normalized_text, ' ') AS words FROM __THIS__)
"""


def _is_test(seed: int, share: float) -> Column:
    """Whether a review is held out, by a hash of its ids."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), "review_id", "order_id"))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32)) >= F.lit(share)


def labelled_reviews(reviews_raw: DataFrame, share: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    """Reviews with words and a clear score: label 1 for four and five stars, 0 for one and two; is_test marks held-out ones."""
    return valid_reviews(reviews_raw).select(
        "review_id", "order_id", normalize_text("review_comment_message").alias("normalized_text"),
        F.when(F.col("score") >= 4, 1).when(F.col("score") <= 2, 0).alias("label"), _is_test(seed, share).alias("is_test"),
    ).filter("label IS NOT NULL AND normalized_text <> ''")


def fit_review_model(reviews: DataFrame) -> PipelineModel:
    """Learn from normalized_text and label of the reviews given; raises ValueError if there are none."""
    if reviews.isEmpty():
        raise ValueError("no labelled reviews to learn from")
    return Pipeline(stages=[
        SQLTransformer(statement=SPLIT_TERMS),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=TERMS, binary=True),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]).fit(reviews.select("normalized_text", "label"))


def rate_reviews(model: PipelineModel, reviews: DataFrame, lexicon: Lexicon = CORE_LEXICON) -> DataFrame:
    """Probability and prediction that each review is a good one, beside the lexicon's score."""
    rated = model.transform(reviews.drop("prediction", "probability"))
    good = vector_to_array("probability")[1]
    return rated.select("review_id", "order_id", "label", good.alias("probability"),
                        F.when(good >= 0.5, 1).otherwise(0).alias("prediction"),
                        score_tokens("normalized_text", lexicon).alias("lexicon_score"))


def review_model_metrics(rated: DataFrame) -> DataFrame:
    """model, metric, value: accuracy, precision, recall and F1 of the good reviews; NULL where nothing can be divided."""
    both = lambda prediction, label: F.sum(((F.col("prediction") == prediction) & (F.col("label") == label)).cast("long"))
    hits, false_hits, missed, rest = both(1, 1), both(1, 0), both(0, 1), both(0, 0)
    figures = rated.agg(ratio(hits + rest, F.count(F.lit(1)), 4).alias("accuracy"), ratio(hits, hits + false_hits, 4).alias("precision"),
                        ratio(hits, hits + missed, 4).alias("recall"), ratio(2 * hits, 2 * hits + false_hits + missed, 4).alias("f1"))
    return figures.unpivot([], figures.columns, "metric", "value").select(F.lit("review_sentiment").alias("model"), "metric", "value")
