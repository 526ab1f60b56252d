"""Words that set bad reviews apart from good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.sentiment import SHOPPING_LEXICON, Lexicon
from feira.functions.text import normalize_text
from feira.operators.clean import valid_reviews
from feira.sources.workspace import store


def complaint_words(reviews_raw: DataFrame, lexicon: Lexicon = SHOPPING_LEXICON) -> DataFrame:
    """Every word of clearly good or bad reviews: how many of each hold it, its log odds, and whether the lexicon lists it.

    One and two stars are bad, four and five good. The log odds ratio is positive for words
    of bad reviews; half a review is added to each count, so that rare words stay finite.
    """
    reviews = valid_reviews(reviews_raw).select(
        normalize_text("review_comment_message").alias("text"), F.when(F.col("score") <= 2, True).when(F.col("score") >= 4, False).alias("bad"),
    ).filter("bad IS NOT NULL AND text <> ''")
    # The empty word stands for the review itself: its counts are the numbers of all bad and good reviews.
    words = reviews.select("bad", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), F.split("text", " ")))).alias("word"))
    counts = store(words.groupBy("word").agg(
        F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews")), "review-words")
    every = counts.filter("word = ''").first()

    def log_odds(count: str):
        return F.log((F.col(count) + 0.5) / (F.lit(every[count] if every else 0) - F.col(count) + 0.5))

    listed = [*lexicon.positive, *lexicon.negative, *lexicon.negators]
    return counts.filter("word <> ''").select(
        "word", "bad_reviews", "good_reviews", (log_odds("bad_reviews") - log_odds("good_reviews")).alias("log_odds"),
        F.col("word").isin(listed).alias("in_lexicon"))
