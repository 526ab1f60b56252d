"""Review sentiment: folding, lexicon scores, attribution to order lines and per-product sentiment.

Reviews are about orders, not products. A written review's score is spread
over the lines of its order in proportion to each line's value; a product's
sentiment is the weighted mean over all its (review, line) pairs. Weights are
kept as DECIMAL while summing so results do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import mean, ratio, round_half_up
from feira.functions.parse import money
from feira.functions.sentiment import CORE_LEXICON, SHOPPING_LEXICON, Lexicon, count_points, score_tokens
from feira.functions.text import has_text, normalize_text
from feira.operators.clean import by_order, resolve_category, valid_reviews

_WEIGHT = "decimal(30,18)"


def review_text_normalize(reviews_raw: DataFrame, text_col: str = "review_comment_message") -> DataFrame:
    """One row per distinct review row with its folded text and has_text flag."""
    if text_col not in reviews_raw.columns:
        raise ValueError(f"review text column {text_col!r} is missing")
    r = reviews_raw.dropDuplicates(["order_id", "review_id"])
    return r.select(
        "review_id",
        "order_id",
        normalize_text(text_col).alias("normalized_text"),
        has_text(text_col).alias("has_text"),
    )


def review_sentiment_scores(
    reviews_raw: DataFrame, lexicon: Lexicon = CORE_LEXICON, text_col: str = "review_comment_message"
) -> DataFrame:
    """Per distinct review: has_text and the lexicon sentiment score in [-1, 1] (NULL for empty text)."""
    n = review_text_normalize(reviews_raw, text_col)
    return n.select("review_id", "order_id", "has_text", score_tokens("normalized_text", lexicon).alias("sentiment_score"))


def sentiment_summary(scored: DataFrame, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Mean (4 places) and count of non-NULL scores, overall (one row, zeros when empty) or per `by`."""
    agg = (scored.groupBy(*by) if by else scored).agg(
        mean(F.col("sentiment_score").cast("decimal(10,4)"), 4).alias("m"), F.count("sentiment_score").alias("count")
    )
    return agg.select(
        *by,
        F.coalesce(round_half_up("m", 4), F.lit(0.0)).alias("mean"),
        "count",
        F.col("count").alias("coverage"),
    )


def lexicon_coverage(
    reviews_raw: DataFrame, lexicon: Lexicon = SHOPPING_LEXICON, text_col: str = "review_comment_message"
) -> DataFrame:
    """Per star score: reviews with words, those in which the lexicon recognises any, and their mean sentiment.

    Reviews without a valid star score form one NULL row.
    """
    texts = valid_reviews(reviews_raw).select("score", normalize_text(text_col).alias("text"))
    positive, negative = count_points("text", lexicon)
    scored = texts.select(
        "score", (F.col("text") != "").alias("worded"), (positive + negative > 0).alias("known"),
        score_tokens("text", lexicon).alias("sentiment"))
    known = F.col("worded") & F.col("known")
    return scored.groupBy(F.col("score").alias("review_score")).agg(
        F.count_if("worded").alias("reviews_with_words"),
        F.count_if(known).alias("recognised"),
        mean(F.when(known, F.col("sentiment")), 4).alias("mean_sentiment"),
    )


def review_text_coverage(scored: DataFrame) -> DataFrame:
    """One row: reviews with text, all reviews, and the percentage with text."""
    one = scored.agg(F.count_if("has_text").alias("reviews_with_text"), F.count(F.lit(1)).alias("total_reviews"))
    return one.select("reviews_with_text", "total_reviews", ratio("reviews_with_text", "total_reviews", 2, 100).alias("text_pct"))


def attribute_sentiment(scored: DataFrame, items_raw: DataFrame, exact: bool = False) -> DataFrame:
    """Spread each written review's score over its order's lines, weighted by line value share.

    One row per (review, line) pair of the same order, lines of any status and
    price. Weight = pair value / total pair value of the order, or 1 / pairs
    when that total is 0, so each order's weights sum to 1. With exact=True the
    weight stays DECIMAL for exact downstream sums.
    """
    written = by_order(scored.filter("has_text").select("review_id", "order_id", "sentiment_score"))
    lines = by_order(items_raw).dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id",
        "order_item_id",
        "product_id",
        (F.coalesce(money("price"), F.lit(0)) + F.coalesce(money("freight_value"), F.lit(0))).alias("value"),
    )
    pairs = written.join(lines, "order_id", "inner")
    # An order holds a handful of pairs (lines x written reviews), so the per-order window is small.
    w = Window.partitionBy("order_id")
    total = F.sum("value").over(w)
    n = F.count(F.lit(1)).over(w)
    weight = F.when(total != 0, F.try_divide(F.col("value"), total)).otherwise(F.lit(1) / n.cast("decimal(20,0)"))
    out = pairs.select(
        "review_id",
        "order_id",
        "order_item_id",
        "product_id",
        F.coalesce("sentiment_score", F.lit(0.0)).alias("score"),
        weight.cast(_WEIGHT).alias("weight"),
    )
    return out if exact else out.withColumn("weight", F.col("weight").cast("double"))


def product_sentiment(attributed: DataFrame, products_raw: DataFrame, translation_raw: DataFrame) -> DataFrame:
    """Per product: weighted mean sentiment (4 places), reviewed orders and category ('unknown' without a row)."""
    a = attributed.withColumn("w", F.col("weight").cast(_WEIGHT)).withColumn(
        "sw", F.col("score").cast("decimal(10,4)") * F.col("w")
    )
    agg = a.groupBy("product_id").agg(
        F.sum("sw").alias("sw"), F.sum("w").alias("sumw"), F.count_distinct("order_id").alias("review_count")
    )
    score = F.when(F.col("sumw") != 0, F.round(F.round(F.col("sw").cast("double") / F.col("sumw").cast("double"), 12), 4)).otherwise(
        F.lit(0.0)
    )
    cats = resolve_category(products_raw, translation_raw).select("product_id", "category")
    return agg.join(cats, "product_id", "left").select(
        "product_id",
        F.coalesce("category", F.lit("unknown")).alias("category"),
        score.alias("sentiment_score"),
        "review_count",
    )


def product_sentiment_stats(ps: DataFrame) -> DataFrame:
    """One row: products, mean (4 places), minimum and maximum sentiment score."""
    return ps.agg(
        F.count(F.lit(1)).alias("products"),
        round_half_up(mean(F.col("sentiment_score").cast("decimal(10,4)"), 4), 4).alias("mean_score"),
        F.min("sentiment_score").alias("min_score"),
        F.max("sentiment_score").alias("max_score"),
    )


def product_sentiment_from(tables, lexicon: Lexicon = CORE_LEXICON, reviews: DataFrame | None = None) -> DataFrame:
    """product_sentiment over a table accessor; `reviews` replaces the review table (e.g. training reviews)."""
    r = tables["order_reviews"] if reviews is None else reviews
    scored = review_sentiment_scores(r, lexicon)
    attributed = attribute_sentiment(scored, tables["order_items"], exact=True)
    return product_sentiment(attributed, tables["products"], tables["category_translation"])
