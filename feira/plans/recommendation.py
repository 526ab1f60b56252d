"""Recommender pipelines: features over full data, publication inputs and the leave-one-out comparison."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.numeric import round_half_up
from feira.functions.parse import timestamp
from feira.functions.sentiment import CORE_LEXICON, Lexicon
from feira.operators import recommend as R
from feira.operators.clean import build_fact_from, interactions
from feira.operators.sentiment import product_sentiment_from
from feira.sources.workspace import freeze, store


@dataclass
class Features:
    inter: DataFrame          # interaction lines used for features
    sentiment: DataFrame      # product_sentiment
    features: DataFrame       # popularity measures + blended scores per product
    ranks: DataFrame          # category_product_ranks
    same: R.SameCustomers = field(default_factory=R.SameCustomers)  # shared by the lists that these features are for


def build_features(
    inter: DataFrame,
    tables,
    lexicon: Lexicon = CORE_LEXICON,
    reviews: DataFrame | None = None,
    w_pop: float = 0.6,
    w_sent: float = 0.4,
    rankings: tuple[str, ...] = R.RANKINGS,
) -> Features:
    """Product sentiment, blended scores and the named rankings from the given interactions and reviews."""
    sentiment = freeze(product_sentiment_from(tables, lexicon, reviews))
    features = freeze(R.ranking_features(inter, sentiment, w_pop, w_sent))
    ranks = freeze(R.category_product_ranks(features, rankings))
    return Features(inter, sentiment, features, ranks)


#: What recommenders use of an order line; the fact's joins for other columns are left out.
INTERACTION_COLUMNS = ("order_id", "order_item_id", "customer_unique_id", "product_id", "category", "line_revenue", "purchase_month")


def full_interactions(tables, fact: DataFrame | None = None) -> DataFrame:
    """Interaction lines of a stored fact; without one, built from the tables and stored."""
    lines = interactions(build_fact_from(tables) if fact is None else fact).select(*INTERACTION_COLUMNS)
    return store(lines, "interactions") if fact is None else lines


def customer_categories(inter: DataFrame) -> DataFrame:
    """Each customer's categories; one that a customer bought from repeatedly stands there as often."""
    return inter.select("customer_unique_id", "category")


def bought(inter: DataFrame) -> DataFrame:
    return inter.select("customer_unique_id", "product_id").distinct()


def full_features(tables, rankings: tuple[str, ...] = R.RANKINGS, lexicon: Lexicon = CORE_LEXICON,
                  fact: DataFrame | None = None) -> Features:
    """Features over full data, with only the rankings that the wanted lists need."""
    return build_features(full_interactions(tables, fact), tables, lexicon, rankings=rankings)


def baseline_lists(f: Features, k: int = 10, nested: bool = False) -> DataFrame:
    """Popularity lists without what the customer bought; needs the ranking 'popularity'."""
    return R.recommend_baseline(customer_categories(f.inter), f.inter.select("customer_unique_id", "product_id"), f.ranks, k, nested, f.same)


def sentiment_lists(f: Features, k: int = 10, pool_factor: int = 3, nested: bool = False) -> DataFrame:
    """Sentiment-aware lists without what the customer bought; needs the ranking 'nlp'."""
    exclude = f.inter.select("customer_unique_id", "product_id")
    return R.recommend_sentiment(customer_categories(f.inter), exclude, f.ranks, f.features, k, pool_factor, nested, f.same)


class Split(NamedTuple):
    """Interactions, the held-out products, and the lines and reviews left for training."""

    inter: DataFrame
    holdout: DataFrame
    train: DataFrame
    reviews: DataFrame


def leave_one_out(tables, seed: int = 42, fact: DataFrame | None = None) -> Split:
    """Hold one product back for each customer with two or more."""
    inter = full_interactions(tables, fact)
    holdout = freeze(R.holdout_items(inter, 2, seed))
    return Split(inter, holdout, R.training_interactions(inter, holdout),
                 R.training_reviews(tables["order_reviews"], inter, holdout, full=True))


def leave_one_out_lists(
    tables,
    split: Split,
    k: int = 10,
    pool_factor: int = 3,
    w_pop: float = 0.6,
    w_sent: float = 0.4,
    lexicon: Lexicon = CORE_LEXICON,
) -> tuple[DataFrame, DataFrame]:
    """Both recommenders' lists for the customers with a held-out product.

    Features (popularity, review sentiment, scores, ranks, customer categories)
    come from training data only; exclusion is everything bought minus the
    held-out product.
    """
    inter, holdout, train, train_reviews = split
    f = build_features(train, tables, lexicon, train_reviews, w_pop, w_sent)
    eligible = holdout.select("customer_unique_id")
    cc = customer_categories(train).join(eligible, "customer_unique_id", "left_semi")
    excl = bought(inter).join(eligible, "customer_unique_id", "left_semi").join(
        holdout, ["customer_unique_id", "product_id"], "left_anti"
    )
    return (R.recommend_baseline(cc, excl, f.ranks, k, same=f.same),
            R.recommend_sentiment(cc, excl, f.ranks, f.features, k, pool_factor, same=f.same))


def compare_recommenders(
    tables,
    k: int = 10,
    seed: int = 42,
    pool_factor: int = 3,
    w_pop: float = 0.6,
    w_sent: float = 0.4,
    lexicon: Lexicon = CORE_LEXICON,
    split: Split | None = None,
) -> DataFrame:
    """Leave-one-out comparison of both recommenders on the same held-out products, with hit-rate lift."""
    split = split or leave_one_out(tables, seed)
    holdout = split.holdout
    base, sent = leave_one_out_lists(tables, split, k, pool_factor, w_pop, w_sent, lexicon)
    mb = R.evaluate_ranking(base, holdout, k, R.MODEL_BASELINE)
    ms = R.evaluate_ranking(sent, holdout, k, R.MODEL_SENTIMENT)
    b = R.scalars(mb.select("hit_rate"))
    bh = b.get("hit_rate")
    diff = F.col("hit_rate") - F.lit(bh)
    lift_points = round_half_up((diff * 100).cast("decimal(20,8)"), 2) if bh is not None else F.lit(None)
    lift_pct = (
        round_half_up((diff * 100 / F.lit(bh)).cast("decimal(20,8)"), 2) if bh not in (None, 0, 0.0) else F.lit(None)
    )
    ms = ms.withColumns({"lift_points": lift_points.cast("double"), "lift_pct": lift_pct.cast("double")})
    mb = mb.withColumns({"lift_points": F.lit(None).cast("double"), "lift_pct": F.lit(None).cast("double")})
    return mb.unionByName(ms)


def recommender_lift_interval(tables, k: int = 10, seed: int = 42) -> DataFrame:
    """Whether the sentiment recommender beats the popularity one: a 95% interval for the difference of their hit rates."""
    split = leave_one_out(tables, seed)
    return R.lift_interval(R.compare_hits(*leave_one_out_lists(tables, split, k), split.holdout), seed)


def future_purchase_evaluation(tables, cutoff: str = "2023-03", k: int = 10, lexicon: Lexicon = CORE_LEXICON) -> DataFrame:
    """Both recommenders, trained on what came before the cutoff month, against new products bought from then on."""
    customer, pair = "customer_unique_id", ["customer_unique_id", "product_id"]
    inter = full_interactions(tables)
    train = inter.filter(F.col("purchase_month") < cutoff)
    reviews = tables["order_reviews"].dropDuplicates(["order_id", "review_id"]).filter(
        F.date_format(timestamp("review_creation_date"), "yyyy-MM") < cutoff)
    later = bought(inter.filter(F.col("purchase_month") >= cutoff))
    future = freeze(later.join(bought(train), pair, "left_anti").join(train.select(customer), customer, "left_semi"))
    f = build_features(train, tables, lexicon, reviews)
    categories = customer_categories(train).join(future.select(customer), customer, "left_semi")
    known = bought(train).join(future.select(customer), customer, "left_semi")
    base = R.recommend_baseline(categories, known, f.ranks, k, same=f.same)
    sent = R.recommend_sentiment(categories, known, f.ranks, f.features, k, same=f.same)
    return R.evaluate_future(base, future, k, R.MODEL_BASELINE).unionByName(
        R.evaluate_future(sent, future, k, R.MODEL_SENTIMENT))
