"""Ready-to-run jobs over a folder of marketplace tables.

Each function takes a SparkSession and the folder holding '<table>.parquet'
datasets and returns the job's result DataFrame. Jobs that write take an
output path; without one they write under the session's shared checkpoint
folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.sentiment import CORE_LEXICON
from feira.operators import als as A
from feira.operators import buyers as Y
from feira.operators import checks as K
from feira.operators import clean as C
from feira.operators import orders as O
from feira.operators import places as L
from feira.operators import recommend as R
from feira.operators import reports as B
from feira.operators import review_words as T
from feira.operators import sellers as V
from feira.operators import sentiment as N
from feira.operators import serving as S
from feira.plans import als_job as ALSJ
from feira.plans import publish as PUB
from feira.plans import recommendation as P
from feira.sources import sinks as W
from feira.sources.tables import Marketplace
from feira.sources.workspace import scratch_path


def _fact(spark: SparkSession, root: str, with_timestamps: bool = False) -> DataFrame:
    return C.build_fact_from(Marketplace(spark, root), with_timestamps)


# ---- cleaning -------------------------------------------------------------------------------

def clean_orders(spark, root, out=None):
    """Clean orders, stored; the numbers of orders dropped for their purchase time lie beside them."""
    return PUB.clean_orders_build(Marketplace(spark, root).order_headers, out or scratch_path(spark, "clean-orders"))[0]


def clean_items(spark, root):
    return C.clean_items(Marketplace(spark, root).order_items)


def resolve_category(spark, root):
    m = Marketplace(spark, root)
    return C.resolve_category(m.products, m.category_translation)


def order_review_rollup(spark, root):
    return C.order_review_rollup(Marketplace(spark, root).order_reviews)


def order_payment_rollup(spark, root):
    return C.order_payment_rollup(Marketplace(spark, root).order_payments)



# ---- reports --------------------------------------------------------------------------------

def revenue_by_product(spark, root):
    return B.revenue_by_product(Marketplace(spark, root).order_items)


def orders_by_month(spark, root):
    return B.orders_by_month(Marketplace(spark, root).order_headers)


def payment_totals(spark, root):
    return B.payment_totals(Marketplace(spark, root).order_payments)


def monthly_gmv(spark, root):
    return B.monthly_gmv(_fact(spark, root))


def category_revenue(spark, root):
    return B.category_revenue(_fact(spark, root))


def category_stats(spark, root):
    return B.category_stats(_fact(spark, root))


def state_revenue(spark, root):
    return B.state_revenue(_fact(spark, root))


def payment_distribution(spark, root):
    return B.payment_distribution(Marketplace(spark, root).order_payments)


def revenue_by_payment_type(spark, root):
    return B.revenue_by_payment_type(_fact(spark, root))


def delivery_performance(spark, root):
    m = Marketplace(spark, root)
    return B.delivery_performance(m.order_headers, m.customers)


def delivery_performance_by_line(spark, root):
    return B.delivery_performance_by_line(_fact(spark, root))


def repeat_customers(spark, root):
    m = Marketplace(spark, root)
    return B.repeat_customers(m.order_headers, m.customers)


def review_distribution(spark, root):
    return B.review_distribution(Marketplace(spark, root).order_reviews)


def category_review_scores(spark, root):
    m = Marketplace(spark, root)
    return B.category_review_scores(m.order_items, m.products, m.category_translation, m.order_reviews)


def top_categories_per_month(spark, root):
    return B.top_categories_per_month(_fact(spark, root))


def review_by_lateness(spark, root):
    return B.review_by_lateness(_fact(spark, root))


def top_products(spark, root):
    m = Marketplace(spark, root)
    return B.top_products(C.build_fact_from(m), categories=C.resolve_category(m.products, m.category_translation))


# ---- sellers, places and whole orders --------------------------------------------------------

def seller_performance(spark, root):
    return V.seller_performance(_fact(spark, root), Marketplace(spark, root).sellers)


def customer_state_mix(spark, root):
    return V.customer_state_mix(_fact(spark, root), Marketplace(spark, root).sellers)


def zip_locations(spark, root):
    return L.zip_locations(Marketplace(spark, root).geolocation)


def delivery_by_distance(spark, root, band_km: int = 250):
    m = Marketplace(spark, root)
    return L.delivery_by_distance(C.build_fact_from(m), m.order_headers, m.customers, m.sellers, m.geolocation, band_km)


def order_payment_reconciliation(spark, root, tolerance: float = 0):
    m = Marketplace(spark, root)
    return O.order_payment_reconciliation(m.order_headers, m.order_items, m.order_payments, tolerance)


def fulfilment_stage_times(spark, root):
    return O.fulfilment_stage_times(Marketplace(spark, root).order_headers)


def customer_cohorts(spark, root):
    m = Marketplace(spark, root)
    return O.customer_cohorts(m.order_headers, m.customers)


def products_bought_together(spark, root):
    return O.products_bought_together(_fact(spark, root))


# ---- sentiment ------------------------------------------------------------------------------

def review_text_normalize(spark, root):
    return N.review_text_normalize(Marketplace(spark, root).order_reviews)


def review_sentiment_scores(spark, root):
    return N.review_sentiment_scores(Marketplace(spark, root).order_reviews, CORE_LEXICON)


def review_sentiment_model(spark, root, out=None):
    """Held-out reviews rated by a classifier learned from the others' star scores."""
    return PUB.review_sentiment_model(Marketplace(spark, root).order_reviews, out or scratch_path(spark, "review-model"))[0]


def complaint_words(spark, root):
    return T.complaint_words(Marketplace(spark, root).order_reviews)


def sentiment_summary(spark, root):
    return N.sentiment_summary(review_sentiment_scores(spark, root))


def review_text_coverage(spark, root):
    return N.review_text_coverage(review_sentiment_scores(spark, root))


def default_lexicon_coverage(spark, root):
    return N.lexicon_coverage(Marketplace(spark, root).order_reviews)


def attribute_sentiment(spark, root):
    m = Marketplace(spark, root)
    return N.attribute_sentiment(N.review_sentiment_scores(m.order_reviews), m.order_items)


def product_sentiment(spark, root):
    return N.product_sentiment_from(Marketplace(spark, root))


def product_sentiment_stats(spark, root):
    return N.product_sentiment_stats(product_sentiment(spark, root))


# ---- recommenders ---------------------------------------------------------------------------

def _inter(spark, root):
    return C.interactions(_fact(spark, root))


def customer_profiles(spark, root):
    return R.customer_profiles(_inter(spark, root))


def eligible_customers(spark, root):
    return R.eligible_customers(_inter(spark, root))


def holdout_items(spark, root):
    return R.holdout_items(_inter(spark, root))


def training_interactions(spark, root):
    inter = _inter(spark, root)
    return R.training_interactions(inter, R.holdout_items(inter))


def training_reviews(spark, root):
    m = Marketplace(spark, root)
    inter = C.interactions(C.build_fact_from(m))
    return R.training_reviews(m.order_reviews, inter, R.holdout_items(inter))


def product_popularity(spark, root):
    return R.product_popularity(P.full_interactions(Marketplace(spark, root))).drop("_pop_exact")


def product_scores(spark, root):
    m = Marketplace(spark, root)
    pop = R.product_popularity(P.full_interactions(m))
    return R.product_scores(pop, N.product_sentiment_from(m))


def category_product_ranks(spark, root):
    m = Marketplace(spark, root)
    f = P.build_features(P.full_interactions(m), m)
    return f.ranks


def recommend_baseline(spark, root):
    return P.baseline_lists(P.full_features(Marketplace(spark, root), ("popularity",)))


def recommend_sentiment(spark, root):
    return P.sentiment_lists(P.full_features(Marketplace(spark, root), ("nlp",)))


def recommend_cold_start(spark, root, by: str = "nlp", k: int = 10):
    m = Marketplace(spark, root)
    inter = P.full_interactions(m)
    f = P.build_features(inter, m)
    return R.recommend_cold_start(m.customers, inter, f.ranks, f.features, by, k)


def compare_recommenders(spark, root):
    return P.compare_recommenders(Marketplace(spark, root))


def recommender_lift_interval(spark, root):
    return P.recommender_lift_interval(Marketplace(spark, root))


def future_purchase_evaluation(spark, root, cutoff: str = "2023-03", k: int = 10):
    return P.future_purchase_evaluation(Marketplace(spark, root), cutoff, k)


def evaluate_ranking(spark, root):
    return compare_recommenders(spark, root).filter(F.col("model") == R.MODEL_BASELINE).drop("lift_points", "lift_pct")


def nest_recommendations(spark, root, generated_at: dt.datetime | None = None):
    m = Marketplace(spark, root)
    f = P.full_features(m, ("nlp",))
    return R.nest_recommendations(P.sentiment_lists(f, nested=True), model=R.MODEL_SENTIMENT, generated_at=generated_at)


def flatten_recommendations(spark, root):
    return R.flatten_recommendations(nest_recommendations(spark, root))


# ---- serving queries ------------------------------------------------------------------------

def kpi_summary(spark, root):
    m = Marketplace(spark, root)
    fact = C.build_fact_from(m)
    return S.kpi_summary(B.monthly_gmv(fact), B.category_stats(fact), B.repeat_customers(m.order_headers, m.customers))


def payment_share(spark, root):
    return S.payment_share(payment_distribution(spark, root))


def sales_trend(spark, root):
    return S.sales_trend(monthly_gmv(spark, root))


# Example state names used by the label_states job; callers pass their own mapping.
EXAMPLE_STATE_NAMES = {"QX": "Alto Quiriri", "KW": "Kawena"}


def label_states(spark, root, names: dict[str, str] | None = None):
    return S.label_states(state_revenue(spark, root), EXAMPLE_STATE_NAMES if names is None else names)


def delivery_insight(spark, root):
    return S.delivery_insight(delivery_performance(spark, root))


def leaderboard(spark, root):
    return S.leaderboard(top_products(spark, root), "revenue", 10, "product_id", label="product")


def _documents(spark, root, published: str | None) -> DataFrame:
    """The recommendation documents stored under `published`; without a folder, worked out from the tables."""
    if published is None:
        return nest_recommendations(spark, root)
    return spark.read.schema(PUB.RECOMMENDATION_DOC_DDL).parquet(f"{published.rstrip('/')}/recommendations")


def busiest_customer(inter: DataFrame) -> str | None:
    """The customer with the most distinct products, ties by smallest id (one id to the driver)."""
    r = inter.groupBy("customer_unique_id").agg(F.count_distinct("product_id").alias("n")).orderBy(
        F.desc("n"), "customer_unique_id").first()
    return r["customer_unique_id"] if r else None


def busiest_product(fact: DataFrame) -> str | None:
    """The product with the most delivered lines, ties by smallest id (one id to the driver)."""
    r = C.delivered(fact).groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), "product_id").first()
    return r["product_id"] if r else None


def customer_recommendations(spark, root, customer_id: str | None = None, published: str | None = None):
    cid = customer_id or busiest_customer(_inter(spark, root))
    return S.customer_recommendations(_documents(spark, root, published), cid, resolve_category(spark, root))


def published_customer_lookup(spark, root, published: str, asked: DataFrame | None = None):
    """The stored lists of the customers in `asked` (default: all customers); nothing is recommended anew."""
    asked = Marketplace(spark, root).customers if asked is None else asked
    return S.published_lists(_documents(spark, root, published), asked, resolve_category(spark, root))


def published_product_lookup(spark, root, published: str, asked: DataFrame | None = None):
    """Who is recommended the products in `asked` (default: all products), from the entries stored by product."""
    asked = Marketplace(spark, root).products if asked is None else asked
    entries = spark.read.schema(PUB.RECOMMENDED_PRODUCTS_DDL).parquet(f"{published.rstrip('/')}/recommended_products")
    return S.customers_of_products(entries, asked)


def most_recommended_products(spark, root, published: str | None = None):
    return S.most_recommended_products(_documents(spark, root, published), resolve_category(spark, root), 10)


def recommendation_list_stats(spark, root, published: str | None = None):
    return S.recommendation_list_stats(_documents(spark, root, published))


def customers_for_product(spark, root, product_id: str | None = None, published: str | None = None):
    pid = product_id or busiest_product(_fact(spark, root))
    return S.customers_for_product(_documents(spark, root, published), pid)


def high_score_products(spark, root, min_score: float = 0.5, n: int = 5, published: str | None = None):
    return S.high_score_products(_documents(spark, root, published), min_score, n)


def approx_monthly_buyers(spark, root, rsd: float = 0.01):
    """Distinct buyers per purchase month, estimated with HyperLogLog++ (relative standard deviation rsd)."""
    inter = _inter(spark, root)
    return inter.groupBy("purchase_month").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("buyers")
    )


def buyers_in_month_spans(spark, root, path: str | None = None):
    """Estimated distinct buyers of every span of months, from the summaries stored at `path`."""
    path = path or scratch_path(spark, "month-buyers")
    Y.write_month_summaries(_inter(spark, root), path)
    return Y.buyers_in_spans(Y.read_month_summaries(spark, path))


# ---- checks ---------------------------------------------------------------------------------

def row_counts(spark, root):
    m = Marketplace(spark, root)
    layers = {("raw", t): m[t] for t in (
        "order_headers", "order_items", "customers", "products", "sellers", "order_payments", "order_reviews",
        "category_translation", "geolocation")}
    layers[("clean", "clean_orders")] = C.clean_orders(m.order_headers)
    layers[("clean", "clean_items")] = C.clean_items(m.order_items)
    layers[("fact", "curated_fact_build")] = C.build_fact_from(m)
    return K.row_counts(layers)


def reconcile_warehouse_fact(spark, root, tolerance: float = 0.0):
    m = Marketplace(spark, root)
    wh = K.warehouse_monthly_gmv(m.order_headers, m.order_items)
    fact = B.monthly_gmv(C.build_fact_from(m)).select("purchase_month", F.col("gmv").alias("fact_gmv"))
    return K.reconcile(wh, fact, "purchase_month", "warehouse_gmv", "fact_gmv", tolerance)


def leakage_audit(spark, root, seed: int = 42):
    split = P.leave_one_out(Marketplace(spark, root), seed)
    return K.leakage_audit(split.holdout, split.inter, split.train, split.reviews)


# ---- factorization --------------------------------------------------------------------------

def implicit_ratings(spark, root):
    m = Marketplace(spark, root)
    return A.implicit_ratings(m.order_items, m.order_headers, m.customers)


def interaction_stats(spark, root):
    return A.interaction_stats(implicit_ratings(spark, root))


def filter_min_basket(spark, root):
    return A.filter_min_basket(implicit_ratings(spark, root))


def dense_index(spark, root):
    return A.dense_index(implicit_ratings(spark, root), "customer_unique_id")


def split_ratings(spark, root):
    return A.split_ratings(implicit_ratings(spark, root))


def train_als(spark, root):
    return ALSJ.als_fit(implicit_ratings(spark, root)).test_predictions


def evaluate_als(spark, root):
    f = ALSJ.als_fit(implicit_ratings(spark, root))
    return A.evaluate_als(f.split, f.test_predictions)


def recommend_als(spark, root):
    f = ALSJ.als_fit(implicit_ratings(spark, root))
    return A.recommend_als(f.model, f.users, f.items, 10)


def save_als(spark, root, path: str | None = None):
    return ALSJ.save_and_reload(spark, ALSJ.als_fit(implicit_ratings(spark, root)), path)


def als_training_run(spark, root, out: str | None = None):
    return ALSJ.als_training_run(spark, Marketplace(spark, root), out)


# ---- writers and whole jobs -----------------------------------------------------------------

def delivered_orders_partition_write(spark, root, path: str | None = None):
    path = path or scratch_path(spark, "orders_by_month")
    W.write_orders_partitioned(Marketplace(spark, root).order_headers, path)
    return W.read_orders_partitioned(spark, path)


def partition_count(spark, root):
    return K.partition_count(delivered_orders_partition_write(spark, root))


def purchase_hour_histogram(spark, root, start: str = "2022-01", end: str = "2023-06"):
    return B.purchase_hour_histogram(delivered_orders_partition_write(spark, root), start, end)


def curated_fact_build(spark, root, path: str | None = None):
    return PUB.curated_fact_build(spark, Marketplace(spark, root), path or scratch_path(spark, "curated_fact"))[0]


def fact_reports_export(spark, root, out: str | None = None):
    return PUB.fact_reports_export(spark, Marketplace(spark, root), out or scratch_path(spark, "reports"))


def serving_aggregates_publish(spark, root, out: str | None = None):
    return PUB.serving_aggregates_publish(spark, Marketplace(spark, root), out or scratch_path(spark, "serving"))


def recommendations_publish(spark, root, out: str | None = None):
    return PUB.recommendations_publish(spark, Marketplace(spark, root), out or scratch_path(spark, "serving"))


def check_serving_tables(spark, root, out: str | None = None):
    out = out or scratch_path(spark, "serving")
    m = Marketplace(spark, root)
    fact = PUB.stored_fact(m)
    PUB.serving_aggregates_publish(spark, m, out, fact).collect()
    PUB.recommendations_publish(spark, m, out, fact)
    return K.check_serving_tables(spark, out)


def recommender_evaluation_run(spark, root, out: str | None = None):
    return PUB.recommender_evaluation_run(spark, Marketplace(spark, root), out or scratch_path(spark, "evaluation"))


def snapshot_export(spark, root, out: str | None = None):
    return PUB.snapshot_export(spark, Marketplace(spark, root), out or scratch_path(spark, "snapshot"))[0]


def snapshot_reload(spark, root, out: str | None = None):
    out = out or scratch_path(spark, "snapshot")
    PUB.snapshot_export(spark, Marketplace(spark, root), out)
    return W.read_snapshot(spark, f"{out}/recommendations", PUB.RECOMMENDATION_DOC_DDL)
