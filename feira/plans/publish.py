"""Publishing jobs: curated fact, report exports, serving tables, recommendation documents, evaluation, snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feira.operators import checks as K
from feira.operators import clean as C
from feira.operators import recommend as R
from feira.operators import reports as B
from feira.operators import review_model as M
from feira.plans import recommendation as P
from feira.sources import sinks as W
from feira.sources.workspace import freeze, store

RECOMMENDATION_DOC_DDL = (
    "customer_unique_id string, recommendations array<struct<rank:int,product_id:string,score:double,"
    "popularity_score:double,sentiment_score:double>>, n_recommendations int, model string, generated_at timestamp_ntz"
)
#: The sort key of tables whose rows come in order of their lookup key already.
IN_ORDER: list[str] = []

RECOMMENDED_PRODUCTS_DDL = "customer_unique_id string, product_id string, rank int, score double"


def curated_fact_build(spark: SparkSession, tables, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the curated fact partitioned by purchase_month (overwriting); return (fact read back, row counts).

    The counts of the raw, clean and joined rows, and of orders dropped for their purchase time, are
    stored beside the fact as '<path>_row_counts'.
    """
    fact = C.build_fact_from(tables)
    W.write_curated_fact(fact, path)
    back = spark.read.schema(fact.schema).parquet(path).select(*C.FACT_COLUMNS)
    counts = K.row_counts({
        ("raw", "order_items"): tables["order_items"],
        ("raw", "order_headers"): tables["order_headers"],
        ("clean", "clean_items"): C.clean_items(tables["order_items"]),
        ("clean", "clean_orders"): C.clean_orders(tables["order_headers"]),
        ("fact", "curated_fact_build"): back,
    })
    dropped = C.purchase_time_drops(tables["order_headers"]).select(
        F.lit("dropped").alias("layer"), F.concat(F.lit("orders_with_"), "reason", F.lit("_purchase_time")).alias("table_name"), "rows")
    beside = f"{path.rstrip('/')}_row_counts"
    counts.unionByName(dropped).write.mode("overwrite").parquet(beside)
    return back, spark.read.parquet(beside)


def clean_orders_build(orders_raw: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean orders to '<out>/orders' and, counted in the same pass, the orders dropped per reason to '<out>/dropped'."""
    spark, dropped = orders_raw.sparkSession, Observation()
    orders = C.clean_orders(orders_raw, dropped)
    orders.write.mode("overwrite").parquet(f"{out}/orders")
    spark.createDataFrame(list(dropped.get.items()), "reason string, rows long").write.mode("overwrite").parquet(f"{out}/dropped")
    return spark.read.schema(orders.schema).parquet(f"{out}/orders"), spark.read.parquet(f"{out}/dropped")


def fact_reports(fact: DataFrame) -> dict[str, DataFrame]:
    """The six fact reports with the fact job's top-N choices."""
    return {
        "monthly_gmv": B.monthly_gmv(fact),
        "category_stats": B.category_stats(fact, top_n=10),
        "state_revenue": B.state_revenue(fact, top_n=10),
        "delivery_performance_by_line": B.delivery_performance_by_line(fact, top_n=10),
        "revenue_by_payment_type": B.revenue_by_payment_type(fact),
        "review_by_lateness": B.review_by_lateness(fact),
    }


def stored_fact(tables, fact: DataFrame | None = None) -> DataFrame:
    """The given stored fact; without one, the fact built from the tables and stored, but for the sellers, whom no published table names."""
    return store(C.build_fact_from(tables).drop("seller_id"), "fact") if fact is None else fact


def fact_reports_export(spark: SparkSession, tables, out: str, fact: DataFrame | None = None) -> DataFrame:
    """Export the six fact reports as CSV folders under `out`; return (report, rows) read back."""
    fact = stored_fact(tables, fact)
    counts = None
    for name, df in fact_reports(fact).items():
        W.export_delimited(df, f"{out}/{name}")
        c = spark.read.option("header", True).csv(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def serving_aggregates(tables, computed_at: dt.datetime | None = None,
                       fact: DataFrame | None = None) -> dict[str, tuple[DataFrame, list[str]]]:
    """The eight aggregate serving tables with their lookup keys."""
    fact = stored_fact(tables, fact)
    computed_at = computed_at or dt.datetime.now().replace(microsecond=0)
    o, c = tables["order_headers"], tables["customers"]
    return {
        "monthly_gmv": (B.monthly_gmv(fact), ["purchase_month"]),
        "state_revenue": (B.state_revenue(fact), ["customer_state"]),
        "delivery_performance": (B.delivery_performance(o, c), ["customer_state"]),
        "payment_distribution": (B.payment_distribution(tables["order_payments"]), ["payment_type"]),
        "review_distribution": (B.review_distribution(tables["order_reviews"]), ["review_score"]),
        "top_products": (B.top_products(fact), ["product_id"]),
        "category_stats": (B.category_stats(fact), ["category"]),
        "repeat_customers": (
            B.repeat_customers(o, c).withColumn("computed_at", F.lit(computed_at).cast("timestamp_ntz")), []
        ),
    }


def serving_aggregates_publish(spark: SparkSession, tables, out: str, fact: DataFrame | None = None) -> DataFrame:
    """Replace the eight aggregate serving tables under `out`; return (table_name, rows) read back."""
    return W.publish_tables(spark, serving_aggregates(tables, fact=fact), out)


def recommendation_documents(tables, generated_at: dt.datetime | None = None, k: int = 10, fact: DataFrame | None = None):
    """(product_sentiment, baseline documents, sentiment documents) over full data.

    Documents are made where they are used, in ascending order of their customers, so that
    they can be written in this order without a sort.
    """
    generated_at = generated_at or dt.datetime.now().replace(microsecond=0)
    f = P.full_features(tables, fact=fact)
    base, sent = P.baseline_lists(f, k, nested=True), P.sentiment_lists(f, k, nested=True)
    base_docs = R.nest_recommendations(base, model=R.MODEL_BASELINE, generated_at=generated_at).withColumn(
        "recommendations", F.transform("recommendations", lambda e: F.struct(e["rank"].alias("rank"), e["product_id"].alias("product_id")))
    )
    sent_docs = R.nest_recommendations(sent, model=R.MODEL_SENTIMENT, generated_at=generated_at)
    return f.sentiment, base_docs, sent_docs


def recommendations_publish(spark: SparkSession, tables, out: str, fact: DataFrame | None = None) -> DataFrame:
    """Replace product_sentiment and both recommendation tables; write the flattened lists as compressed CSV.

    The entries of `recommendations` are also stored by product, as `recommended_products`, for
    lookups the other way round.
    Returns both tables flattened: (model, customer_unique_id, rank, product_id).
    """
    sentiment, base_docs, sent_docs = recommendation_documents(tables, fact=fact)
    W.publish_tables(spark, {
        "product_sentiment": (sentiment, ["product_id"]),
        "baseline_recommendations": (base_docs, IN_ORDER),
        "recommendations": (sent_docs, IN_ORDER),
    }, out)
    stored = spark.read.schema(RECOMMENDATION_DOC_DDL).parquet(f"{out}/recommendations")
    W.publish_tables(spark, {
        "recommended_products": (R.flatten_recommendations(stored), ["product_id", "customer_unique_id"]),
    }, out)
    flat = None
    for name in ("baseline_recommendations", "recommendations"):
        d = spark.read.parquet(f"{out}/{name}")
        f = d.select("model", "customer_unique_id", F.inline("recommendations")).select(
            "model", "customer_unique_id", "rank", "product_id")
        flat = f if flat is None else flat.unionByName(f)
    W.export_delimited(flat, f"{out}/recommendations_flat", compression="gzip")
    return flat


METRIC_NAMES = ("eligible_customers", "hits", "hit_rate", "precision", "recall", "f1")


def recommender_evaluation_run(spark: SparkSession, tables, out: str, k: int = 10, seed: int = 42,
                               pool_factor: int = 3, w_pop: float = 0.6, w_sent: float = 0.4,
                               fact: DataFrame | None = None) -> DataFrame:
    """Leave-one-out evaluation stored as (model, metric, value), with parameters and an audit of the split it used."""
    split = P.leave_one_out(tables, seed, fact)
    cmp = freeze(P.compare_recommenders(tables, k, seed, pool_factor, w_pop, w_sent, split=split))
    cols = [F.col(c).cast("double") for c in METRIC_NAMES]
    long = cmp.select("model", *[F.col(c).cast("double").alias(c) for c in (*METRIC_NAMES, "lift_points", "lift_pct")]).unpivot(
        ["model"], [*METRIC_NAMES, "lift_points", "lift_pct"], "metric", "value"
    ).filter((F.col("model") == R.MODEL_SENTIMENT) | ~F.col("metric").isin("lift_points", "lift_pct"))
    params = spark.createDataFrame(
        [(m, p, float(v)) for m in (R.MODEL_BASELINE, R.MODEL_SENTIMENT)
         for p, v in (("k", k), ("seed", seed), ("pool_factor", pool_factor), ("w_pop", w_pop), ("w_sent", w_sent))],
        "model string, parameter string, value double",
    )
    W.write_metrics(long, params, out)
    audit = K.leakage_audit(split.holdout, split.inter, split.train, split.reviews)
    audit.write.mode("overwrite").parquet(f"{out}/leakage_audit")
    return spark.read.parquet(f"{out}/metrics")


def snapshot_export(spark: SparkSession, tables, out: str) -> tuple[DataFrame, DataFrame]:
    """Export nine serving tables as key-sorted gzip JSON Lines; return (counts, exported documents)."""
    fact = stored_fact(tables)
    agg = serving_aggregates(tables, fact=fact)
    docs = R.nest_recommendations(P.sentiment_lists(P.full_features(tables, ("nlp",), fact=fact), nested=True), model=R.MODEL_SENTIMENT)
    names = ["monthly_gmv", "category_stats", "state_revenue", "delivery_performance", "payment_distribution",
             "review_distribution", "top_products", "repeat_customers"]
    export = {n: agg[n] for n in names}
    export["recommendations"] = (docs, IN_ORDER)
    return W.export_snapshot(spark, export, out), docs


def review_sentiment_model(reviews_raw: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Fit the review classifier and store it at '<out>/model'; return (held-out reviews rated by the stored model, metrics).

    The metrics are stored at '<out>/metrics'.
    """
    reviews = store(M.labelled_reviews(reviews_raw), "labelled-reviews")
    M.fit_review_model(reviews.filter("NOT is_test")).write().overwrite().save(f"{out}/model")
    rated = M.rate_reviews(PipelineModel.load(f"{out}/model"), reviews.filter("is_test"))
    W.write_metrics(M.review_model_metrics(rated), None, out)
    return rated, reviews.sparkSession.read.parquet(f"{out}/metrics")
