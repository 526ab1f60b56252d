"""Holdout, training split, leakage, evaluation, documents and factorization, worked by hand on the four-order shop."""

import datetime as dt
import hashlib
import os
import random

import pytest
from feira.operators import clean as C
from feira.operators import recommend as R
from feira.operators.checks import leakage_audit
from feira.operators.sentiment import product_sentiment_from
from feira.plans.publish import curated_fact_build, recommender_evaluation_run
from feira.plans.recommendation import compare_recommenders
from feira.sources.workspace import scratch_path
from tests.shop import shop_tables

PAIR = "customer_unique_id string, product_id string"


@pytest.fixture(scope="module")
def shop(spark):
    return shop_tables(spark)


@pytest.fixture(scope="module")
def inter(shop):
    return C.interactions(C.build_fact_from(shop)).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_profiles(inter):
    assert rows(R.customer_profiles(inter)) == [
        ("u1", ["p1", "p2", "p3"], ["health_beauty", "sem_traducao", "unknown"], 225.0), ("u2", ["p1"], ["health_beauty"], 100.0)]


def test_held_out_product_leaves_no_trace_in_training(spark, shop, inter):
    holdout = R.holdout_items(inter)
    # Only u1 bought two products or more.
    assert rows(holdout) == [("u1", min(("p1", "p2", "p3"), key=lambda p: hashlib.md5(f"42:u1:{p}".encode()).hexdigest()))] == [("u1", "p3")]
    train = R.training_interactions(inter, holdout)
    assert [r[:4] for r in rows(train)] == [("o1", 1, "u1", "p1"), ("o1", 2, "u1", "p2"), ("o1", 3, "u1", "p2"), ("o2", 1, "u2", "p1")]
    reviews = R.training_reviews(shop["order_reviews"], inter, holdout)
    assert rows(reviews) == [("r1", "o1"), ("r2", "o2"), ("r3", "o2")]
    assert rows(leakage_audit(holdout, inter, train, reviews)) == [(0, 0, 0)]
    # Without the split, the held-out line and its order's review leak; a product never bought is found too.
    never = holdout.union(spark.createDataFrame([("u2", "p2")], PAIR))
    assert rows(leakage_audit(never, inter, inter, shop["order_reviews"])) == [(1, 1, 1)]


def test_cold_start_lists(shop, inter):
    features = R.ranking_features(inter, product_sentiment_from(shop))
    found = R.recommend_cold_start(shop["customers"], inter, R.category_product_ranks(features), features, k=2)
    assert rows(found) == [(u, *entry) for u in ("u3", "u4") for entry in ((1, "p1", 1.0), (2, "p2", 0.3572))]


def test_ranking_rates(spark):
    holdout = spark.createDataFrame([("u1", "a"), ("u2", "b"), ("u3", "c")], PAIR)
    lists = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u2", "x"), ("u9", "c")], PAIR)
    assert tuple(R.evaluate_ranking(lists, holdout, 2, "m").first()) == ("m", 3, 1, 0.3333, 0.1667, 0.3333, 0.2222)
    assert tuple(R.evaluate_ranking(lists, holdout.limit(0), 2, "m").first()) == ("m", 0, 0, None, None, None, None)


def test_comparison_and_its_stored_run(spark, shop):
    # Nobody else bought the held-out p3, so no list can hold it.
    found = {r.model: r for r in compare_recommenders(shop).collect()}
    assert {m: (r.eligible_customers, r.hits, r.hit_rate, r.f1) for m, r in found.items()} == {
        R.MODEL_BASELINE: (1, 0, 0.0, 0.0), R.MODEL_SENTIMENT: (1, 0, 0.0, 0.0)}
    assert (found[R.MODEL_SENTIMENT].lift_points, found[R.MODEL_SENTIMENT].lift_pct) == (0.0, None)
    out = scratch_path(spark, "evaluation")
    stored = {(r.model, r.metric): r.value for r in recommender_evaluation_run(spark, shop, out).collect()}
    assert stored[R.MODEL_BASELINE, "eligible_customers"] == 1.0 and (R.MODEL_BASELINE, "lift_pct") not in stored
    assert rows(spark.read.parquet(f"{out}/leakage_audit")) == [(0, 0, 0)]


def test_documents_and_back(spark):
    lists = spark.createDataFrame([("u1", "a", 0.5), ("u1", "c", 0.9), ("u1", "b", 0.5)], PAIR + ", score double")
    people = spark.createDataFrame([("u1",), ("u1",), ("u2",)], "customer_unique_id string")
    at = dt.datetime(2020, 1, 2, 3, 4, 5)
    docs = R.nest_recommendations(lists, people, "m", at)
    found = {r.customer_unique_id: r for r in docs.collect()}
    assert [(e.rank, e.product_id) for e in found["u1"].recommendations] == [(1, "c"), (2, "a"), (3, "b")]
    assert (found["u2"].recommendations, found["u2"].n_recommendations, found["u2"].model, found["u2"].generated_at) == ([], 0, "m", at)
    assert rows(R.flatten_recommendations(docs)) == [("u1", "a", 2, 0.5), ("u1", "b", 3, 0.5), ("u1", "c", 1, 0.9)]


def test_stored_fact_and_its_counts(spark, shop):
    path = scratch_path(spark, "fact")
    for _ in range(2):
        back, counts = curated_fact_build(spark, shop, path)
    assert rows(back) == rows(C.build_fact_from(shop))
    assert {(r.layer, r.table_name): r.rows for r in counts.collect()} == {
        ("raw", "order_items"): 7, ("raw", "order_headers"): 6, ("clean", "clean_items"): 6, ("clean", "clean_orders"): 4,
        ("fact", "curated_fact_build"): 6, ("dropped", "orders_with_invalid_purchase_time"): 1}
