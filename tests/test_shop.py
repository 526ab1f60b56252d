"""Reports and recommender inputs on the four-order shop, against hand-computed figures."""

import pytest
from pyspark.sql import functions as F

from feira.operators import clean as C
from feira.operators import recommend as R
from feira.operators import reports as B
from feira.operators.sentiment import product_sentiment_from
from tests.shop import shop_tables


@pytest.fixture(scope="module")
def shop(spark):
    return shop_tables(spark)


@pytest.fixture(scope="module")
def fact(shop):
    return C.build_fact_from(shop, with_timestamps=True).cache()


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_clean_orders_drops_bad_time_and_repeats(shop):
    o = rows(C.clean_orders(shop["order_headers"]), "order_id")
    assert set(o) == {"o1", "o2", "o3", "o4"}
    assert o["o3"]["order_status"] == "delivered"
    assert o["o1"]["delivery_days"] == 4 and o["o1"]["is_late"] == 1
    assert o["o3"]["delivery_days"] is None and o["o3"]["is_late"] == 0


def test_payment_rollup(shop):
    p = rows(C.order_payment_rollup(shop["order_payments"]), "order_id")["o1"]
    assert (float(p["order_value"]), p["payment_type"], p["installments"]) == (200.0, "credit_card", 10)


def test_fact(fact):
    f = fact.collect()
    assert len(f) == 6
    by = {(r["order_id"], r["order_item_id"]): r for r in f}
    assert by[("o1", 2)]["category"] == "sem_traducao"
    assert by[("o3", 1)]["category"] == "unknown" and by[("o3", 1)]["has_product"] is True
    assert by[("o4", 1)]["category"] == "health_beauty"
    assert by[("o2", 1)]["avg_review_score"] == 4.5


def test_monthly_gmv(fact):
    m = rows(B.monthly_gmv(fact), "purchase_month")
    assert (m["2018-01"]["orders"], m["2018-01"]["gmv"], m["2018-01"]["items"]) == (2, 300.0, 4)
    assert (m["2018-02"]["orders"], m["2018-02"]["gmv"], m["2018-02"]["items"]) == (1, 25.0, 1)


def test_state_revenue(fact):
    s = rows(B.state_revenue(fact), "customer_state")
    assert (s["SP"]["orders"], s["SP"]["revenue"], s["SP"]["avg_order_value"], s["SP"]["avg_line_revenue"]) == (2, 300.0, 150.0, 75.0)
    assert (s["RJ"]["orders"], s["RJ"]["revenue"]) == (1, 25.0)


def test_delivery_performance_both_grains(shop, fact):
    o = rows(B.delivery_performance(shop["order_headers"], shop["customers"], min_orders=0), "customer_state")
    assert list(o) == ["SP"]
    assert (o["SP"]["delivered_orders"], o["SP"]["avg_delivery_days"], o["SP"]["late_orders"], o["SP"]["late_pct"]) == (2, 3.0, 1, 50.0)
    line = rows(B.delivery_performance_by_line(fact, min_orders=0), "customer_state")["SP"]
    assert (line["late_pct"], line["avg_delivery_days"]) == (150.0, 3.5)
    elapsed = rows(B.delivery_performance_by_line(fact, min_orders=0, day_mode="elapsed"), "customer_state")["SP"]
    assert elapsed["avg_delivery_days"] == 2.8


def test_repeat_customers_and_reviews(shop, fact):
    r = B.repeat_customers(shop["order_headers"], shop["customers"]).first()
    assert (r["total_customers"], r["repeat_customers"], r["repeat_rate_pct"]) == (2, 1, 50.0)
    d = rows(B.review_distribution(shop["order_reviews"]), "review_score")
    assert {k: v["pct"] for k, v in d.items()} == {2: 25.0, 4: 25.0, 5: 50.0}
    late = rows(B.review_by_lateness(fact), "delivery")
    assert (late["late"]["items"], late["late"]["avg_review_score"]) == (3, 2.0)
    assert (late["on_time"]["items"], late["on_time"]["avg_review_score"]) == (1, 4.5)


def test_product_sentiment_and_scores(shop, fact):
    ps = rows(product_sentiment_from(shop), "product_id")
    assert (ps["p1"]["sentiment_score"], ps["p1"]["review_count"]) == (0.0, 2)
    assert (ps["p2"]["sentiment_score"], ps["p2"]["review_count"]) == (-1.0, 1)
    inter = C.interactions(fact)
    feats = rows(R.ranking_features(inter, product_sentiment_from(shop)), "product_id")
    assert (feats["p1"]["popularity_norm"], feats["p1"]["nlp_score"]) == (1.0, 1.0)
    assert (feats["p2"]["popularity_norm"], feats["p2"]["nlp_score"]) == (0.4286, 0.3572)
    assert (feats["p3"]["popularity_norm"], feats["p3"]["nlp_score"]) == (0.0, 0.2)


def test_recommendations_fill_from_global_list(shop, fact):
    inter = C.interactions(fact)
    feats = R.ranking_features(inter, product_sentiment_from(shop))
    ranks = R.category_product_ranks(feats)
    cc = inter.select("customer_unique_id", "category").distinct()
    excl = inter.select("customer_unique_id", "product_id").distinct()
    base = R.recommend_baseline(cc, excl, ranks, 10).orderBy("customer_unique_id", "rank").collect()
    assert [(r["customer_unique_id"], r["product_id"]) for r in base] == [("u2", "p2"), ("u2", "p3")]
    sent = R.recommend_sentiment(cc, excl, ranks, feats, 10, 3).orderBy("customer_unique_id", "rank").collect()
    assert [(r["customer_unique_id"], r["product_id"]) for r in sent] == [("u2", "p2"), ("u2", "p3")]
    assert R.eligible_customers(inter).collect()[0]["customer_unique_id"] == "u1"
