"""Reports, checks and serving figures on the four-order shop, worked by hand."""

import datetime as dt

import pytest

from feira.operators import checks as K
from feira.operators import clean as C
from feira.operators import reports as B
from feira.operators import serving as S
from feira.operators.sentiment import product_sentiment_from, product_sentiment_stats, review_sentiment_scores, review_text_coverage
from feira.plans.publish import clean_orders_build
from feira.sources import sinks as W
from feira.sources.workspace import scratch_path
from tests.shop import shop_tables


@pytest.fixture(scope="module")
def shop(spark):
    return shop_tables(spark)


@pytest.fixture(scope="module")
def fact(shop):
    return C.build_fact_from(shop).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_payment_totals(shop):
    assert rows(B.payment_totals(shop["order_payments"])) == [
        ("boleto", 1, 100.0, 100.0), ("credit_card", 2, 175.0, 87.5), ("not_defined", 1, 0.0, 0.0), ("voucher", 1, 50.0, 50.0)]


def test_category_figures(shop, fact):
    assert rows(B.category_revenue(fact)) == [
        ("health_beauty", 2, 200.0, 90.0), ("sem_traducao", 2, 100.0, 45.0), ("unknown", 1, 25.0, 20.0)]
    # Lines of health_beauty meet reviews 2, 5, 4; a line of the order without reviews doesn't count.
    scores = B.category_review_scores(shop["order_items"], shop["products"], shop["category_translation"], shop["order_reviews"], 0)
    assert rows(scores) == [("health_beauty", 3.67, 3), ("sem_traducao", 2.0, 2), ("unknown", 5.0, 1)]
    assert rows(B.top_categories_per_month(fact, 1)) == [("2018-01", "health_beauty", 200.0, 1), ("2018-02", "unknown", 25.0, 1)]


def test_top_products_add_up_before_the_shuffle(spark, fact):
    want = [("p1", "health_beauty", 2, 200.0), ("p2", "sem_traducao", 2, 100.0), ("p3", "unknown", 1, 25.0)]
    assert rows(B.top_products(fact)) == want
    assert rows(B.top_products(fact, 1)) == want[:1]
    new = shop_tables(spark)  # not cached by another test
    found = B.top_products(C.build_fact_from(new), categories=C.resolve_category(new["products"], new["category_translation"]))
    assert rows(found) == want
    # The products join what is left of the aggregate, not the lines below it.
    below = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [product_id", 1)[1]
    assert "Join LeftOuter, (product_id" not in below.split("Aggregate [product_id", 1)[0]


def test_orders_by_partition_are_replaced_on_a_rerun(spark, shop):
    path = scratch_path(spark, "orders")
    for _ in range(2):
        W.write_orders_partitioned(shop["order_headers"], path)
    orders = W.read_orders_partitioned(spark, path)
    assert {(r.order_id, r.purchase_year_month) for r in orders.collect()} == {("o1", "2018-01"), ("o2", "2018-01"), ("o5", "2018-13")}
    assert orders.count() == 3
    assert rows(K.partition_count(orders)) == [(2,)]
    assert rows(B.purchase_hour_histogram(orders, "2018-01", "2018-13")) == [(10, 1), (23, 1)]
    assert rows(B.purchase_hour_histogram(orders, "2018-02", "2018-12")) == []


def test_row_counts_and_reconciliation(spark, shop, fact):
    assert rows(K.row_counts({("raw", "orders"): shop["order_headers"], ("fact", "fact"): fact})) == [("fact", "fact", 6), ("raw", "orders", 6)]
    # The warehouse takes the status as it stands, so the padded one of February is missing there.
    gmv = B.monthly_gmv(fact).selectExpr("purchase_month", "gmv AS fact_gmv")
    warehouse = K.warehouse_monthly_gmv(shop["order_headers"], shop["order_items"])
    assert rows(K.reconcile(warehouse, gmv, "purchase_month", "warehouse_gmv", "fact_gmv")) == [
        ("2018-01", 300.0, 300.0, 0.0, "match"), ("2018-02", None, 25.0, None, "only_fact")]
    off = gmv.selectExpr("purchase_month", "fact_gmv + 1 AS fact_gmv").filter("purchase_month = '2018-01'")
    assert rows(K.reconcile(warehouse, off, "purchase_month", "warehouse_gmv", "fact_gmv")) == [("2018-01", 300.0, 301.0, -1.0, "mismatch")]
    assert rows(K.reconcile(warehouse, off, "purchase_month", "warehouse_gmv", "fact_gmv", 1.0))[0][-1] == "match"


def test_purchase_time_drops(shop):
    assert rows(C.purchase_time_drops(shop["order_headers"])) == [("invalid", 1)]


def test_review_coverage_and_sentiment_stats(shop):
    assert rows(review_text_coverage(review_sentiment_scores(shop["order_reviews"]))) == [(3, 4, 75.0)]
    found = product_sentiment_stats(product_sentiment_from(shop)).first().asDict()
    assert found["products"] == 2


def test_kpis_and_shares(spark, shop, fact):
    monthly, categories = B.monthly_gmv(fact), B.category_stats(fact)
    repeat = B.repeat_customers(shop["order_headers"], shop["customers"])
    assert S.kpi_summary(monthly, categories, repeat).first().asDict() == {
        "total_orders": 3, "total_gmv": 325.0, "top_category": "health_beauty", "top_category_revenue": 200.0,
        "repeat_rate_pct": 50.0, "repeat_customers": 1, "total_customers": 2}
    empty = S.kpi_summary(monthly.limit(0), categories.limit(0), repeat.limit(0)).first()
    assert (empty.total_orders, empty.total_gmv, empty.top_category, empty.total_customers) == (0, 0.0, "N/A", 0)
    assert rows(S.payment_share(B.payment_distribution(shop["order_payments"]))) == [
        ("boleto", 1, False, 25.0), ("credit_card", 2, False, 50.0), ("not_defined", 1, True, None), ("voucher", 1, False, 25.0)]
    assert rows(S.sales_trend(monthly, "2018-02")) == [("2018-02", 1, 25.0, 1)]
    assert rows(S.label_states(B.state_revenue(fact), {"SP": "São Paulo"})) == [
        ("RJ", 25.0, "RJ", "RJ - RJ"), ("SP", 300.0, "São Paulo", "SP - São Paulo")]


def test_delivery_insight(spark):
    table = spark.createDataFrame([("A", 10.0, 5.0), ("B", 11.5, 9.0), ("C", 3.0, 9.0)], "customer_state string, avg_delivery_days double, late_pct double")
    assert tuple(S.delivery_insight(table).first()) == (3, 8.2, "B", 9.0, 11.5)  # 24.5 / 3


@pytest.fixture(scope="module")
def docs(spark):
    """Two made-up documents and one with an empty list."""
    entry = "array<struct<rank:int,product_id:string,score:double>>"
    return spark.createDataFrame(
        [("u1", [(2, "p9", 0.2), (1, "p1", 0.9)], 2), ("u2", [(1, "p1", 0.6)], 1), ("u3", [], 0)],
        f"customer_unique_id string, recommendations {entry}, n_recommendations int")


def test_lookups(spark, shop, docs):
    categories = C.resolve_category(shop["products"], shop["category_translation"])
    assert rows(S.customer_recommendations(docs, "u1", categories)) == [(1, "p1", 0.9, "health_beauty"), (2, "p9", 0.2, "unknown")]
    assert rows(S.customer_recommendations(docs, "nobody", categories)) == []
    assert rows(S.most_recommended_products(docs, categories, 1)) == [("p1", "health_beauty", 2)]
    assert rows(S.recommendation_list_stats(docs)) == [(3, 1.0, 3)]
    assert rows(S.customers_for_product(docs, "p1")) == [("u1", 1, 0.9), ("u2", 1, 0.6)]
    assert rows(S.high_score_products(docs, 0.5)) == [("p1", 2, 0.75)]
    asked = spark.createDataFrame([("u1",), ("u1",), ("u3",), ("u4",), (None,)], "customer_unique_id string")
    found = {r[0]: (r.status, [tuple(e) for e in r.recommendations]) for r in S.published_lists(docs, asked, categories).collect()}
    assert found == {"u1": ("found", [(1, "p1", 0.9, "health_beauty"), (2, "p9", 0.2, "unknown")]),
                     "u3": ("empty", []), "u4": ("not_found", [])}


def test_serving_checks_name_each_fault(spark):
    root = scratch_path(spark, "serving")
    good = spark.createDataFrame([("p1", "toys", 0.5, 3)], "product_id string, category string, sentiment_score double, review_count int")
    W.publish_tables(spark, {"product_sentiment": (good.replace(0.5, 1.5), ["product_id"]), "top_products": (good, ["product_id"])}, root)
    found = {r.table_name: tuple(r)[1:] for r in K.check_serving_tables(spark, root).collect()}
    assert found["product_sentiment"] == (1, [], 1, False)
    assert found["top_products"] == (1, ["items_sold", "revenue"], 0, False)
    assert found["monthly_gmv"][0] == 0 and not found["monthly_gmv"][3]
    assert rows(W.publish_tables(spark, {"product_sentiment": (good, ["product_id"])}, root)) == [("product_sentiment", 1)]
    assert {r.table_name for r in K.check_serving_tables(spark, root).filter("ok").collect()} == {"product_sentiment"}


def test_snapshots_of_lines_and_of_arrays(spark):
    root = scratch_path(spark, "snapshot").removeprefix("file:")
    table = spark.createDataFrame([("b", 2, dt.date(2020, 1, 2)), ("a", 1, None)], "k string, v int, d date")
    assert rows(W.export_snapshot(spark, {"t": (table, ["k"])}, root)) == [("t", 2)]
    assert rows(W.read_snapshot(spark, f"{root}/t", table.schema)) == rows(table)
    with open(f"{root}/t/whole.json", "w") as file:
        file.write('[\n{"k": "c", "v": 3},\n{"k": "d", "v": 4}\n]')
    assert [r[0] for r in rows(W.read_snapshot(spark, f"{root}/t", table.schema))] == ["a", "b", "c", "d"]


def test_metrics_are_replaced(spark):
    path = scratch_path(spark, "metrics")
    for value in (1.0, 2.0):
        W.write_metrics(spark.createDataFrame([("m", "hits", value)], "model string, metric string, value double"), None, path)
    assert rows(spark.read.parquet(f"{path}/metrics")) == [("m", "hits", 2.0)]
