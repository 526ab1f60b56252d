"""Seller, order and place reports on the four-order shop and small made-up tables, with figures worked by hand."""

import math

import pytest

from feira.operators.clean import build_fact_from
from feira.operators.orders import (
    customer_cohorts, fulfilment_stage_times, order_payment_reconciliation, products_bought_together)
from feira.operators.places import delivery_by_distance, zip_locations
from feira.operators.sellers import customer_state_mix, seller_performance
from feira.sources.tables import schema_ddl
from tests.shop import shop_tables


@pytest.fixture(scope="module")
def shop(spark):
    return shop_tables(spark)


@pytest.fixture(scope="module")
def sellers(spark):
    return spark.createDataFrame([("s1", " 1000", "sp", "SP"), ("s7", "20000", "rj", "RJ")], schema_ddl("sellers"))


@pytest.fixture(scope="module")
def points(spark):
    rows = [("1000", "0", "0"), ("01000", "0", "0"), ("01000 ", "0.0", "10"), ("01000", "9", "20"), ("01000", "95", "0"),
            ("20000", "0", "10"), ("3", "1,5", "2"), ("123456", "-1.5", "2")]
    return spark.createDataFrame([(*r, None, None) for r in rows], schema_ddl("geolocation"))


def rows(df, *keys):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_seller_performance_counts_each_order_once(shop, sellers):
    # Orders o1 (late, score 2), o2 (4.5) and o3 (5, no delivery date): 1 late of 2 dated, mean 11.5 / 3.
    assert rows(seller_performance(build_fact_from(shop), sellers)) == [("s1", "SP", 5, 325.0, 50.0, 3.83)]


def test_seller_without_a_row_stays(shop, sellers):
    unknown = sellers.filter("seller_id = 's7'")
    assert rows(seller_performance(build_fact_from(shop), unknown))[0][:3] == ("s1", None, 5)
    assert rows(customer_state_mix(build_fact_from(shop), unknown)) == [("RJ", None, 1, 25.0), ("SP", None, 2, 300.0)]


def test_state_pairs(shop, sellers):
    assert rows(customer_state_mix(build_fact_from(shop), sellers)) == [("RJ", "SP", 1, 25.0), ("SP", "SP", 2, 300.0)]


def test_zip_locations_take_medians_of_distinct_points(points):
    assert rows(zip_locations(points)) == [
        ("00003", None, None, 0), ("01000", 0.0, 10.0, 3), ("123456", -1.5, 2.0, 1), ("20000", 0.0, 10.0, 1)]


def test_distance_bands(spark, shop, sellers):
    # A quarter of the equator lies between the two prefixes.
    places = spark.createDataFrame([("1000", "0", "0", None, None), ("20000", "0", "90", None, None)], schema_ddl("geolocation"))
    fact = build_fact_from(shop)
    args = (shop["order_headers"], shop["customers"])
    assert rows(delivery_by_distance(fact, *args, sellers, places)) == [(0, 4, 7.5, 3.5, 75.0)]
    far = sellers.replace({" 1000": "20000"}, subset=["seller_zip_code_prefix"])
    quarter = int(math.pi / 2 * 6371 // 250 * 250)
    assert rows(delivery_by_distance(fact, *args, far, places)) == [(quarter, 4, 7.5, 3.5, 75.0)]
    assert rows(delivery_by_distance(fact, *args, sellers.limit(0), places)) == [(None, 4, 7.5, 3.5, 75.0)]


def test_reconciliation_names_the_first_fault(spark):
    orders = spark.createDataFrame([(o,) + (None,) * 7 for o in "abcdefg"], schema_ddl("order_headers"))
    item = lambda o, price, freight: (o, "1", "p", "s", None, price, freight)
    items = spark.createDataFrame(
        [item("a", "10.00", "1.00"), item("a", "10.00", "1.00"), item("b", "10.00", "1.00"), item("c", "10.00", "1.00"),
         item("d", "10,00", "1.00"), item("e", "10.00", "1.00"), item("x", "1.00", "0")], schema_ddl("order_items"))
    pay = lambda o, value: (o, "1", "boleto", "1", value)
    payments = spark.createDataFrame(
        [pay("a", "11.00"), pay("b", "10.00"), pay("c", "12.00"), pay("d", "11.00"), pay("f", "5.00")], schema_ddl("order_payments"))
    verdicts = {r["order_id"]: (r["due"] and float(r["due"]), r["difference"] and float(r["difference"]), r["verdict"])
                for r in order_payment_reconciliation(orders, items, payments).collect()}
    assert {o: v[2] for o, v in verdicts.items()} == {
        "a": "balanced", "b": "underpaid", "c": "overpaid", "d": "invalid_amount", "e": "no_payment", "f": "no_lines",
        "g": "no_lines", "x": "no_order"}
    assert verdicts["b"][:2] == (11.0, -1.0) and verdicts["d"][:2] == (1.0, 10.0)
    near = order_payment_reconciliation(orders, items, payments, tolerance=1).filter("verdict = 'balanced'")
    assert {r["order_id"] for r in near.collect()} == {"a", "b", "c"}


def test_stage_times_are_durations_that_occurred(spark):
    at = lambda hour: f"2018-01-01 {hour:02d}:00:00"
    orders = spark.createDataFrame(
        [("a", "c", "delivered", at(0), at(1), at(3), at(9), None), ("b", "c", "delivered", at(0), at(2), None, at(5), None),
         ("d", "c", "canceled", at(0), at(9), None, None, None)], schema_ddl("order_headers"))
    assert rows(fulfilment_stage_times(orders)) == [
        ("2018-01", "approval", 2, 1.0, 2.0), ("2018-01", "handling", 1, 2.0, 2.0), ("2018-01", "total", 2, 5.0, 9.0),
        ("2018-01", "transit", 1, 6.0, 6.0)]


def test_cohorts(shop):
    assert rows(customer_cohorts(shop["order_headers"], shop["customers"])) == [("2018-01", 0, 2, 100.0), ("2018-01", 1, 1, 50.0)]


def test_products_bought_together(shop):
    # Baskets: {p1, p2}, {p1}, {p3}.
    assert rows(products_bought_together(build_fact_from(shop))) == [("p1", "p2", 1, 0.5, 1.5), ("p2", "p1", 1, 1.0, 1.5)]
