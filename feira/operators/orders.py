"""Reports on whole orders: payment reconciliation, stage times, returning customers and shared baskets."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import ratio
from feira.functions.parse import MONEY_TYPE, money
from feira.operators.clean import by_order, clean_orders, delivered, distinct_customers, distinct_orders

# The stages of a delivery, each between two of an order's times.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "total": ("order_purchase_timestamp", "order_delivered_customer_date"),
}


def order_payment_reconciliation(
    orders_raw: DataFrame, items_raw: DataFrame, payments_raw: DataFrame, tolerance: float = 0
) -> DataFrame:
    """Per order found in any of the tables: what its lines cost, what was paid, and a verdict.

    The verdict is the first that applies of no_order, no_lines, no_payment, invalid_amount,
    balanced (within `tolerance`), underpaid and overpaid. Unreadable amounts are left out of the sums.
    """
    lines = by_order(items_raw).dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id", money("price").alias("price"), money("freight_value").alias("freight"))
    price, freight = F.sum("price"), F.sum("freight")
    due = lines.groupBy("order_id").agg(
        F.coalesce(price + freight, price, freight).cast(MONEY_TYPE).alias("due"),
        F.max(F.col("price").isNull() | F.col("freight").isNull()).alias("bad_line"),
    )
    payments = by_order(payments_raw).dropDuplicates(["order_id", "payment_sequential"]).select(
        "order_id", money("payment_value").alias("value"))
    paid = payments.groupBy("order_id").agg(
        F.sum("value").cast(MONEY_TYPE).alias("paid"), F.max(F.col("value").isNull()).alias("bad_payment"))
    known = distinct_orders(orders_raw).select("order_id", F.lit(True).alias("known"))
    found = known.unionByName(due, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True)
    orders = found.groupBy("order_id").agg(
        *[F.max(c).alias(c) for c in ("known", "due", "bad_line", "paid", "bad_payment")]
    ).withColumn("difference", (F.col("paid") - F.col("due")).cast(MONEY_TYPE))
    verdict = (
        F.when(F.col("known").isNull(), "no_order")
        .when(F.col("bad_line").isNull(), "no_lines")
        .when(F.col("bad_payment").isNull(), "no_payment")
        .when(F.col("bad_line") | F.col("bad_payment"), "invalid_amount")
        .when(F.abs("difference") <= F.lit(Decimal(str(tolerance))), "balanced")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return orders.select("order_id", "due", "paid", "difference", verdict.alias("verdict"))


def fulfilment_stage_times(orders_raw: DataFrame) -> DataFrame:
    """Per purchase month and stage of delivered orders: orders with both times, median and 90th percentile in hours.

    Percentiles are durations that occurred. A group's distinct durations, in seconds, are counted
    in each task before they meet, so memory follows how many different durations there are.
    """
    stages = F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.timestamp_diff("SECOND", F.col(start), F.col(end)).alias("seconds"))
        for stage, (start, end) in STAGES.items()
    ])
    times = clean_orders(orders_raw).filter(F.col("order_status") == "delivered").select("purchase_month", F.inline(stages))
    percentile = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY seconds)") / 3600
    return times.filter("seconds IS NOT NULL").groupBy("purchase_month", "stage").agg(
        F.count(F.lit(1)).alias("orders"), percentile(0.5).alias("median_hours"), percentile(0.9).alias("p90_hours")
    )


def customer_cohorts(orders_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Of the people who first bought in a month: how many bought in each later month, and their share."""
    orders = clean_orders(orders_raw).filter(F.col("order_status") == "delivered").select("customer_id", "purchase_month")
    people = orders.join(distinct_customers(customers_raw), "customer_id").groupBy("customer_unique_id").agg(
        F.min("purchase_month").alias("cohort_month"), F.collect_set("purchase_month").alias("months"))
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    active = people.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", (number("month") - number("cohort_month")).alias("months_later")
    ).agg(F.count(F.lit(1)).alias("customers"))
    # One row per pair of months by now; everyone in a cohort bought in its first month.
    everyone = F.max("customers").over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", "months_later", "customers", ratio("customers", everyone, 2, scale=100).alias("retention_pct")
    )


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Per ordered pair of products that share a delivered order: shared orders, confidence and lift.

    Equal baskets are counted before pairs are made of them, so a basket that many customers
    buy yields its pairs once.
    """
    baskets = delivered(fact).groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    baskets = baskets.groupBy("products").agg(F.count(F.lit(1)).alias("orders"))
    held = baskets.select(F.explode("products").alias("product_id"), "orders").groupBy("product_id").agg(
        F.sum("orders").alias("held"))
    firsts = baskets.filter(F.size("products") > 1).select("products", "orders", F.posexplode("products").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b"), "orders")
    pairs = pairs.groupBy("a", "b").agg(F.sum("orders").alias("orders"))
    pairs = pairs.join(held.select(F.col("product_id").alias("a"), F.col("held").alias("with_a")), "a").join(
        held.select(F.col("product_id").alias("b"), F.col("held").alias("with_b")), "b")
    total = baskets.agg(F.sum("orders")).scalar()
    lift = F.col("orders").cast("double") * total / (F.col("with_a").cast("double") * F.col("with_b"))
    direction = lambda one, other: F.struct(
        F.col(one).alias("product_id"), F.col(other).alias("other_product_id"), F.col("orders"),
        (F.col("orders") / F.col(f"with_{one}")).alias("confidence"), F.col("lift"))
    return pairs.withColumn("lift", lift).select(F.inline(F.array(direction("a", "b"), direction("b", "a"))))
