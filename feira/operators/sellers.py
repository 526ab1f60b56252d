"""The seller side of delivered lines: figures per seller and trade between states.

Lines are first added up per seller and order, across all tasks, so a seller with a large
share of all lines costs one row per order afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.numeric import mean, ratio, round_half_up
from feira.operators.clean import delivered


def seller_states(sellers_raw: DataFrame) -> DataFrame:
    return sellers_raw.dropDuplicates(["seller_id"]).select("seller_id", "seller_state")


def seller_performance(fact: DataFrame, sellers_raw: DataFrame) -> DataFrame:
    """Per seller of delivered lines: state, lines, revenue, share of late orders and mean review score.

    Lateness and reviews count each of the seller's orders once. An order with several
    sellers counts for each of them.
    """
    orders = delivered(fact).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_revenue").alias("revenue"),
        F.max("is_late").alias("late"),
        F.max("delivery_days").alias("days"),
        F.max("avg_review_score").alias("review"),
    )
    sellers = orders.groupBy("seller_id").agg(
        F.sum("lines").alias("delivered_lines"),
        round_half_up(F.sum("revenue"), 2).alias("revenue"),
        ratio(F.count_if(F.col("late") == 1), F.count("days"), 2, scale=100).alias("late_pct"),
        mean("review", 2).alias("avg_review_score"),
    )
    return sellers.join(seller_states(sellers_raw), "seller_id", "left").select(
        "seller_id", "seller_state", "delivered_lines", "revenue", "late_pct", "avg_review_score"
    )


def customer_state_mix(fact: DataFrame, sellers_raw: DataFrame) -> DataFrame:
    """Delivered orders and revenue per pair of customer state and seller state; unknown states form a NULL group."""
    orders = delivered(fact).groupBy("seller_id", "order_id", "customer_state").agg(F.sum("line_revenue").alias("revenue"))
    return (
        orders.join(seller_states(sellers_raw), "seller_id", "left")
        .groupBy("customer_state", "seller_state")
        .agg(F.count_distinct("order_id").alias("orders"), round_half_up(F.sum("revenue"), 2).alias("revenue"))
    )
