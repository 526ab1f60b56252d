"""Business reports over the raw tables and the curated fact.

"Delivered" means order_status equal to 'delivered' after stripping. Money is
summed as DECIMAL and reported rounded half-up to 2 places; percentages to 2,
days to 1. Every top-N breaks ties on its key, ascending.

All aggregations are plain groupBy/agg, so Spark combines partial aggregates
map-side before the shuffle; a hot key (one best-selling product, one large
state) therefore costs one partial row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import mean, money_ratio, ratio, round_half_up
from feira.functions.parse import integer, money, strip_to_null, strip_ws, timestamp
from feira.operators.clean import (
    clean_items,
    clean_orders,
    delivered,
    distinct_customers,
    resolve_category,
    valid_reviews,
    by_order,
)


def _top(df: DataFrame, top_n: int | None, *order) -> DataFrame:
    return df if top_n is None else df.orderBy(*order).limit(top_n)


def revenue_by_product(items_raw: DataFrame, top_n: int | None = None) -> DataFrame:
    """Line revenue and line count per product over clean lines of every status (and unknown orders)."""
    agg = clean_items(items_raw).groupBy("product_id").agg(
        F.sum("line_revenue").alias("rev"), F.count(F.lit(1)).alias("lines")
    )
    agg = _top(agg, top_n, F.desc_nulls_last("rev"), "product_id")
    return agg.select("product_id", round_half_up("rev", 2).alias("revenue"), "lines")


def orders_by_month(orders_raw: DataFrame) -> DataFrame:
    """Delivered orders per purchase month, whether or not they have lines."""
    return (
        clean_orders(orders_raw)
        .filter(F.col("order_status") == "delivered")
        .groupBy("purchase_month")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def payment_totals(payments_raw: DataFrame) -> DataFrame:
    """Count, total and mean of valid non-negative payment values per type ('unknown' for a missing type)."""
    p = payments_raw.dropDuplicates(["order_id", "payment_sequential"]).select(
        F.coalesce(strip_to_null("payment_type"), F.lit("unknown")).alias("payment_type"),
        money("payment_value").alias("value"),
    ).filter(F.col("value") >= 0)
    agg = p.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payments"), F.sum("value").alias("total"))
    return agg.select(
        "payment_type",
        "payments",
        round_half_up("total", 2).alias("total_value"),
        money_ratio("total", "payments").alias("avg_value"),
    )


def monthly_gmv(fact: DataFrame) -> DataFrame:
    """Per purchase month of delivered lines: distinct orders, GMV, lines and mean paid value per line."""
    return (
        delivered(fact)
        .groupBy("purchase_month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            round_half_up(F.sum("line_revenue"), 2).alias("gmv"),
            F.count(F.lit(1)).alias("items"),
            round_half_up(mean("order_value", 2), 2).alias("avg_paid_per_line"),
        )
    )


def category_revenue(fact: DataFrame, top_n: int | None = 15) -> DataFrame:
    """Top categories of delivered lines that have a product row: lines, revenue, mean item price."""
    agg = (
        delivered(fact)
        .filter("has_product")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("items_sold"), F.sum("line_revenue").alias("rev"), mean("price", 2).alias("p"))
    )
    agg = _top(agg, top_n, F.desc_nulls_last("rev"), "category")
    return agg.select(
        "category", "items_sold", round_half_up("rev", 2).alias("revenue"), round_half_up("p", 2).alias("avg_item_price")
    )


def category_stats(fact: DataFrame, top_n: int | None = None, fill: float | None = None) -> DataFrame:
    """Per category of delivered lines: lines, revenue and mean order review score over lines."""
    agg = (
        delivered(fact)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("items_sold"),
            F.sum("line_revenue").alias("rev"),
            mean(F.col("avg_review_score").cast("decimal(12,2)"), 2).alias("r"),
        )
    )
    agg = _top(agg, top_n, F.desc_nulls_last("rev"), "category")
    review = round_half_up("r", 2)
    if fill is not None:
        review = F.coalesce(review, F.lit(float(fill)))
    return agg.select("category", "items_sold", round_half_up("rev", 2).alias("revenue"), review.alias("avg_review"))


def state_revenue(fact: DataFrame, top_n: int | None = None) -> DataFrame:
    """Per customer state of delivered lines: distinct orders, revenue, revenue per order and per line."""
    agg = (
        delivered(fact)
        .groupBy("customer_state")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("line_revenue").alias("rev"),
            mean("line_revenue", 2).alias("per_line"),
        )
    )
    agg = _top(agg, top_n, F.desc_nulls_last("rev"), "customer_state")
    return agg.select(
        "customer_state",
        "orders",
        round_half_up("rev", 2).alias("revenue"),
        money_ratio("rev", "orders").alias("avg_order_value"),
        round_half_up("per_line", 2).alias("avg_line_revenue"),
    )


def payment_distribution(payments_raw: DataFrame) -> DataFrame:
    """Per stripped payment type over all distinct payment rows: transactions, total, mean value, mean instalments."""
    p = payments_raw.dropDuplicates(["order_id", "payment_sequential"]).select(
        strip_to_null("payment_type").alias("payment_type"),
        money("payment_value").alias("value"),
        integer("payment_installments").alias("inst"),
    )
    return p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        round_half_up(F.sum("value"), 2).alias("total_value"),
        round_half_up(mean("value", 2), 2).alias("avg_value"),
        round_half_up(mean(F.col("inst").cast("decimal(12,0)"), 2), 2).alias("avg_installments"),
    )


def revenue_by_payment_type(fact: DataFrame) -> DataFrame:
    """Per first-payment type over fact lines of every status: distinct orders, revenue, mean paid per line."""
    return fact.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        round_half_up(F.sum("line_revenue"), 2).alias("revenue"),
        round_half_up(mean("order_value", 2), 2).alias("avg_paid_per_line"),
    )


def _late_rank(df: DataFrame, top_n: int | None, state_col: str = "customer_state") -> DataFrame:
    return _top(df, top_n, F.desc_nulls_last("late_pct"), F.asc_nulls_first(state_col))


def delivery_performance(
    orders_raw: DataFrame, customers_raw: DataFrame, min_orders: int = 500, top_n: int | None = 12
) -> DataFrame:
    """Order grain, per state: delivered orders with a delivery date, mean days, late orders, late percentage."""
    o = clean_orders(orders_raw, by_customer=True).filter(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )
    j = o.join(distinct_customers(customers_raw), "customer_id", "inner")
    agg = j.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        mean(F.col("delivery_days").cast("decimal(12,0)"), 1).alias("d"),
        F.sum("is_late").cast("bigint").alias("late_orders"),
    )
    agg = agg.filter(F.col("delivered_orders") > min_orders).select(
        "customer_state",
        "delivered_orders",
        round_half_up("d", 1).alias("avg_delivery_days"),
        "late_orders",
        ratio("late_orders", "delivered_orders", 2, 100).alias("late_pct"),
    )
    return _late_rank(agg, top_n)


def elapsed_days(purchase: str, delivered_at: str):
    """Whole 24-hour periods between two zoneless timestamps, floored."""
    secs = F.expr(f"timestampdiff(SECOND, `{purchase}`, `{delivered_at}`)")
    return F.floor(secs / F.lit(86400)).cast("int")


def delivery_performance_by_line(
    fact: DataFrame, min_orders: int = 500, day_mode: str = "calendar", top_n: int | None = None
) -> DataFrame:
    """Line grain, per state: distinct orders, mean days over lines, late lines per distinct order (may pass 100%).

    day_mode 'elapsed' needs a fact built with timestamps (build_fact(..., with_timestamps=True)).
    """
    f = delivered(fact).filter(F.col("delivery_days").isNotNull())
    if day_mode == "elapsed":
        f = f.withColumn("delivery_days", elapsed_days("order_purchase_timestamp", "order_delivered_customer_date"))
    elif day_mode != "calendar":
        raise ValueError(f"day_mode must be 'calendar' or 'elapsed', not {day_mode!r}")
    agg = f.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        mean(F.col("delivery_days").cast("decimal(12,0)"), 1).alias("d"),
        F.sum("is_late").alias("late_lines"),
    )
    agg = agg.filter(F.col("orders") > min_orders).select(
        "customer_state",
        "orders",
        round_half_up("d", 1).alias("avg_delivery_days"),
        ratio("late_lines", "orders", 2, 100).alias("late_pct"),
    )
    return _late_rank(agg, top_n)


def repeat_customers(orders_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """One row: people with a delivered order, people with more than one, and the repeat rate."""
    o = clean_orders(orders_raw, by_customer=True).filter(F.col("order_status") == "delivered").select("order_id", "customer_id")
    per_person = (
        o.join(distinct_customers(customers_raw), "customer_id", "inner")
        .groupBy("customer_unique_id")
        .agg(F.count("order_id").alias("n"))  # clean orders are distinct
    )
    one = per_person.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("n") > 1).alias("repeat_customers"),
    )
    return one.select(
        "total_customers",
        "repeat_customers",
        F.coalesce(ratio("repeat_customers", "total_customers", 2, 100), F.lit(0.0)).alias("repeat_rate_pct"),
    )


def review_distribution(reviews_raw: DataFrame) -> DataFrame:
    """Reviews and share of all counted reviews per valid score."""
    counts = (
        valid_reviews(reviews_raw)
        .filter(F.col("score").isNotNull())
        .groupBy(F.col("score").alias("review_score"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    # At most five rows remain, so the whole-table window is tiny.
    total = F.sum("reviews").over(Window.partitionBy())
    return counts.select("review_score", "reviews", ratio("reviews", total, 2, 100).alias("pct"))


def category_review_scores(
    items_raw: DataFrame,
    products_raw: DataFrame,
    translation_raw: DataFrame,
    reviews_raw: DataFrame,
    min_items: int = 300,
    top_n: int | None = 15,
) -> DataFrame:
    """Mean review score over every (line, review) pair of any status, per category.

    Each line pairs with every valid review of its order. Instead of emitting
    the pairs, reviews are pre-aggregated per order (count and score sum), so a
    line carries its pair count and score total: same figures, no fan-out.
    """
    per_order = (
        valid_reviews(by_order(reviews_raw))
        .filter(F.col("score").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"))
    )
    lines = by_order(items_raw).dropDuplicates(["order_id", "order_item_id"]).select("order_id", "product_id")
    cats = resolve_category(products_raw, translation_raw).select("product_id", "category")
    j = lines.join(per_order, "order_id", "inner").join(cats, "product_id", "inner")
    agg = j.groupBy("category").agg(F.sum("n").alias("items_reviewed"), F.sum("s").alias("s"))
    agg = agg.filter(F.col("items_reviewed") > min_items).select(
        "category",
        money_ratio(F.col("s").cast("decimal(20,0)"), "items_reviewed").alias("avg_score"),
        F.col("items_reviewed").cast("bigint").alias("items_reviewed"),
    )
    return _top(agg, top_n, F.desc_nulls_last("avg_score"), "category")


def top_categories_per_month(fact: DataFrame, n: int = 5, limit: int | None = 60) -> DataFrame:
    """For each month, the n categories of delivered lines with the most revenue; first `limit` rows by month, rank."""
    per = (
        delivered(fact)
        .filter("has_product")
        .groupBy("purchase_month", "category")
        .agg(F.sum("line_revenue").alias("rev"))
    )
    # Per month there is one row per category, so each window partition is small.
    w = Window.partitionBy("purchase_month").orderBy(F.desc_nulls_last("rev"), "category")
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    ranked = _top(ranked, limit, "purchase_month", "rank")
    return ranked.select("purchase_month", "category", round_half_up("rev", 2).alias("revenue"), "rank")


def purchase_hour_histogram(orders_partitioned: DataFrame, start: str = "2017-01", end: str = "2018-08") -> DataFrame:
    """Delivered orders per purchase hour, months start..end inclusive (text compare on the partition column)."""
    rows = orders_partitioned.filter(F.col("purchase_year_month").between(start, end))
    ts = timestamp("order_purchase_timestamp")
    return (
        rows.select(F.hour(ts).alias("purchase_hour"))
        .filter(F.col("purchase_hour").isNotNull())
        .groupBy("purchase_hour")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def review_by_lateness(fact: DataFrame) -> DataFrame:
    """Mean order review score of late against on-time fact lines, any status."""
    f = fact.filter(F.col("avg_review_score").isNotNull() & F.col("delivery_days").isNotNull())
    return f.groupBy(F.when(F.col("is_late") == 1, "late").otherwise("on_time").alias("delivery")).agg(
        F.count(F.lit(1)).alias("items"),
        round_half_up(mean(F.col("avg_review_score").cast("decimal(12,2)"), 2), 2).alias("avg_review_score"),
    )


def top_products(fact: DataFrame, top_n: int | None = 100, categories: DataFrame | None = None) -> DataFrame:
    """Products with the most delivered revenue, with category, lines and revenue.

    For a fact that isn't stored, pass `categories` (product_id, category; one row per product):
    they join only the products that remain, so the fact's own join by product falls away and
    lines are added up before the shuffle, also those of a product that sells far more than others.
    """
    category = F.min("category") if categories is None else F.lit(None).cast("string")
    agg = delivered(fact).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items_sold"), F.sum("line_revenue").alias("rev"), category.alias("category")
    )
    agg = _top(agg, top_n, F.desc_nulls_last("rev"), "product_id")
    if categories is not None:
        agg = agg.drop("category").join(categories.select("product_id", "category"), "product_id", "left").withColumn(
            "category", F.coalesce("category", F.lit("unknown")))
    return agg.select("product_id", "category", "items_sold", round_half_up("rev", 2).alias("revenue"))
