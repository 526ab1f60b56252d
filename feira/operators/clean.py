"""Cleaning of the raw tables and the curated order-line fact.

Raw rows may repeat exactly; the tables promise that rows equal in their key
columns are copies, so de-duplication is done on the key. Order-keyed tables
are hash-partitioned on order_id once, so their de-duplication, the per-order
rollups and the joins of the fact all reuse that single exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feira.functions.numeric import mean, round_half_up
from feira.functions.parse import integer, money, strip_to_null, strip_ws, timestamp, MONEY_TYPE

ORDER_TS_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def by_order(df: DataFrame) -> DataFrame:
    """Hash-partition an order-keyed table on order_id (one exchange reused downstream)."""
    return df.repartition("order_id")


def distinct_orders(orders_raw: DataFrame) -> DataFrame:
    return orders_raw.dropDuplicates(["order_id"])


def _purchase_time_flaw() -> Column:
    """'missing' (NULL, empty, '\\N') or 'invalid' for a raw purchase time that orders are dropped for, else NULL."""
    text = F.col("order_purchase_timestamp")
    missing = text.isNull() | (strip_ws(text) == "") | (text == "\\N")
    return F.when(missing, "missing").when(timestamp(text).isNull(), "invalid")


def clean_orders(orders_raw: DataFrame, dropped: Observation | None = None, by_customer: bool = False) -> DataFrame:
    """Typed orders with a valid purchase time.

    Timestamps must be exactly 'yyyy-MM-dd HH:mm:ss' and name a real instant;
    status loses surrounding white space; adds purchase_year, purchase_month,
    calendar delivery_days and is_late (1 only when delivered after estimate).
    With `dropped`, the job that uses the result also counts the orders dropped for a
    missing and for an invalid purchase time. With `by_customer`, orders are dealt by
    customer_id, which copies share, so that a join with customers needs no other exchange.
    """
    o = orders_raw.repartition("customer_id").dropDuplicates(["customer_id", "order_id"]) if by_customer else distinct_orders(orders_raw)
    if dropped is not None:
        o = o.observe(dropped, *[F.count_if(_purchase_time_flaw() == flaw).alias(flaw) for flaw in ("missing", "invalid")])
    o = o.select(
        "order_id",
        "customer_id",
        strip_ws("order_status").alias("order_status"),
        *[timestamp(c).alias(c) for c in ORDER_TS_COLUMNS],
    )
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    return (
        o.filter(purchase.isNotNull())
        .withColumns(
            {
                "purchase_year": F.year(purchase),
                "purchase_month": F.date_format(purchase, "yyyy-MM"),
                "delivery_days": F.datediff(F.to_date(delivered), F.to_date(purchase)),
                "is_late": F.when(delivered > F.col("order_estimated_delivery_date"), 1).otherwise(0),
            }
        )
    )


def purchase_time_drops(orders_raw: DataFrame) -> DataFrame:
    """Rows clean_orders drops, per reason: 'missing' (NULL, empty, '\\N') or 'invalid' purchase time."""
    flaws = distinct_orders(orders_raw).select(_purchase_time_flaw().alias("reason")).filter("reason IS NOT NULL")
    return flaws.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def clean_items(items_raw: DataFrame, drop_nonpositive: bool = True) -> DataFrame:
    """Typed order lines with a valid price (above 0 unless drop_nonpositive is False) and line_revenue."""
    i = items_raw.dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id",
        integer("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        timestamp("shipping_limit_date").alias("shipping_limit_date"),
        money("price").alias("price"),
        money("freight_value").alias("freight_value"),
    )
    keep = F.col("price").isNotNull()
    if drop_nonpositive:
        keep = keep & (F.col("price") > 0)
    return i.filter(keep).withColumn(
        "line_revenue", (F.col("price") + F.col("freight_value")).cast(MONEY_TYPE)
    )


def clean_translation(translation_raw: DataFrame) -> DataFrame:
    """Stripped Portuguese -> English category names, one row per stripped Portuguese name."""
    t = translation_raw.select(
        strip_to_null("product_category_name").alias("pt_name"),
        strip_to_null("product_category_name_english").alias("en_name"),
    ).filter("pt_name IS NOT NULL")
    return t.groupBy("pt_name").agg(F.min("en_name").alias("en_name"))


def resolve_category(products_raw: DataFrame, translation_raw: DataFrame) -> DataFrame:
    """One row per product: stripped Portuguese name, English category (fallbacks: Portuguese, 'unknown'), weight."""
    p = products_raw.dropDuplicates(["product_id"]).select(
        "product_id",
        strip_to_null("product_category_name").alias("product_category_name"),
        integer("product_weight_g").alias("product_weight_g"),
    )
    # The translation is a fixed catalogue of category names (tens of rows), so it is broadcast.
    t = F.broadcast(clean_translation(translation_raw))
    return p.join(t, p.product_category_name == t.pt_name, "left").select(
        "product_id",
        "product_category_name",
        F.coalesce("en_name", "product_category_name", F.lit("unknown")).alias("category"),
        "product_weight_g",
    )


def valid_reviews(reviews_raw: DataFrame) -> DataFrame:
    """Distinct review rows (order_id, review_id) with the score parsed (1 to 5, else NULL)."""
    r = reviews_raw.dropDuplicates(["order_id", "review_id"])
    score = integer("review_score")
    return r.withColumn("score", F.when(score.between(1, 5), score))


def order_review_rollup(reviews_raw: DataFrame) -> DataFrame:
    """Per order: mean valid review score (2 places) and the number of distinct reviews."""
    r = valid_reviews(by_order(reviews_raw))
    return r.groupBy("order_id").agg(
        round_half_up(mean("score", 2), 2).alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_count"),
    )


def order_payment_rollup(payments_raw: DataFrame) -> DataFrame:
    """Per order: total of valid payment values, type of the first payment, largest instalment count."""
    p = by_order(payments_raw).dropDuplicates(["order_id", "payment_sequential"]).select(
        "order_id",
        integer("payment_sequential").alias("seq"),
        strip_to_null("payment_type").alias("payment_type"),
        integer("payment_installments").alias("installments"),
        money("payment_value").alias("value"),
    )
    return p.groupBy("order_id").agg(
        F.sum("value").cast(MONEY_TYPE).alias("order_value"),
        F.min_by("payment_type", "seq").alias("payment_type"),
        F.max("installments").alias("installments"),
    )


def distinct_customers(customers_raw: DataFrame) -> DataFrame:
    return customers_raw.dropDuplicates(["customer_id"]).select(
        "customer_id", "customer_unique_id", "customer_state"
    )


FACT_COLUMNS = [
    "order_id", "order_item_id", "customer_unique_id", "customer_state", "product_id", "category",
    "has_product", "seller_id", "price", "freight_value", "line_revenue", "order_value", "payment_type",
    "avg_review_score", "order_status", "purchase_month", "delivery_days", "is_late",
]


def build_fact(
    items_raw: DataFrame,
    orders_raw: DataFrame,
    customers_raw: DataFrame,
    products_raw: DataFrame,
    translation_raw: DataFrame,
    reviews_raw: DataFrame,
    payments_raw: DataFrame,
    with_timestamps: bool = False,
) -> DataFrame:
    """Curated order-line fact: one row per clean line whose order is a clean order.

    Reviews and payments are rolled up to one row per order before joining, so
    no join multiplies lines. Every status is kept. Items, orders and both
    rollups share one hash partitioning on order_id; customers and products
    join on their own keys (Spark broadcasts them only when its size estimate
    allows, adaptive execution splits a hot product's partition).
    """
    items = clean_items(by_order(items_raw))
    orders = clean_orders(by_order(orders_raw))
    ts_cols = ["order_purchase_timestamp", "order_delivered_customer_date"] if with_timestamps else []
    o = orders.select(
        "order_id", "customer_id", "order_status", "purchase_month", "delivery_days", "is_late", *ts_cols
    )
    cats = resolve_category(products_raw, translation_raw).select(
        "product_id", "category", F.lit(True).alias("has_product")
    )
    fact = (
        items.join(o, "order_id", "inner")
        .join(order_review_rollup(reviews_raw).select("order_id", "avg_review_score"), "order_id", "left")
        .join(order_payment_rollup(payments_raw).select("order_id", "order_value", "payment_type"), "order_id", "left")
        .join(distinct_customers(customers_raw), "customer_id", "left")
        .join(cats, "product_id", "left")
        .withColumns(
            {
                "category": F.coalesce("category", F.lit("unknown")),
                "has_product": F.coalesce("has_product", F.lit(False)),
            }
        )
    )
    return fact.select(*FACT_COLUMNS, *ts_cols)


def build_fact_from(tables, with_timestamps: bool = False) -> DataFrame:
    """build_fact over a Marketplace-like accessor (anything indexable by table name)."""
    return build_fact(
        tables["order_items"],
        tables["order_headers"],
        tables["customers"],
        tables["products"],
        tables["category_translation"],
        tables["order_reviews"],
        tables["order_payments"],
        with_timestamps=with_timestamps,
    )


def delivered(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_status") == "delivered")


def interactions(fact: DataFrame) -> DataFrame:
    """Delivered fact lines of known people: the input of every recommender."""
    return delivered(fact).filter(F.col("customer_unique_id").isNotNull())
