"""Validation jobs: row counts per layer, partition counts, reconciliation, leakage and serving-table checks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.parse import money, strip_ws
from feira.functions.numeric import round_half_up


def row_counts(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per (layer, table_name) with its row count, all counted in one pass per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
             for (layer, name), df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_count(table: DataFrame, column: str = "purchase_year_month") -> DataFrame:
    """Distinct values of the partition column, as one row."""
    return table.agg(F.count_distinct(column).alias("partitions"))


def warehouse_monthly_gmv(orders_raw: DataFrame, items_raw: DataFrame) -> DataFrame:
    """Monthly GMV the way the raw warehouse computes it: exact 'delivered', first seven purchase characters."""
    o = orders_raw.dropDuplicates(["order_id"]).filter(
        (F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull()
        & (F.col("order_purchase_timestamp") != "")
    ).select("order_id", F.substring("order_purchase_timestamp", 1, 7).alias("purchase_month"))
    i = items_raw.dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id", (money("price") + money("freight_value")).alias("rev")
    ).filter(F.col("rev").isNotNull())
    return o.join(i, "order_id", "inner").groupBy("purchase_month").agg(F.sum("rev").alias("warehouse_gmv"))


def reconcile(left: DataFrame, right: DataFrame, key: str, lcol: str, rcol: str, tolerance: float = 0.0) -> DataFrame:
    """Per key: both values, their difference and a verdict (match, mismatch, only_<side>)."""
    j = left.select(key, round_half_up(lcol, 2).alias(lcol)).join(right.select(key, F.col(rcol).alias(rcol)), key, "full_outer")
    diff = (F.col(lcol).cast("decimal(20,2)") - F.col(rcol).cast("decimal(20,2)")).cast("double")
    verdict = (
        F.when(F.col(rcol).isNull() & F.col(lcol).isNotNull(), "only_" + lcol.replace("_gmv", ""))
        .when(F.col(lcol).isNull(), "only_" + rcol.replace("_gmv", ""))
        .when(F.abs(diff) <= F.lit(tolerance), "match")
        .otherwise("mismatch")
    )
    return j.select(key, lcol, rcol, F.when(F.col(lcol).isNotNull() & F.col(rcol).isNotNull(), diff).alias("difference"),
                    verdict.alias("verdict"))


def leakage_audit(holdout: DataFrame, inter: DataFrame, train: DataFrame, train_reviews: DataFrame) -> DataFrame:
    """Held-out pairs left in training, training reviews of held-out orders, picks never bought: all should be 0."""
    keys = ["customer_unique_id", "product_id"]
    in_train = train.join(holdout, keys, "left_semi").agg(F.count(F.lit(1)).alias("heldout_pairs_in_training"))
    held_orders = inter.join(holdout, keys, "left_semi").select("order_id").distinct()
    leaked = train_reviews.join(held_orders, "order_id", "left_semi").agg(F.count(F.lit(1)).alias("leaked_reviews"))
    never = holdout.join(inter.select(*keys).distinct(), keys, "left_anti").agg(F.count(F.lit(1)).alias("picks_never_bought"))
    one = lambda d: F.broadcast(d.withColumn("_one", F.lit(1)))
    return in_train.withColumn("_one", F.lit(1)).join(one(leaked), "_one").join(one(never), "_one").drop("_one")


# What Spark raises for a table that isn't there, or a folder without a file to read a schema from.
MISSING_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# Required columns of each published serving table.
SERVING_FIELDS = {
    "monthly_gmv": ["purchase_month", "orders", "gmv", "items", "avg_paid_per_line"],
    "state_revenue": ["customer_state", "orders", "revenue", "avg_order_value", "avg_line_revenue"],
    "delivery_performance": ["customer_state", "delivered_orders", "avg_delivery_days", "late_orders", "late_pct"],
    "payment_distribution": ["payment_type", "transactions", "total_value", "avg_value", "avg_installments"],
    "review_distribution": ["review_score", "reviews", "pct"],
    "top_products": ["product_id", "category", "items_sold", "revenue"],
    "category_stats": ["category", "items_sold", "revenue", "avg_review"],
    "repeat_customers": ["total_customers", "repeat_customers", "repeat_rate_pct", "computed_at"],
    "product_sentiment": ["product_id", "category", "sentiment_score", "review_count"],
    "baseline_recommendations": ["customer_unique_id", "recommendations", "n_recommendations", "generated_at", "model"],
    "recommendations": ["customer_unique_id", "recommendations", "n_recommendations", "generated_at", "model"],
}


def check_serving_tables(spark: SparkSession, root: str, fields: dict[str, list[str]] = SERVING_FIELDS) -> DataFrame:
    """One row per expected serving table under root: rows, missing fields, out-of-range sentiment, ok."""
    rows = []
    for name, required in fields.items():
        path = f"{root.rstrip('/')}/{name}"
        try:
            df = spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() not in MISSING_TABLE:
                raise
            rows.append((name, 0, sorted(required), 0, False))
            continue
        missing = sorted(set(required) - set(df.columns))
        if name == "product_sentiment" and "sentiment_score" in df.columns:
            bad = F.count_if((F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1))
        else:
            bad = F.lit(0).cast("bigint")
        r = df.agg(F.count(F.lit(1)).alias("n"), bad.alias("bad")).first()
        n, b = int(r["n"]), int(r["bad"] or 0)
        rows.append((name, n, missing, b, n > 0 and not missing and b == 0))
    return spark.createDataFrame(
        rows, "table_name string, rows bigint, missing_fields array<string>, out_of_range bigint, ok boolean"
    )
