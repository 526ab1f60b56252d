"""Writers: partitioned Parquet tables, serving tables, delimited exports, JSON snapshots, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators.clean import distinct_orders
from feira.sources.workspace import CODEC

PARTITIONED_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
PARTITIONED_ORDERS_DDL = ", ".join(f"{c} string" for c in PARTITIONED_ORDER_COLUMNS) + ", purchase_year_month string"


def _range_write(df: DataFrame, part_col: str, key: str):
    """Range-partition on (partition column, key): each task writes one or two partition folders,
    and a large partition value is split over many tasks instead of landing in one."""
    return df.repartitionByRange(part_col, key).write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_orders_partitioned(orders_raw: DataFrame, path: str) -> None:
    """Delivered orders (exact status) with a purchase text, six raw columns, partitioned by purchase_year_month."""
    p = F.col("order_purchase_timestamp")
    rows = distinct_orders(orders_raw).filter((F.col("order_status") == "delivered") & p.isNotNull() & (p != ""))
    rows = rows.select(*PARTITIONED_ORDER_COLUMNS, F.substring(p, 1, 7).alias("purchase_year_month"))
    _range_write(rows, "purchase_year_month", "order_id").partitionBy("purchase_year_month").parquet(path)


def read_orders_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the month-partitioned order table with its declared string schema (no type inference)."""
    return spark.read.schema(PARTITIONED_ORDERS_DDL).parquet(path)


def write_curated_fact(fact: DataFrame, path: str) -> None:
    """Overwrite the curated fact as Parquet partitioned by purchase_month."""
    _range_write(fact, "purchase_month", "order_id").partitionBy("purchase_month").parquet(path)


def publish_tables(spark: SparkSession, tables: dict[str, tuple[DataFrame, list[str]]], root: str) -> DataFrame:
    """Replace each table at '<root>/<name>' sorted by its lookup key; return row counts read back."""
    counts = None
    for name, (df, key) in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        (df.orderBy(*key) if key else df).write.mode("overwrite").option("compression", CODEC).parquet(path)
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def export_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, single_file: bool = False,
                     compression: str = "none") -> None:
    """Write CSV (or another separator); one file only on request, since that funnels through one task."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", header).option("sep", sep).option("escape", '"').option(
        "compression", compression).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def export_snapshot(spark: SparkSession, tables: dict[str, tuple[DataFrame, list[str]]], root: str) -> DataFrame:
    """Write each table as gzip JSON Lines sorted by its key; return record counts read back."""
    counts = None
    for name, (df, key) in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        (df.orderBy(*key) if key else df).write.mode("overwrite").option("compression", "gzip").json(path)
        c = spark.read.schema(df.schema).json(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a snapshot folder under a declared schema; JSON Lines files and whole-array files both work."""
    text = spark.read.text(path).select(F.input_file_name().alias("f"), F.ltrim("value").alias("v"))
    # Only file names travel to the driver: those whose text opens a JSON array.
    array_files = [r["f"] for r in text.filter(F.col("v").startswith("[")).select("f").distinct().collect()]
    lines = spark.read.schema(schema).json(path)
    if not array_files:
        return lines
    lines = lines.withColumn("_f", F.input_file_name()).filter(~F.col("_f").isin(array_files)).drop("_f")
    arrays = spark.read.schema(schema).option("multiLine", True).json(array_files)
    return lines.unionByName(arrays)


def write_metrics(metrics: DataFrame, params: DataFrame | None, path: str) -> None:
    """Overwrite the metrics table (model, metric, value) and, beside it, the model parameters."""
    metrics.write.mode("overwrite").parquet(f"{path}/metrics")
    if params is not None:
        params.write.mode("overwrite").parquet(f"{path}/params")
