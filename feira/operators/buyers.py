"""Distinct buyers of any span of months, from one small stored summary per month.

People who buy in several months may count only once, so monthly counts can't be added
up. Each month's buyers are kept as a HyperLogLog sketch instead; sketches of any months
merge into that of all their buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's registers: 16 KB a month, standard error about 0.7%.
SKETCH_BITS = 14


def write_month_summaries(inter: DataFrame, path: str) -> None:
    """Store a summary for each purchase month that `inter` holds; those of other months stay as they are."""
    found = inter.groupBy("purchase_month").agg(F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("buyers"))
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("purchase_month").parquet(path)


def read_month_summaries(spark: SparkSession, path: str) -> DataFrame:
    """purchase_month and the sketch of its buyers."""
    return spark.read.schema("buyers binary, purchase_month string").parquet(path)


def buyers_in_spans(summaries: DataFrame) -> DataFrame:
    """Estimated distinct buyers of every span (from_month, to_month) between two months with a summary."""
    months = sorted(r.purchase_month for r in summaries.select("purchase_month").distinct().collect())
    listed = F.array(*map(F.lit, months)).cast("array<string>")
    month = F.col("purchase_month")
    spans = summaries.withColumn("from_month", F.explode(F.filter(listed, lambda m: m <= month))).withColumn(
        "to_month", F.explode(F.filter(listed, lambda m: m >= month)))
    return spans.groupBy("from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"))
