"""Incremental reports over arriving raw files.

Each job reads its tables as file streams in arrival order, removes exact
repeats with streaming de-duplication on the table key (rows equal in the key
are copies, however far apart they arrive), aggregates in complete mode and
publishes each refreshed result by replacing an output Parquet table.
Checkpoints make restarts exactly-once: a restarted query resumes from its
last committed batch, so rows are neither lost nor counted twice. Late rows
need no watermark: every group stays open, so a late row updates its month or
day.

Monthly GMV joins orders with their lines and payments, which may arrive in
any order. All rows of an order are gathered in its state, one entry per order,
and the months are summed up from the orders' states after each batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feira.functions.numeric import cents, mean, money_ratio, ratio, round_half_up
from feira.functions.parse import integer, money, strip_to_null, strip_ws, timestamp
from feira.functions.sentiment import CORE_LEXICON, Lexicon, score_tokens
from feira.functions.text import has_text, normalize_text
from feira.sources.tables import schema_ddl


def read_stream(spark: SparkSession, path: str, entity: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream of one raw entity under its declared all-string schema, oldest files first."""
    r = spark.readStream.schema(schema_ddl(entity)).option("latestFirst", False)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def _replace_table(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start(df: DataFrame, mode: str, checkpoint: str, sink, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.foreachBatch(sink).start() if callable(sink) else w.format("parquet").option("path", sink).start()


def payment_totals_stream(
    spark: SparkSession, payments_path: str, checkpoint: str, output: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Payment distribution per type, kept current as payment files arrive."""
    s = read_stream(spark, payments_path, "order_payments", files_per_batch).dropDuplicates(
        ["order_id", "payment_sequential"]
    )
    p = s.select(
        strip_to_null("payment_type").alias("payment_type"),
        money("payment_value").alias("value"),
        integer("payment_installments").cast("decimal(12,0)").alias("inst"),
    )
    agg = p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("value").alias("t"),
        mean("value", 2).alias("a"),
        mean("inst", 2).alias("i"),
    ).select(
        "payment_type", "transactions",
        round_half_up("t", 2).alias("total_value"),
        round_half_up("a", 2).alias("avg_value"),
        round_half_up("i", 2).alias("avg_installments"),
    )
    return _start(agg, "complete", checkpoint, _replace_table(output), available_now)


def review_daily_sentiment_stream(
    spark: SparkSession, reviews_path: str, checkpoint: str, output: str,
    lexicon: Lexicon = CORE_LEXICON, files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Daily review counts and mean sentiment, kept current as review files arrive (late reviews update their day)."""
    s = read_stream(spark, reviews_path, "order_reviews", files_per_batch).dropDuplicates(["order_id", "review_id"])
    day = F.to_date(timestamp("review_creation_date"))
    r = s.select(
        day.alias("review_day"),
        has_text("review_comment_message").alias("has_text"),
        score_tokens(normalize_text("review_comment_message"), lexicon).alias("score"),
    ).filter(F.col("review_day").isNotNull())
    agg = r.groupBy("review_day").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("has_text").alias("reviews_with_text"),
        F.count("score").alias("scored"),
        mean(F.col("score").cast("decimal(10,4)"), 4).alias("m"),
    ).select("review_day", "reviews", "reviews_with_text", "scored", round_half_up("m", 4).alias("mean_sentiment"))
    return _start(agg, "complete", checkpoint, _replace_table(output), available_now)


# ---- monthly GMV over three joined streams --------------------------------------------------

def _events(spark, headers_path, items_path, payments_path, files_per_batch) -> DataFrame:
    """Header, line and payment rows parsed by Spark into one tagged, order-keyed stream (money in cents)."""
    nul = lambda t: F.lit(None).cast(t)
    h = read_stream(spark, headers_path, "order_headers", files_per_batch).select(
        "order_id", F.lit("h").alias("kind"), nul("string").alias("k"),
        strip_ws("order_status").alias("status"),
        F.date_format(timestamp("order_purchase_timestamp"), "yyyy-MM").alias("month"),
        nul("bigint").alias("price"), nul("bigint").alias("freight"), nul("bigint").alias("value"),
    )
    price = money("price")
    i = read_stream(spark, items_path, "order_items", files_per_batch).select(
        "order_id", F.lit("i").alias("kind"), F.col("order_item_id").alias("k"), nul("string").alias("status"),
        nul("string").alias("month"),
        F.when(price > 0, cents(price)).alias("price"), cents(money("freight_value")).alias("freight"),
        nul("bigint").alias("value"),
    )
    p = read_stream(spark, payments_path, "order_payments", files_per_batch).select(
        "order_id", F.lit("p").alias("kind"), F.col("payment_sequential").alias("k"), nul("string").alias("status"),
        nul("string").alias("month"), nul("bigint").alias("price"), nul("bigint").alias("freight"),
        cents(money("payment_value")).alias("value"),
    )
    return h.unionByName(i).unionByName(p)


def _one_per_key(rows: str) -> Column:
    """The entries of a sorted array without those that repeat the key `k` of the entry before them."""
    return F.filter(rows, lambda row, i: (i == 0) | ~F.get(rows, i - 1)["k"].eqNullSafe(row["k"]))


def _total(rows: str, amount) -> Column:
    """The sum of `amount` over an array's entries, as DECIMAL; NULL amounts count as 0."""
    zero = F.lit(0).cast("decimal(38,0)")
    return F.aggregate(rows, zero, lambda total, row: (total + F.coalesce(amount(row), F.lit(0))).cast("decimal(38,0)"))


def _order_states(events: DataFrame) -> DataFrame:
    """Per order: its status and month, and its distinct lines and payments, sorted by their keys."""
    only = lambda kind, *fields: F.when(F.col("kind") == kind, F.struct(*fields))
    return events.filter("order_id IS NOT NULL").groupBy("order_id").agg(
        F.min(only("h", "status", "month")).alias("header"),
        F.array_sort(F.collect_set(only("i", "k", "price", "freight"))).alias("lines"),
        F.array_sort(F.collect_set(only("p", "k", "value"))).alias("payments"),
    )


def _months(orders: DataFrame) -> DataFrame:
    """Monthly GMV of the delivered orders among the given order states."""
    sold = orders.filter("header.status = 'delivered' AND header.month IS NOT NULL").select(
        F.col("header.month").alias("purchase_month"),
        F.filter(_one_per_key("lines"), lambda line: line["price"].isNotNull()).alias("lines"),
        F.filter(_one_per_key("payments"), lambda payment: payment["value"].isNotNull()).alias("payments"),
    ).filter(F.size("lines") > 0)
    paid = F.size("payments") > 0
    sums = sold.select(
        "purchase_month", F.size("lines").alias("items"),
        _total("lines", lambda line: line["price"] + line["freight"]).alias("gmv"),
        F.when(paid, _total("payments", lambda payment: payment["value"]) * F.size("lines")).alias("paid"),
        F.when(paid, F.size("lines")).otherwise(0).alias("paid_lines"),
    ).groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in ("gmv", "items", "paid", "paid_lines")])
    return sums.select(
        "purchase_month", "orders", round_half_up(F.col("gmv") / 100, 2).alias("gmv"), "items",
        money_ratio(F.coalesce("paid", F.lit(0)).cast("decimal(38,0)") / 100, "paid_lines").alias("avg_paid_per_line"),
    )


def monthly_gmv_stream(
    spark: SparkSession, headers_path: str, items_path: str, payments_path: str, checkpoint: str, output: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Monthly GMV kept current while orders, lines and payments arrive in any order."""
    events = _events(spark, headers_path, items_path, payments_path, files_per_batch)
    replace = _replace_table(output)
    return _start(_order_states(events), "complete", checkpoint, lambda orders, epoch_id: replace(_months(orders), epoch_id), available_now)
