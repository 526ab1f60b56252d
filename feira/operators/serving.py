"""Dashboard and lookup queries over the serving tables (reports and recommendation documents)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import mean, ratio, round_half_up
from feira.sources.workspace import freeze


def _one(df: DataFrame) -> DataFrame:
    """Tag a one-row aggregate with a constant key so several can be joined side by side."""
    return df.withColumn("_one", F.lit(1))


def kpi_summary(monthly: DataFrame, categories: DataFrame, repeat: DataFrame) -> DataFrame:
    """One row: delivered orders and GMV, top category and its revenue, repeat-customer figures (0 or 'N/A' when empty)."""
    m = _one(monthly.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(round_half_up(F.sum(F.col("gmv").cast("decimal(20,2)")), 2), F.lit(0.0)).alias("total_gmv"),
    ))
    top = F.min(F.struct((-F.col("revenue")).alias("neg"), F.col("category").alias("category"), F.col("revenue").alias("revenue")))
    c = _one(categories.agg(top.alias("t")).select(
        F.coalesce(F.col("t.category"), F.lit("N/A")).alias("top_category"),
        F.coalesce(F.col("t.revenue"), F.lit(0.0)).alias("top_category_revenue"),
    ))
    r = _one(repeat.agg(
        F.coalesce(F.first("repeat_rate_pct"), F.lit(0.0)).alias("repeat_rate_pct"),
        F.coalesce(F.first("repeat_customers"), F.lit(0)).cast("bigint").alias("repeat_customers"),
        F.coalesce(F.first("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
    ))
    return m.join(F.broadcast(c), "_one").join(F.broadcast(r), "_one").drop("_one")


def payment_share(distribution: DataFrame, exclude=("not_defined",)) -> DataFrame:
    """Share of transactions per payment type among non-excluded types; excluded types flagged, share NULL."""
    excluded = F.coalesce(F.col("payment_type").isin(list(exclude)), F.lit(False))
    d = distribution.select("payment_type", "transactions", excluded.alias("excluded"))
    # One row per payment type (a handful), so the whole-table window is tiny.
    total = F.sum(F.when(~F.col("excluded"), F.col("transactions"))).over(Window.partitionBy())
    share = F.when(F.col("excluded"), F.lit(None).cast("double")).otherwise(ratio("transactions", total, 2, 100))
    return d.select("payment_type", "transactions", "excluded", share.alias("share_pct"))


def sales_trend(monthly: DataFrame, start_month: str = "2017-01") -> DataFrame:
    """Monthly orders, GMV and lines from start_month on (text comparison)."""
    return monthly.filter(F.col("purchase_month") >= start_month).select("purchase_month", "orders", "gmv", "items")


def label_states(states: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add state_name (mapped name, else the code) and 'code - name' label; NULL state stays NULL."""
    if names:
        lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
        mapped = F.try_element_at(lookup, F.col("customer_state"))
    else:
        mapped = F.lit(None).cast("string")
    name = F.coalesce(mapped, F.col("customer_state"))
    return states.select(
        "customer_state", "revenue", name.alias("state_name"),
        F.concat(F.col("customer_state"), F.lit(" - "), name).alias("label"),
    )


def delivery_insight(performance: DataFrame) -> DataFrame:
    """States, unweighted mean of their delivery days, and the state with the worst late rate."""
    worst = F.min(F.struct(
        (-F.col("late_pct")).alias("neg"), F.col("customer_state").alias("s"),
        F.col("late_pct").alias("p"), F.col("avg_delivery_days").alias("d"),
    ))
    a = performance.agg(
        F.count(F.lit(1)).alias("states"),
        mean(F.col("avg_delivery_days").cast("decimal(12,1)"), 1).alias("m"),
        worst.alias("w"),
    )
    return a.select(
        "states",
        round_half_up("m", 1).alias("mean_delivery_days"),
        F.col("w.s").alias("worst_state"),
        F.col("w.p").alias("worst_late_pct"),
        F.col("w.d").alias("worst_avg_delivery_days"),
    )


def leaderboard(table: DataFrame, by: str, n: int, key: str, label: str | None = None) -> DataFrame:
    """The n rows with the largest `by` (ties by `key`), numbered 1..n: key, category if there is one, `by` and a label.

    label 'product': first 16 characters of product_id, '... (', category, ')'. Otherwise the key itself.
    """
    top = table.orderBy(F.desc_nulls_last(by), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc_nulls_last(by), F.asc(key))  # at most n rows
    top = top.withColumn("position", F.row_number().over(w).cast("int"))
    if label == "product":
        lab = F.concat(F.substring("product_id", 1, 16), F.lit("... ("), F.col("category"), F.lit(")"))
    else:
        lab = F.col(key).cast("string")
    shown = [c for c in dict.fromkeys((key, "category", by)) if c in table.columns]
    return top.select("position", *shown, lab.alias("label"))


def customer_recommendations(docs: DataFrame, customer_id: str, categories: DataFrame) -> DataFrame:
    """One customer's list with each product's category ('unknown' when the product has no row)."""
    entries = docs.filter(F.col("customer_unique_id") == customer_id).select(F.inline("recommendations"))
    cats = categories.select("product_id", "category")
    return entries.join(cats, "product_id", "left").select(
        "rank", "product_id", "score", F.coalesce("category", F.lit("unknown")).alias("category")
    )


def published_lists(docs: DataFrame, asked: DataFrame, categories: DataFrame) -> DataFrame:
    """The lists of all customers in `asked`, in rank order and with categories, from the documents alone.

    One row per distinct id: status 'found', 'empty' (a document without entries) or 'not_found';
    without entries the list is empty, not NULL. A NULL isn't an id.
    """
    customer = "customer_unique_id"
    ids = asked.select(customer).dropna().distinct()
    wanted = docs.select(customer, "recommendations").join(ids, customer, "left_semi")
    entry = F.struct("rank", "product_id", "score", F.coalesce("category", F.lit("unknown")).alias("category"))
    lists = (
        wanted.select(customer, F.inline("recommendations"))
        .join(categories.select("product_id", "category"), "product_id", "left")
        .groupBy(customer).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    )
    none = F.array().cast("array<struct<rank:int,product_id:string,score:double,category:string>>")
    status = F.when(F.col("entries").isNotNull(), "found").when(F.col("stored"), "empty").otherwise("not_found")
    return ids.join(wanted.select(customer, F.lit(True).alias("stored")), customer, "left").join(lists, customer, "left").select(
        customer, status.alias("status"), F.coalesce("entries", none).alias("recommendations"))


def most_recommended_products(docs: DataFrame, categories: DataFrame, n: int = 10) -> DataFrame:
    """Products in the most customer lists, ties by product_id, with category."""
    per = (
        docs.select("customer_unique_id", F.explode("recommendations").alias("e"))
        .select("customer_unique_id", F.col("e.product_id").alias("product_id"))
        .groupBy("product_id")
        .agg(F.count_distinct("customer_unique_id").alias("lists"))
    )
    top = per.orderBy(F.desc("lists"), "product_id").limit(n)
    return top.join(categories.select("product_id", "category"), "product_id", "left").select(
        "product_id", F.coalesce("category", F.lit("unknown")).alias("category"), "lists"
    )


def recommendation_list_stats(docs: DataFrame) -> DataFrame:
    """One row: documents, mean list length (2 places), total entries."""
    a = docs.agg(F.count(F.lit(1)).alias("customers"), F.sum("n_recommendations").cast("bigint").alias("total"))
    return a.select(
        "customers",
        ratio("total", "customers", 2).alias("avg_list_length"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total_recommendations"),
    )


#: Up to so many ids are handed to the scan itself, which then reads only the parts of the table that can hold them.
MOST_FILTERED_IDS = 1000

#: Up to so many ids found in lists go to every task.
MOST_LISTED_IDS = 500_000


def customers_of_products(entries: DataFrame, asked: DataFrame) -> DataFrame:
    """Who is recommended the products in `asked`, from list entries stored in order of product_id.

    One row per distinct id and customer with that entry's rank and score; an id in nobody's
    list gives one row without them. A NULL isn't an id.
    """
    ids = asked.select("product_id").dropna().distinct()
    few = [r.product_id for r in ids.limit(MOST_FILTERED_IDS + 1).collect()]
    if len(few) <= MOST_FILTERED_IDS:
        entries = entries.filter(F.col("product_id").isin(few))
    # Lists share their products, so few ids are in any list; with these in every task, no entry is moved.
    listed = freeze(entries.select("product_id").distinct().join(ids, "product_id", "left_semi"))
    wanted = F.broadcast(listed) if listed.count() <= MOST_LISTED_IDS else listed
    found = entries.join(wanted, "product_id", "left_semi").select("product_id", "customer_unique_id", "rank", "score")
    missing = ids.join(listed, "product_id", "left_anti")
    return found.unionByName(missing, allowMissingColumns=True)


def customers_for_product(docs: DataFrame, product_id: str) -> DataFrame:
    """Customers whose list contains product_id, with that entry's rank and score."""
    match = F.filter("recommendations", lambda e: e["product_id"] == F.lit(product_id))
    hit = docs.select("customer_unique_id", F.get(match, 0).alias("e")).filter(F.col("e").isNotNull())
    return hit.select("customer_unique_id", F.col("e.rank").alias("rank"), F.col("e.score").alias("score"))


def high_score_products(docs: DataFrame, min_score: float = 4.0, n: int = 5) -> DataFrame:
    """Entries scoring above min_score per product: customers and mean score (3 places); top n by customers."""
    e = docs.select(F.inline("recommendations")).filter(F.col("score") > min_score)
    agg = e.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_up(mean(F.col("score").cast("decimal(12,4)"), 3), 3).alias("avg_score"),
    )
    return agg.orderBy(F.desc("customers"), "product_id").limit(n)
