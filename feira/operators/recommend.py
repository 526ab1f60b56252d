"""Popularity and sentiment recommenders, leave-one-out evaluation and recommendation documents.

A customer is a customer_unique_id; interactions are delivered fact lines of
known customers. The recommenders walk each customer's categories in
alphabetical order taking unbought products in rank order, then fill from the
global ranking. Each category's best products are one ordered array, which every
task has; lists are made in place from a customer's categories and exclusions. A
customer who excludes e products finds the next P among the first P + e, so arrays
end where the customer with the most exclusions needs them to, and work grows with
customers x P plus exclusions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import ratio, round_half_up
from feira.operators.ranking import positions
from feira.sources.workspace import freeze

MODEL_BASELINE = "popularity_category_affinity"
MODEL_SENTIMENT = "nlp_sentiment_popularity"


def scalars(one_row: DataFrame) -> dict:
    """Collect a one-row global aggregate (a handful of numbers) to the driver."""
    row = one_row.first()
    return row.asDict() if row is not None else {}


def constant(one_value: DataFrame) -> F.Column:
    """The only value of a small frame, as a constant: higher-order functions don't take a subquery."""
    text = one_value.select(F.to_json(F.struct(*one_value.columns))).first()[0]
    return F.from_json(F.lit(text), one_value.schema)[one_value.columns[0]]


def customer_profiles(inter: DataFrame) -> DataFrame:
    """Per customer: sorted distinct products and categories, and revenue."""
    return inter.groupBy("customer_unique_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        round_half_up(F.sum("line_revenue"), 2).alias("revenue"),
    )


def eligible_customers(inter: DataFrame, min_items: int = 2) -> DataFrame:
    """Customers with at least `min_items` distinct products."""
    return (
        inter.groupBy("customer_unique_id")
        .agg(F.count_distinct("product_id").alias("distinct_products"))
        .filter(F.col("distinct_products") >= min_items)
    )


def holdout_items(inter: DataFrame, min_items: int = 2, seed: int = 42) -> DataFrame:
    """One product per eligible customer: the one with the smallest md5('<seed>:<customer>:<product>')."""
    pairs = inter.select("customer_unique_id", "product_id").distinct()
    eligible = eligible_customers(inter, min_items).select("customer_unique_id")
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), "customer_unique_id", "product_id"))
    picked = (
        pairs.join(eligible, "customer_unique_id", "left_semi")
        .groupBy("customer_unique_id")
        .agg(F.min(F.struct(h.alias("h"), F.col("product_id"))).alias("m"))
    )
    return picked.select("customer_unique_id", F.col("m.product_id").alias("product_id"))


def training_interactions(inter: DataFrame, holdout: DataFrame) -> DataFrame:
    """Interaction lines without any line of a held-out (customer, product) pair."""
    return inter.join(holdout, ["customer_unique_id", "product_id"], "left_anti").select(
        "order_id", "order_item_id", "customer_unique_id", "product_id", "category", "line_revenue"
    )


def heldout_orders(inter: DataFrame, holdout: DataFrame) -> DataFrame:
    return inter.join(holdout, ["customer_unique_id", "product_id"], "left_semi").select("order_id").distinct()


def training_reviews(reviews_raw: DataFrame, inter: DataFrame, holdout: DataFrame, full: bool = False) -> DataFrame:
    """Distinct reviews except those of an order holding a held-out line (full=True keeps all columns)."""
    r = reviews_raw.dropDuplicates(["order_id", "review_id"]).join(heldout_orders(inter, holdout), "order_id", "left_anti")
    return r if full else r.select("review_id", "order_id")


def product_popularity(inter: DataFrame) -> DataFrame:
    """Per product: revenue popularity, distinct orders and min-max scaled popularity (4 places)."""
    agg = inter.groupBy("product_id").agg(
        F.min("category").alias("category"),
        F.sum("line_revenue").alias("pop"),
        F.count_distinct("order_id").alias("orders"),
    )
    s = scalars(agg.agg(F.min("pop").alias("lo"), F.max("pop").alias("hi")))
    lo = float(s["lo"]) if s.get("lo") is not None else 0.0
    hi = float(s["hi"]) if s.get("hi") is not None else 0.0
    pop = F.col("pop").cast("double")
    return agg.select(
        "product_id",
        "category",
        round_half_up("pop", 2).alias("popularity"),
        "orders",
        round_half_up((pop - F.lit(lo)) / F.lit(hi - lo + 1e-9), 4).alias("popularity_norm"),
        F.col("pop").alias("_pop_exact"),
    )


def product_scores(popularity: DataFrame, sentiment: DataFrame, w_pop: float = 0.6, w_sent: float = 0.4) -> DataFrame:
    """Blend scaled popularity with confidence-weighted scaled sentiment into nlp_score (4 places)."""
    s = scalars(
        sentiment.agg(
            F.min("sentiment_score").alias("lo"), F.max("sentiment_score").alias("hi"), F.max("review_count").alias("rc")
        )
    )
    lo = s.get("lo")
    hi = s.get("hi")
    rc = s.get("rc")
    sent = sentiment.select("product_id", "sentiment_score", "review_count")
    j = popularity.join(sent, "product_id", "left")
    if lo is None:
        norm = F.lit(None).cast("double")
        conf = F.lit(None).cast("double")
    else:
        norm = round_half_up((F.col("sentiment_score") - F.lit(lo)) / F.lit(hi - lo + 1e-9), 4)
        conf = F.least(F.lit(1.0), F.col("review_count").cast("double") / F.lit(float(rc))) if rc else F.lit(0.0)
    has = F.col("sentiment_score").isNotNull()
    j = j.withColumns(
        {
            "sentiment_norm": F.when(has, norm).otherwise(F.lit(0.5)),
            "confidence": F.when(has, conf).otherwise(F.lit(0.0)),
        }
    )
    j = j.withColumn("adjusted", F.col("confidence") * F.col("sentiment_norm") + (1 - F.col("confidence")) * F.lit(0.5))
    j = j.withColumn("nlp_score", round_half_up(F.lit(w_pop) * F.col("popularity_norm") + F.lit(w_sent) * F.col("adjusted"), 4))
    return j.select("product_id", "category", "popularity_norm", "sentiment_norm", "confidence", "adjusted", "nlp_score")


def _order_for(ranking: str):
    if ranking == "popularity":
        return [F.desc("_pop_exact"), F.desc("orders"), F.asc("product_id")]
    if ranking == "nlp":
        return [F.desc("nlp_score"), F.asc("product_id")]
    raise ValueError(f"ranking must be 'popularity' or 'nlp', not {ranking!r}")


def rank_products(scored: DataFrame, ranking: str) -> tuple[DataFrame, DataFrame]:
    """(per-category ranks, global ranks) of products for one ranking.

    `scored` needs product_id, category and the ranking's measures
    (_pop_exact and orders for 'popularity', nlp_score for 'nlp').
    """
    order = _order_for(ranking)
    cols = ["product_id", "category", "nlp_score"] if "nlp_score" in scored.columns else ["product_id", "category"]
    base = scored.select(*cols, *[c for c in ("_pop_exact", "orders") if c in scored.columns])
    in_cat = positions(base, order, group=["category"]).select(*cols, "rank")
    overall = positions(base, order).select(*cols, "rank")
    return in_cat, overall


def ranking_features(inter: DataFrame, sentiment: DataFrame, w_pop: float = 0.6, w_sent: float = 0.4) -> DataFrame:
    """Popularity measures and blended scores of every bought product, in one frame."""
    pop = product_popularity(inter)
    scores = product_scores(pop, sentiment, w_pop, w_sent)
    return pop.select("product_id", "category", "_pop_exact", "orders").join(
        scores.drop("category"), "product_id", "inner"
    )


RANKINGS = ("popularity", "nlp")


def category_product_ranks(features: DataFrame, rankings: tuple[str, ...] = RANKINGS) -> DataFrame:
    """Ranks within category and over all products, by popularity and by nlp_score."""
    out = []
    for ranking in rankings:
        in_cat, overall = rank_products(features, ranking)
        out.append(in_cat.select(F.lit(ranking).alias("ranking"), F.lit("category").alias("scope"), "product_id", "category", "rank"))
        out.append(
            overall.select(
                F.lit(ranking).alias("ranking"), F.lit("global").alias("scope"), "product_id",
                F.lit(None).cast("string").alias("category"), "rank",
            )
        )
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


#: Customers who exclude more products than this get their walk from joins, so that the arrays of all others stay short.
MANY_EXCLUDED = 200

#: Up to so many customers with long exclusions have their lists joined without an exchange.
FEW_CUSTOMERS = 20_000

#: With more categories than this, their best products make too large a table for every task, and all walks come from joins.
MANY_CATEGORIES = 1000


@dataclass
class SameCustomers:
    """What lists by different rankings have in common when they are for the same categories and exclusions.

    The first list fills it in; the others, given the same object, don't exchange the customers' rows again.
    """

    heavy: DataFrame | None = None   # customers with long exclusions, and how many these are
    people: DataFrame | None = None  # all customers in ascending order, with their categories and exclusions as arrays


def category_walk(
    customer_categories: DataFrame,
    exclude: DataFrame,
    cat_ranks: DataFrame,
    global_ranks: DataFrame,
    pool: int,
    many: int = MANY_EXCLUDED,
) -> DataFrame:
    """The first `pool` products of each customer's walk: (customer_unique_id, product_id, pool_pos)."""
    lists = walk_lists(customer_categories, exclude, cat_ranks, global_ranks, pool, many)
    return lists.select("customer_unique_id", F.posexplode("products").alias("pos", "entry")).select(
        "customer_unique_id", "entry.product_id", (F.col("pos") + 1).alias("pool_pos"))


def walk_lists(
    customer_categories: DataFrame,
    exclude: DataFrame,
    cat_ranks: DataFrame,
    global_ranks: DataFrame,
    pool: int,
    many: int = MANY_EXCLUDED,
    many_categories: int = MANY_CATEGORIES,
    same: SameCustomers | None = None,
) -> DataFrame:
    """Each customer's walk to `pool` products, as one ordered array: (customer_unique_id, products).

    customer_categories: (customer_unique_id, category) to walk, alphabetically; rows may repeat.
    exclude: (customer_unique_id, product_id) never to take; rows may repeat.
    cat_ranks: (category, rank, product_id); global_ranks: (rank, product_id). Further columns
    that both have become fields of the array's entries, so that lists need no join afterwards.
    Customers come in ascending order.
    Both ways of walking give the same lists; `many` and `many_categories` only decide who takes which.
    """
    cust = "customer_unique_id"
    if cat_ranks.select("category").distinct().count() > many_categories:
        counts = exclude.groupBy(cust).agg(F.count_distinct("product_id").alias("n"))
        everyone = customer_categories.select(cust).distinct().join(counts, cust, "left").fillna(0, ["n"])
        return _walk_by_joins(customer_categories, exclude, freeze(everyone), cat_ranks, global_ranks, pool).orderBy(cust)
    same = same or SameCustomers()
    if same.heavy is None:
        same.heavy = _heavy_customers(exclude, many)
    heavy = same.heavy
    if heavy.isEmpty():
        return _walk_by_arrays(customer_categories, exclude, cat_ranks, global_ranks, pool, same)
    lists = _walk_by_arrays(customer_categories, exclude.join(heavy, cust, "left_anti"), cat_ranks, global_ranks, pool, same)
    deep = _walk_by_joins(customer_categories, exclude, heavy, cat_ranks, global_ranks, pool).withColumnRenamed("products", "deep")
    few = heavy.count() <= FEW_CUSTOMERS  # their lists go to every task, which leaves all others where they are
    both = lists.join(F.broadcast(deep) if few else deep, cust, "left").select(cust, F.coalesce("deep", "products").alias("products"))
    return both if few else both.orderBy(cust)


def _heavy_customers(exclude: DataFrame, many: int) -> DataFrame:
    """The customers who exclude more than `many` products, and how many: (customer_unique_id, n)."""
    cust = "customer_unique_id"
    # Few customers have so many rows at all, and only theirs are looked through for repeats.
    busy = freeze(exclude.groupBy(cust).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > many))
    if busy.isEmpty():
        return busy
    return freeze(exclude.join(busy.select(cust), cust, "left_semi").groupBy(cust).agg(
        F.count_distinct("product_id").alias("n")).filter(F.col("n") > many))


def _entry(global_ranks: DataFrame) -> F.Column:
    """What a list holds of each product: all columns of the ranking but the rank."""
    return F.struct("product_id", *[c for c in global_ranks.columns if c not in ("rank", "product_id")])


def _walk_by_joins(categories: DataFrame, exclude: DataFrame, heavy: DataFrame, cat_ranks: DataFrame, global_ranks: DataFrame,
                   pool: int) -> DataFrame:
    """The walks of the customers in `heavy`, who exclude `n` products each: one row for each rank that they may need."""
    cust = "customer_unique_id"
    first = lambda df, *order: df.withColumn("pool_pos", F.row_number().over(Window.partitionBy(cust).orderBy(*order))).filter(
        F.col("pool_pos") <= pool)
    ranks_up_to = lambda last: F.explode(F.sequence(F.lit(1), F.least(F.col("n") + pool, last).cast("int"))).alias("rank")
    longest = cat_ranks.groupBy("category").agg(F.max("rank").alias("last"))
    reached = categories.select(cust, "category").distinct().join(heavy, cust).join(longest, "category").select(
        cust, "category", ranks_up_to(F.col("last")))
    placed = cat_ranks.select("category", "rank", "product_id")
    taken = freeze(first(reached.join(placed, ["category", "rank"]).join(exclude, [cust, "product_id"], "left_anti"), "category", "rank"))
    # Whoever the categories left short goes on down the global ranking.
    full = taken.filter(F.col("pool_pos") == pool)
    walkers = heavy.join(categories, cust, "left_semi")
    short = walkers.join(full, cust, "left_anti")
    last = global_ranks.agg(F.max("rank").alias("last"))
    filled = (short.withColumn("last", last.scalar()).filter("last >= 1").select(cust, ranks_up_to(F.col("last")))
              .join(global_ranks.select("rank", "product_id"), "rank")
              .join(exclude, [cust, "product_id"], "left_anti").join(taken, [cust, "product_id"], "left_anti"))
    both = taken.select(cust, "product_id", F.lit(0).alias("part"), F.col("pool_pos").alias("rank")).unionByName(
        filled.select(cust, "product_id", F.lit(1).alias("part"), "rank"))
    rows = first(both, "part", "rank").select(cust, "product_id", "pool_pos").join(
        global_ranks.select("product_id", _entry(global_ranks).alias("entry")), "product_id")
    lists = rows.groupBy(cust).agg(F.array_sort(F.collect_list(F.struct("pool_pos", "entry")))["entry"].alias("products"))
    return walkers.select(cust).join(lists, cust, "left").select(cust, F.coalesce("products", F.array().cast(lists.schema["products"].dataType)).alias("products"))


def _people(customer_categories: DataFrame, exclude: DataFrame) -> DataFrame:
    """All customers in ascending order: (customer_unique_id, categories, excluded), the categories sorted."""
    cust = "customer_unique_id"
    rows = customer_categories.select(cust, "category", F.lit(True).alias("walks")).unionByName(
        exclude.select(cust, "product_id", F.lit(False).alias("walks")), allowMissingColumns=True)
    # Dealt in order of the customers at once, rows are neither exchanged to be grouped nor again to be sorted.
    people = rows.repartitionByRange(cust).groupBy(cust).agg(
        F.array_sort(F.collect_set("category")).alias("categories"), F.collect_set("product_id").alias("excluded"),
        F.bool_or("walks").alias("walks"))
    return freeze(people.filter("walks").drop("walks").sortWithinPartitions(cust))


def _walk_by_arrays(customer_categories: DataFrame, exclude: DataFrame, cat_ranks: DataFrame, global_ranks: DataFrame,
                    pool: int, same: SameCustomers) -> DataFrame:
    """Every task gets the best products of each category, as many as the customer with the most exclusions needs.

    Only ids and categories are exchanged, before the lists are made. Customers come in ascending order.
    """
    if same.people is None:
        same.people = _people(customer_categories, exclude)
    people = same.people
    # Whoever excludes the most products reaches furthest down a ranking.
    furthest = (people.agg(F.max(F.size("excluded"))).first()[0] or 0) + pool
    ordered = F.array_sort(F.collect_list(F.struct("rank", _entry(global_ranks).alias("entry"))))["entry"]
    of_category = cat_ranks.filter(F.col("rank") <= furthest).groupBy("category").agg(ordered.alias("best"))
    best = constant(of_category.agg(F.array_sort(F.collect_list(F.struct("category", "best"))).alias("best")))
    best_of_all = constant(global_ranks.filter(F.col("rank") <= furthest).agg(ordered.alias("best")))

    reach = F.size("excluded") + pool
    left = lambda ranking: F.filter(F.slice(ranking, 1, reach), lambda entry: ~F.array_contains("excluded", entry["product_id"]))
    own = F.filter(best, lambda of: F.array_contains("categories", of["category"]))
    walks = people.withColumn("taken", F.slice(F.flatten(F.transform(own, lambda of: left(of["best"]))), 1, pool))
    # The global ranking fills up what the categories left short.
    more = F.filter(left(best_of_all), lambda entry: ~F.array_contains(F.col("taken")["product_id"], entry["product_id"]))
    products = F.when(F.size("taken") < pool, F.slice(F.concat("taken", more), 1, pool)).otherwise(F.col("taken"))
    return walks.select("customer_unique_id", products.alias("products"))


def _ranks_of(ranks: DataFrame, ranking: str):
    r = ranks.filter(F.col("ranking") == ranking)
    cat = r.filter(F.col("scope") == "category").select("category", "rank", "product_id")
    glob = r.filter(F.col("scope") == "global").select("rank", "product_id")
    return cat, glob


def recommend_baseline(
    customer_categories: DataFrame, exclude: DataFrame, ranks: DataFrame, k: int = 10, nested: bool = False,
    same: SameCustomers | None = None,
) -> DataFrame:
    """Popularity walk to k products: (customer_unique_id, rank, product_id).

    nested=True gives one row per customer instead, with these entries as the array `recommendations`.
    """
    cat, glob = _ranks_of(ranks, "popularity")
    walks = walk_lists(customer_categories, exclude, cat, glob, k, same=same)
    lists = walks.select("customer_unique_id", F.transform(
        "products", lambda p, i: F.struct((i + 1).alias("rank"), p["product_id"].alias("product_id"))).alias("recommendations"))
    return lists if nested else lists.select("customer_unique_id", F.inline("recommendations"))


def recommend_sentiment(
    customer_categories: DataFrame,
    exclude: DataFrame,
    ranks: DataFrame,
    scores: DataFrame,
    k: int = 10,
    pool_factor: int = 3,
    nested: bool = False,
    same: SameCustomers | None = None,
) -> DataFrame:
    """nlp walk to a pool of pool_factor*k, stably re-sorted by nlp_score, first k with score components.

    nested=True gives one row per customer instead, with these entries as the array `recommendations`.
    """
    parts = {"score": "nlp_score", "popularity_score": "popularity_norm", "sentiment_score": "adjusted"}
    s = scores.select("product_id", *[F.col(c).alias(name) for name, c in parts.items()])
    cat, glob = (r.join(s, "product_id") for r in _ranks_of(ranks, "nlp"))
    walks = walk_lists(customer_categories, exclude, cat, glob, pool_factor * k, same=same)
    keyed = F.transform("products", lambda p, i: F.struct(
        p["score"].isNull().alias("unscored"), (-p["score"]).alias("falling"), i.alias("pool_pos"), p.alias("entry")))
    lists = walks.select("customer_unique_id", F.transform(F.slice(F.array_sort(keyed), 1, k), lambda x, i: F.struct(
        (i + 1).alias("rank"), *[x["entry"][c].alias(c) for c in ("product_id", *parts)])).alias("recommendations"))
    return lists if nested else lists.select("customer_unique_id", F.inline("recommendations"))


def recommend_cold_start(customers_raw: DataFrame, inter: DataFrame, ranks: DataFrame, scores: DataFrame,
                         by: str = "nlp", k: int = 10) -> DataFrame:
    """Customers without interactions get the global top k of the chosen ranking, with nlp_score as score."""
    top = (
        ranks.filter((F.col("ranking") == by) & (F.col("scope") == "global") & (F.col("rank") <= k))
        .join(scores.select("product_id", "nlp_score"), "product_id", "left")
        .orderBy("rank")
        .collect()
    )
    # At most k rows: carried as a literal list, so no join with the customer table is needed.
    entries = F.array(
        *[
            F.struct(F.lit(int(r["rank"])).alias("rank"), F.lit(r["product_id"]).alias("product_id"),
                     F.lit(r["nlp_score"]).cast("double").alias("score"))
            for r in top
        ]
    ) if top else F.array().cast("array<struct<rank:int,product_id:string,score:double>>")
    cold = customers_raw.select("customer_unique_id").filter(F.col("customer_unique_id").isNotNull()).distinct().join(
        inter.select("customer_unique_id"), "customer_unique_id", "left_anti"
    )
    return cold.select("customer_unique_id", F.inline(entries))


def with_f1(rates: DataFrame) -> DataFrame:
    """Add the harmonic mean of precision and recall: 0 when both are 0, NULL when they are."""
    pr = F.col("precision") + F.col("recall")
    f1 = F.when(F.col("precision").isNull(), F.lit(None).cast("double")).when(pr == 0, F.lit(0.0)).otherwise(
        round_half_up((2 * F.col("precision") * F.col("recall")).cast("decimal(20,10)") / pr.cast("decimal(20,10)"), 4)
    )
    return rates.withColumn("f1", f1)


def evaluate_ranking(recs: DataFrame, holdout: DataFrame, k: int = 10, model: str = MODEL_BASELINE) -> DataFrame:
    """Hit rate, precision, recall and F1 at k against held-out products; rates NULL with no customers."""
    listed = recs.select("customer_unique_id", "product_id").distinct().withColumn("_hit", F.lit(True))
    marked = holdout.select("customer_unique_id", "product_id").join(listed, ["customer_unique_id", "product_id"], "left")
    one = marked.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_hit").isNotNull()).alias("hits"))
    p = ratio("hits", F.col("n") * F.lit(k), 4)
    r = ratio("hits", "n", 4)
    one = one.select(
        F.lit(model).alias("model"),
        F.col("n").alias("eligible_customers"),
        "hits",
        r.alias("hit_rate"),
        p.alias("precision"),
        r.alias("recall"),
    )
    return with_f1(one)


def compare_hits(base: DataFrame, sent: DataFrame, holdout: DataFrame) -> DataFrame:
    """One row: customers with a held-out product, and those for whom only the one or only the other list holds it."""
    pair = ["customer_unique_id", "product_id"]
    marked = holdout.select(*pair)
    for lists, mark in ((base, "_base"), (sent, "_sent")):
        marked = marked.join(lists.select(*pair).distinct().withColumn(mark, F.lit(True)), pair, "left")
    in_base, in_sent = F.col("_base").isNotNull(), F.col("_sent").isNotNull()
    return marked.agg(F.count(F.lit(1)).alias("eligible_customers"), F.count_if(in_base & ~in_sent).alias("only_baseline"),
                      F.count_if(in_sent & ~in_base).alias("only_sentiment"))


def lift_interval(hits: DataFrame, seed: int = 42, resamples: int = 100_000) -> DataFrame:
    """Add the difference of the hit rates, in points, and its 95% bootstrap interval to the row of compare_hits.

    A customer counts for one list, for the other, or for neither. How many of each kind a
    resample draws follows a multinomial distribution of the three counts, so resamples are
    drawn from the counts alone, whatever the number of customers.
    """
    n, only_base, only_sent = hits.first()
    lift = low = high = None
    if n:
        shares = [only_base / n, only_sent / n, (n - only_base - only_sent) / n]
        drawn = np.random.default_rng(seed).multinomial(n, shares, resamples)
        low, high = (float(x) for x in np.percentile(100 * (drawn[:, 1] - drawn[:, 0]) / n, [2.5, 97.5]))
        lift = 100 * (only_sent - only_base) / n
    return hits.sparkSession.createDataFrame(
        [(n, only_base, only_sent, lift, low, high)],
        "eligible_customers bigint, only_baseline bigint, only_sentiment bigint, lift_points double, low double, high double")


def evaluate_future(recs: DataFrame, future: DataFrame, k: int = 10, model: str = MODEL_BASELINE) -> DataFrame:
    """Hit rate, precision, recall and F1 at k against all products that each customer bought later."""
    pair = ["customer_unique_id", "product_id"]
    listed = recs.select(*pair).distinct().withColumn("_hit", F.lit(True))
    people = future.select(*pair).join(listed, pair, "left").groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("products"), F.count("_hit").alias("hits"))
    one = people.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("products"), F.lit(0)).alias("products"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"), F.count_if(F.col("hits") > 0).alias("reached"))
    return with_f1(one.select(
        F.lit(model).alias("model"), F.col("n").alias("eligible_customers"), F.col("products").alias("future_products"), "hits",
        ratio("reached", "n", 4).alias("hit_rate"), ratio("hits", F.col("n") * k, 4).alias("precision"),
        ratio("hits", "products", 4).alias("recall")))


def nest_recommendations(
    recs: DataFrame,
    customers: DataFrame | None = None,
    model: str = MODEL_SENTIMENT,
    generated_at: dt.datetime | None = None,
    max_customers: int | None = None,
) -> DataFrame:
    """One document per customer in `customers`: rank-ordered list, its length, model and generation time.

    Rows without a rank are ranked by score descending, then product_id. Lists that are
    nested already, one row for each customer, are taken as they are; they need no `customers`.
    """
    generated_at = generated_at or dt.datetime.now().replace(microsecond=0)
    lists = recs if "recommendations" in recs.columns else _ranked_lists(recs)
    missing = [c for c in ("score", "popularity_score", "sentiment_score")
               if c not in lists.schema["recommendations"].dataType.elementType.names]
    entry = lambda e: F.struct(e["rank"].alias("rank"), e["product_id"].alias("product_id"), *[
        (F.lit(None) if c in missing else e[c]).cast("double").alias(c) for c in ("score", "popularity_score", "sentiment_score")])
    docs = lists.select("customer_unique_id", F.transform("recommendations", entry).alias("recommendations"))
    if customers is not None:
        docs = customers.select("customer_unique_id").distinct().join(docs, "customer_unique_id", "left")
    if max_customers is not None:
        docs = docs.orderBy("customer_unique_id").limit(max_customers)
    none = F.array().cast("array<struct<rank:int,product_id:string,score:double,popularity_score:double,sentiment_score:double>>")
    return docs.withColumn("recommendations", F.coalesce("recommendations", none)).select(
        "customer_unique_id",
        "recommendations",
        F.size("recommendations").cast("int").alias("n_recommendations"),
        F.lit(model).alias("model"),
        F.lit(generated_at).cast("timestamp_ntz").alias("generated_at"),
    )


def _ranked_lists(recs: DataFrame) -> DataFrame:
    """The rows of each customer as one array in rank order; missing ranks come from the score."""
    for name, kind in {"rank": "int", "score": "double"}.items():
        if name not in recs.columns:
            recs = recs.withColumn(name, F.lit(None).cast(kind))
    w = Window.partitionBy("customer_unique_id").orderBy(F.desc_nulls_last("score"), "product_id")
    recs = recs.withColumn("rank", F.coalesce(F.col("rank").cast("int"), F.row_number().over(w)))
    entry = F.struct("rank", *[c for c in recs.columns if c not in ("rank", "customer_unique_id")])
    return recs.groupBy("customer_unique_id").agg(F.array_sort(F.collect_list(entry)).alias("recommendations"))


def flatten_recommendations(docs: DataFrame) -> DataFrame:
    """One row per list entry: customer_unique_id, product_id, rank, score."""
    return docs.select("customer_unique_id", F.inline("recommendations")).select(
        "customer_unique_id", "product_id", "rank", "score"
    )
