"""The bounded category walk equals a brute-force walk on small random inputs."""

import random

from feira.operators import recommend
from feira.operators.recommend import category_walk


def brute_walk(cust_cats, excl, cat_ranks, glob, pool):
    out = {}
    for c, cats in cust_cats.items():
        taken = []
        for cat in sorted(cats):
            for p in cat_ranks.get(cat, []):
                if len(taken) >= pool:
                    break
                if p not in excl.get(c, set()) and p not in taken:
                    taken.append(p)
        for p in glob:
            if len(taken) >= pool:
                break
            if p not in excl.get(c, set()) and p not in taken:
                taken.append(p)
        out[c] = taken
    return out


def test_bounded_walk_matches_brute_force(spark):
    rnd = random.Random(7)
    cats = [f"k{i}" for i in range(4)]
    products = [(f"p{i:02d}", rnd.choice(cats)) for i in range(30)]
    glob = [p for p, _ in products]
    rnd.shuffle(glob)
    cat_ranks = {}
    for p in glob:
        cat_ranks.setdefault(dict(products)[p], []).append(p)
    cust_cats, excl = {}, {}
    for c in range(25):
        cid = f"c{c:02d}"
        cust_cats[cid] = set(rnd.sample(cats, rnd.randint(1, 3)))
        # some customers exclude almost everything, so the global fill is exercised
        excl[cid] = set(rnd.sample(glob, rnd.choice([0, 2, 10, 28])))
    cc = spark.createDataFrame([(c, k) for c, ks in cust_cats.items() for k in ks], "customer_unique_id string, category string")
    ex = spark.createDataFrame([(c, p) for c, ps in excl.items() for p in ps] or [("none", "none")],
                               "customer_unique_id string, product_id string")
    cr = spark.createDataFrame([(k, i + 1, p) for k, ps in cat_ranks.items() for i, p in enumerate(ps)],
                               "category string, rank int, product_id string")
    gr = spark.createDataFrame([(i + 1, p) for i, p in enumerate(glob)], "rank int, product_id string")
    for pool, many in ((3, 200), (10, 200), (3, 5), (10, 1)):
        got = {}
        for r in category_walk(cc, ex, cr, gr, pool, many).orderBy("customer_unique_id", "pool_pos").collect():
            got.setdefault(r["customer_unique_id"], []).append(r["product_id"])
        want = {c: v for c, v in brute_walk(cust_cats, excl, cat_ranks, glob, pool).items() if v}
        assert got == want


def test_one_heavy_buyer_leaves_other_arrays_short(spark, monkeypatch):
    """A buyer of 100,000 products among ordinary ones: no array reaches further than the others need."""
    products = spark.range(1, 100_101).selectExpr("cast(id AS int) AS rank", "concat('p', id) AS product_id")
    ranks = products.selectExpr("'k' AS category", "rank", "product_id")
    people = spark.createDataFrame([("heavy", "k"), ("light", "k")], "customer_unique_id string, category string")
    exclude = products.filter("rank <= 100000").selectExpr("'heavy' AS customer_unique_id", "product_id").union(
        spark.createDataFrame([("light", "p2")]))
    by_arrays, longest = recommend._walk_by_arrays, []

    def watched(categories, excluded, *args):
        longest.append(excluded.groupBy("customer_unique_id").count().agg({"count": "max"}).first()[0])
        return by_arrays(categories, excluded, *args)

    monkeypatch.setattr(recommend, "_walk_by_arrays", watched)
    got = {(r.customer_unique_id, r.pool_pos): r.product_id for r in category_walk(people, exclude, ranks, products, 3).collect()}
    assert longest == [1]
    assert got == {("light", 1): "p1", ("light", 2): "p3", ("light", 3): "p4",
                   ("heavy", 1): "p100001", ("heavy", 2): "p100002", ("heavy", 3): "p100003"}


def test_lists_are_made_in_place_and_in_order(spark):
    """Once customers are dealt, neither lists nor their score components are exchanged, also beside a heavy buyer."""
    ranks = spark.createDataFrame(
        [("nlp", scope, f"p{i}", "k" if scope == "category" else None, i + 1) for scope in ("category", "global") for i in range(9)],
        "ranking string, scope string, product_id string, category string, rank int")
    scores = spark.range(9).selectExpr("concat('p', id) AS product_id", "1 - id / 10D AS nlp_score", "0.5D AS popularity_norm", "0.5D AS adjusted")
    people = spark.createDataFrame([(f"c{i}", "k") for i in (3, 1, 2, 0)] * 2, "customer_unique_id string, category string")
    for bought in (["p0"], [f"p{i % 8}" for i in range(300)]):
        exclude = spark.createDataFrame([("c1", p) for p in bought], "customer_unique_id string, product_id string")
        lists = recommend.recommend_sentiment(people, exclude, ranks, scores, 2, 3, nested=True)
        assert "Exchange hashpartitioning(customer_unique_id" not in lists._jdf.queryExecution().executedPlan().toString()
        got = [(r.customer_unique_id, [e.product_id for e in r.recommendations]) for r in lists.collect()]
        left = [f"p{i}" for i in range(9) if f"p{i}" not in bought][:2]
        assert got == [("c0", ["p0", "p1"]), ("c1", left), ("c2", ["p0", "p1"]), ("c3", ["p0", "p1"])]


def test_two_rankings_for_the_same_customers_deal_them_once(spark, monkeypatch):
    ranks = spark.createDataFrame(
        [(ranking, scope, f"p{i}", "k" if scope == "category" else None, place + 1)
         for ranking, order in (("popularity", range(5)), ("nlp", reversed(range(5)))) for place, i in enumerate(order)
         for scope in ("category", "global")],
        "ranking string, scope string, product_id string, category string, rank int")
    scores = spark.range(5).selectExpr("concat('p', id) AS product_id", "id / 10D AS nlp_score", "0.5D AS popularity_norm", "0.5D AS adjusted")
    people = spark.createDataFrame([("c1", "k"), ("c0", "k"), ("c1", "k")], "customer_unique_id string, category string")
    # Whoever only excludes products has no list.
    exclude = spark.createDataFrame([("c1", "p0"), ("c1", "p4"), ("c2", "p1")], "customer_unique_id string, product_id string")
    deal, dealt = recommend._people, []
    monkeypatch.setattr(recommend, "_people", lambda *args: dealt.append(1) or deal(*args))
    same = recommend.SameCustomers()
    by_sales = recommend.recommend_baseline(people, exclude, ranks, 2, nested=True, same=same)
    by_score = recommend.recommend_sentiment(people, exclude, ranks, scores, 2, nested=True, same=same)
    lists = lambda found: [(r.customer_unique_id, [e.product_id for e in r.recommendations]) for r in found.collect()]
    assert lists(by_sales) == [("c0", ["p0", "p1"]), ("c1", ["p1", "p2"])]
    assert lists(by_score) == [("c0", ["p4", "p3"]), ("c1", ["p3", "p2"])]
    assert len(dealt) == 1
