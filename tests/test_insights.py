"""Buyers of month spans, words of complaints, lookups by product and the lift interval, against plain counts."""

import math
import os
import random

import pytest

from feira.functions.sentiment import Lexicon
from feira.operators import buyers as Y
from feira.operators import recommend as R
from feira.operators.review_words import complaint_words
from feira.operators.serving import customers_for_product, customers_of_products
from feira.sources.tables import schema_ddl
from feira.sources.workspace import scratch_path

PAIR = "customer_unique_id string, product_id string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_people_count_once_in_any_span(spark):
    rnd = random.Random(3)
    months = ["2022-11", "2022-12", "2023-02"]
    bought = [(rnd.choice(months), f"u{rnd.randrange(3000)}") for _ in range(6000)]
    table = spark.createDataFrame(bought + bought[:50], "purchase_month string, customer_unique_id string")
    path = scratch_path(spark, "buyers")
    Y.write_month_summaries(table, path)
    found = {(r.from_month, r.to_month): r.buyers for r in Y.buyers_in_spans(Y.read_month_summaries(spark, path)).collect()}
    assert len(found) == 6
    for (first, last), buyers in found.items():
        exact = len({u for m, u in bought if first <= m <= last})
        assert first <= last and abs(buyers - exact) <= 0.05 * exact

    # New orders of one month leave the other months' files alone.
    folder = f"{path}/purchase_month=2022-11".removeprefix("file:")
    before = {f: os.stat(f"{folder}/{f}").st_mtime_ns for f in os.listdir(folder)}
    Y.write_month_summaries(table.filter("purchase_month = '2023-02'").limit(1), path)
    again = {(r.from_month, r.to_month): r.buyers for r in Y.buyers_in_spans(Y.read_month_summaries(spark, path)).collect()}
    assert again["2023-02", "2023-02"] == 1 and again["2022-11", "2022-12"] == found["2022-11", "2022-12"]
    assert {f: os.stat(f"{folder}/{f}").st_mtime_ns for f in os.listdir(folder)} == before


def test_no_months(spark):
    summaries = spark.createDataFrame([], "buyers binary, purchase_month string")
    assert Y.buyers_in_spans(summaries).count() == 0


def test_words_of_complaints(spark):
    review = lambda number, score, text: (f"r{number}", f"o{number}", score, None, text, None, None)
    texts = [review(1, "1", "Péssimo! pessimo, atrasou"), review(2, "2", "atrasou"), review(3, "5", "ótimo"), review(4, "4", "OTIMO atrasou"),
             review(5, "3", "regular"), review(6, "1", "!!!"), review(7, "x", "nada"), review(8, "5", None)]
    table = spark.createDataFrame([*texts, texts[0]], schema_ddl("order_reviews"))
    odds = lambda count, of: math.log((count + 0.5) / (of - count + 0.5))
    found = {r.word: tuple(r)[1:] for r in complaint_words(table, Lexicon(("otimo",), ("pessimo",), ("nao",))).collect()}
    assert found == {
        "pessimo": (1, 0, pytest.approx(odds(1, 2) - odds(0, 2)), True), "atrasou": (2, 1, pytest.approx(odds(2, 2) - odds(1, 2)), False),
        "otimo": (0, 2, pytest.approx(odds(0, 2) - odds(2, 2)), True)}
    assert complaint_words(table.limit(0)).count() == 0


def test_customers_of_many_products(spark, monkeypatch):
    entry = "struct<rank:int,product_id:string,score:double,popularity_score:double,sentiment_score:double>"
    docs = spark.createDataFrame(
        [("u1", [(1, "a", 0.9, None, None), (2, "b", 0.5, None, None)]), ("u2", [(1, "b", 0.7, None, None)]), ("u3", [])],
        f"customer_unique_id string, recommendations array<{entry}>")
    path = scratch_path(spark, "entries")
    R.flatten_recommendations(docs).orderBy("product_id").write.parquet(path)
    entries = spark.read.parquet(path)
    asked = spark.createDataFrame([("b",), ("b",), ("zz",), (None,), ("",)], "product_id string")
    expected = sorted([("b", *r) for r in rows(customers_for_product(docs, "b"))] + [("", None, None, None), ("zz", None, None, None)], key=str)
    assert rows(customers_of_products(entries, asked)) == expected
    assert "In(product_id" in customers_of_products(entries, asked)._jdf.queryExecution().toString()
    monkeypatch.setattr("feira.operators.serving.MOST_FILTERED_IDS", 1)
    assert rows(customers_of_products(entries, asked)) == expected
    assert rows(customers_of_products(entries, asked.limit(0))) == []


def test_lift_interval_equals_drawing_customers(spark):
    holdout = spark.createDataFrame([(f"u{i}", "p") for i in range(400)], PAIR)
    base = spark.createDataFrame([(f"u{i}", "p") for i in range(40)] + [("u99", "q")], PAIR)
    sent = spark.createDataFrame([(f"u{i}", "p") for i in range(20, 70)], PAIR)
    hits = R.compare_hits(base, sent, holdout)
    assert tuple(hits.first()) == (400, 20, 30)
    found = R.lift_interval(hits).first()
    assert found.lift_points == 2.5 and found == R.lift_interval(hits).first()
    rnd, outcomes = random.Random(1), [-1] * 20 + [1] * 30 + [0] * 350
    drawn = sorted(sum(rnd.choices(outcomes, k=400)) / 4 for _ in range(4000))
    assert abs(found.low - drawn[100]) <= 0.5 and abs(found.high - drawn[3900]) <= 0.5
    assert tuple(R.lift_interval(R.compare_hits(base, sent, holdout.limit(0))).first()) == (0, 0, 0, None, None, None)
