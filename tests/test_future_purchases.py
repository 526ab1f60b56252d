"""Evaluation against later purchases, with figures worked by hand."""

from feira.operators.recommend import evaluate_future

PAIR = "customer_unique_id string, product_id string"


def test_every_later_product_counts(spark):
    future = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u2", "c"), ("u3", "d")], PAIR)
    lists = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u2", "x"), ("u9", "d")], PAIR)
    # Precision 2 / (3 * 2), recall 2 / 4, F1 from the rounded rates.
    assert tuple(evaluate_future(lists, future, 2, "m").first()) == ("m", 3, 4, 2, 0.3333, 0.3333, 0.5, 0.4)


def test_nobody_to_judge(spark):
    nobody = spark.createDataFrame([], PAIR)
    assert tuple(evaluate_future(nobody, nobody, 2, "m").first()) == ("m", 0, 0, 0, None, None, None, None)
