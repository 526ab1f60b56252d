"""The review classifier ranks held-out reviews, whatever their case and accents."""

import random

import pytest

from feira.operators.review_model import fit_review_model, labelled_reviews
from feira.plans.publish import review_sentiment_model
from feira.sources.tables import DECLARED_COLUMNS
from feira.sources.workspace import scratch_path

GOOD = ["ótimo", "recomendo", "rápido", "perfeito", "não atrasou"]
BAD = ["péssimo", "quebrado", "atrasou", "não recomendo", "errado"]


def reviews(spark, rows):
    """Raw reviews from (review id, score, message)."""
    columns = DECLARED_COLUMNS["order_reviews"]
    full = [(r, f"o{r}", score, None, message, None, None) for r, score, message in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in columns))


def test_good_reviews_rank_above_bad_ones(spark):
    """Made-up messages: words that fit the score among words that say nothing."""
    rnd, rows = random.Random(2), []
    for i in range(1500):
        score = rnd.choice("12345")
        words = rnd.choices(["produto", "entrega", "loja", "chegou", "caixa", "e", "o"], k=rnd.randint(2, 12))
        words.insert(rnd.randrange(len(words)), rnd.choice(GOOD if score > "3" else BAD))
        rows.append((f"r{i}", score, " ".join(words)))
    raw = reviews(spark, rows)
    split = labelled_reviews(raw)
    assert 200 < split.filter("is_test").count() < 280
    out = scratch_path(spark, "review-model")
    rated, metrics = review_sentiment_model(raw, out)
    found = rated.collect()
    assert len(found) == split.filter("is_test").count()
    good, bad = ([r.probability for r in found if r.label == label] for label in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in good for b in bad)
    assert wins >= 0.8 * len(good) * len(bad)
    figures = {r.metric: r.value for r in metrics.collect()}
    assert figures["accuracy"] == round(sum(r.label == r.prediction for r in found) / len(found), 4)
    assert figures["recall"] == round(sum(r.prediction for r in found if r.label) / len(good), 4)
    assert [r.probability for r in rated.collect()] == [r.probability for r in found]


def test_labels_and_equal_texts(spark):
    raw = reviews(spark, [("a", "5", "ÓTIMO, produto!"), ("b", "1", "otimo produto"), ("c", "3", "bom"), ("d", "4", "!!!"),
                          ("e", "", "bom"), ("f", "2", None), ("a", "5", "ÓTIMO, produto!")])
    found = {r.review_id: (r.label, r.normalized_text) for r in labelled_reviews(raw).collect()}
    assert found == {"a": (1, "otimo produto"), "b": (0, "otimo produto")}
    with pytest.raises(ValueError):
        fit_review_model(labelled_reviews(raw.limit(0)))
