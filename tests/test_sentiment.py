"""Text folding and lexicon scoring, on hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from feira.functions.sentiment import SHOPPING_LEXICON, Lexicon, score_tokens
from feira.functions.text import has_text, normalize_text
from feira.operators.sentiment import lexicon_coverage, product_sentiment_stats, sentiment_summary
from feira.sources.tables import schema_ddl

# (text, expected score, expected has_text); scores worked out by hand from the rules.
CASES = [
    ("Produto excelente, adorei a compra", 1.0, True),
    ("Produto ruim, nao gostei", -1.0, True),
    ("Nao gostei do produto", -1.0, True),
    ("Ótimo produto!", 1.0, True),
    ("sem defeito", 1.0, True),
    ("não tive problema", 0.0, True),
    ("ótimo, lindo, mas atrasado", 0.3333, True),
    ("não utilizei, parece bom", -0.5, True),
    ("nunca vi algo tão bom", 0.0, True),
    ("nem nada", 0.0, True),
    ("chegou ontem", 0.0, True),
    ("!!!", None, True),
    ("   ", None, False),
    ("", None, False),
    (None, None, False),
    ("bom😀ruim", 0.0, True),
    ("não gostei, não gostei, mas bom bom bom", -0.1111, True),
    ("bom…ruim", 0.0, True),
]


def test_scores_and_flags(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, t string")
    rows = df.select("i", score_tokens(normalize_text("t")).alias("s"), has_text("t").alias("h")).orderBy("i").collect()
    for r, (text, score, flag) in zip(rows, CASES):
        assert r["s"] == score, text
        assert r["h"] == flag, text


def test_fold_of_awkward_text(spark):
    folded = {
        "Ótimo produto!": "otimo produto", "bom😀ruim": "bomruim", "bom…ruim": "bom ruim",
        "½ kg ﬁno Ⅻ ㎏": "12 kg fino xii kg", "ÇÃO  é\tótimo\r\nSIM": "cao e otimo sim",
        "ℌello ＡＢＣ": "ello abc", "İstanbul ß": "istanbul", None: "",
    }
    df = spark.createDataFrame([(t,) for t in folded], "t string")
    assert [r[0] for r in df.select(normalize_text("t")).collect()] == list(folded.values())


def test_shopping_lexicon_gets_the_sign_right(spark):
    signs = {"Produto excelente, adorei a compra": 1, "Produto ruim, nao gostei": -1, "Nao gostei do produto": -1,
             "Ainda não recebi": -1, "Chegou rápido e sem defeito": 1, "Comprei na terça": 0}
    df = spark.createDataFrame([(t,) for t in signs], "t string")
    scores = [r[0] for r in df.select(score_tokens(normalize_text("t"), SHOPPING_LEXICON)).collect()]
    assert [(s > 0) - (s < 0) for s in scores] == list(signs.values())


def test_lexicon_coverage_per_star_score(spark):
    # Made-up reviews; the second row repeats the first.
    texts = [("a", "5", "Adorei"), ("a", "5", "Adorei"), ("b", "5", "chegou ontem"), ("c", "5", None), ("d", "1", "lindo mas ruim"),
             ("e", "9", "péssimo")]
    reviews = spark.createDataFrame([(i, i, score, None, text, None, None) for i, score, text in texts], schema_ddl("order_reviews"))
    rows = {tuple(r) for r in lexicon_coverage(reviews).collect()}
    assert rows == {(5, 2, 1, 1.0), (1, 1, 1, 0.0), (None, 1, 1, -1.0)}


def test_phrase_is_a_substring_and_counts_once(spark):
    lex = Lexicon(positive=("bom",), negative=(), negators=(), phrases=("nao util",))
    df = spark.createDataFrame([("nao utilizei nao utilizei bom",)], "t string")
    assert df.select(score_tokens(normalize_text("t"), lex)).first()[0] == round((1 - 2) / 3, 4)


def test_summary_of_four_reviews(spark):
    df = spark.createDataFrame([("muito bom",), ("excelente",), ("ruim",), ("nao gostei",)], "t string")
    scored = df.select(score_tokens(normalize_text("t")).alias("sentiment_score"))
    r = sentiment_summary(scored).first()
    assert (r["mean"], r["count"], r["coverage"]) == (0.0, 4, 4)


def test_summary_on_empty_input_is_one_zero_row(spark):
    empty = spark.createDataFrame([], "sentiment_score double")
    assert [tuple(r) for r in sentiment_summary(empty).collect()] == [(0.0, 0, 0)]
    stats = product_sentiment_stats(spark.createDataFrame([], "sentiment_score double")).first()
    assert stats["products"] == 0 and stats["mean_score"] is None
