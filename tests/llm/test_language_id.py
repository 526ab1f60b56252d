"""Languages are told apart by known words, then by n-grams, on documents that were not learned from."""

import random

from feira.llm.language_id import LanguageModel, fit_languages, identify_languages

SCHEMA = "doc_id long, text string, lang string, score string"


def documents(spark, count=300):
    """Texts in three made-up languages that share some words; one language holds most rows."""
    rnd, rows = random.Random(4), []
    syllables = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "öt", "ung", "ta"], "cc": ["ción", "el", "os", "ta"]}
    for i in range(count):
        lang = "aa" if i % 3 else rnd.choice(["bb", "cc"])
        words = ["".join(rnd.choices(syllables[lang], k=rnd.randint(1, 4))) for _ in range(rnd.randint(3, 40))]
        rows.append((i, " ".join(words).capitalize() + ".", lang, "x"))
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_accuracy(spark):
    rows = documents(spark)
    for kept in (100_000, 90):
        found = identify_languages(rows, fit_languages(rows.filter("doc_id >= 100"), kept)).join(
            rows.select("doc_id", "lang"), "doc_id").filter("doc_id < 100").collect()
        assert len(found) == 100 and sum(r.lang == r.lang_pred for r in found) >= 98
        assert all(0 <= r.score <= 1 for r in found)


def test_frequencies_by_hand(spark):
    rows = spark.createDataFrame([(1, "ab ab ab c", "x", ""), (2, "c d d d", "y", ""), (3, "d", None, "")], SCHEMA)
    model = fit_languages(rows)
    assert model.languages == ["x", "y"]
    assert abs(2.718281828 ** model.weights[model.words["ab"], 0] - 0.75) < 1e-5
    assert abs(2.718281828 ** model.weights[model.words["c"], 1] - 0.25) < 1e-5
    assert model.predict("AB")[0] == "x" and model.predict("d, c")[0] == "y"
    assert model.predict("zab")[0] == "x"  # no known word: 'ab ' is the longest known piece
    assert len(model._grams_of("dab")) == 1


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "aa", ""), (2, "", None, ""), (2, "12 !?", "bb", ""), (None, "taka", None, None),
                                  (4, "kalo " * 50000, "aa", ""), (5, "k" * 300000, "aa", ""), (5, "漢字", None, "")], SCHEMA)
    known = documents(spark)
    found = identify_languages(rows, fit_languages(known)).collect()
    assert [r.lang_pred for r in found[:3]] == ["und"] * 3 and found[3].lang_pred == "aa"
    assert len(found) == 7 and all(r.lang_pred in ("aa", "bb", "cc") for r in found[3:])
    for empty in (known.limit(0), known.withColumn("lang", known.lang.substr(9, 0).try_cast("int").cast("string"))):
        assert {r.lang_pred for r in identify_languages(known, fit_languages(empty)).collect()} == {"und"}
    assert identify_languages(rows.limit(0), fit_languages(rows)).count() == 0
    assert LanguageModel([], {}, {}, known).predict("a") == ("und", 0.0)
