"""Both classifiers separate held-out documents and accept odd rows."""

import random

from pyspark.sql import functions as F

from feira.llm.labelled import labelled_sample
from feira.llm.quality_ranking import fit_quality, score_quality
from feira.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, score string, label string"


def tables(spark, spoil, seed):
    """300 documents of made-up words; `spoil` changes the words of every third. Labels cover the first 200."""
    rnd, rows, labels = random.Random(seed), [], []
    for i in range(300):
        words = [rnd.choice("abcdefgh") + rnd.choice(["ta", "re", "mo"]) + rnd.choice("lnrs") for _ in range(rnd.randint(20, 90))]
        rows.append((i, " ".join(spoil(words, rnd) if i % 3 == 0 else words), "x", "y"))
        labels.append((i, int(i % 3 == 0)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels[:200], "doc_id long, label int")


def insult(words, rnd):
    words[rnd.randrange(len(words))] = rnd.choice(["Dunce,", "dunce"])
    words[rnd.randrange(len(words))] = "OAF."
    return words


def test_toxicity_on_held_out_documents(spark):
    documents, labels = tables(spark, insult, 1)
    model = fit_toxicity(documents, labels)
    held_out = score_toxicity(documents, model).filter("doc_id >= 200").collect()
    assert sum(r.predicted == int(r.doc_id % 3 == 0) for r in held_out) >= 95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in held_out)
    kept = drop_toxic(documents, model)
    assert kept.columns == documents.columns
    assert kept.count() == score_toxicity(documents, model).filter("predicted = 0").count()


def test_quality_on_held_out_documents(spark):
    documents, labels = tables(spark, lambda words, rnd: [w + rnd.choice(["", "###", "$$"]) for w in words], 2)
    model = fit_quality(documents, labels.withColumn("label", 1 - F.col("label")))
    held_out = score_quality(documents, model).filter("doc_id >= 200").collect()
    assert sum(r.predicted == int(r.doc_id % 3 != 0) for r in held_out) >= 95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in held_out)


def test_quality_learns_from_every_labelled_document(spark):
    """One document among 12,000 is of low quality; it alone tells what low quality is."""
    plain = spark.range(12_000).selectExpr("id AS doc_id", "concat('some plain words number ', id) AS text")
    order = [row.doc_id for row in plain.orderBy(F.xxhash64("doc_id")).collect()]
    for odd in (order[0], order[-1]):
        documents = plain.withColumn("text", F.when(F.col("doc_id") == odd, "### $$$ ### $$$").otherwise(F.col("text")))
        model = fit_quality(documents, documents.selectExpr("doc_id", f"int(doc_id != {odd}) AS label"))
        assert [r.doc_id for r in score_quality(documents, model).filter("predicted = 0").collect()] == [odd]


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, None, None), (2, "", "", ""), (2, "", "", ""), (None, "dunce", "a", "b"), (3, "word " * 30000, "", "")]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(1, None), (2, 0), (None, 1)], "doc_id long, label int")
    none = spark.createDataFrame([], SCHEMA)
    for fit, score in ((fit_toxicity, score_toxicity), (fit_quality, score_quality)):
        for known in (labels, labels.limit(0)):
            found = score(documents, fit(documents, known)).collect()
            assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
            assert len({r.score for r in found if r.doc_id in (1, 2)}) == 1
        assert score(none, fit(none, labels)).count() == 0


def test_the_sample_is_the_first_ids_in_hash_order(spark):
    documents = spark.range(3000).selectExpr("id AS doc_id", "'text' AS text")
    labels = documents.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS label")
    labels = labels.union(labels.selectExpr("doc_id", "0"))  # the larger label of an id holds
    first = [row.doc_id for row in documents.orderBy(F.xxhash64("doc_id")).collect()]
    for rows in (1, 700, 3000, 5000):
        found = labelled_sample(documents, labels, rows).collect()
        assert {(row.doc_id, row.label) for row in found} == {(i, i % 2) for i in first[:rows]} and len(found) == min(rows, 3000)
