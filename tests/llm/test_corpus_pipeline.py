"""The pipeline over the smallest tables: every stage takes effect and keeps the documents' columns."""

import os

import corpus_pipeline


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.schema.names, {row.doc_id: row.text for row in docs.collect()}
    changed = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.schema.names == columns, name
        after = {row.doc_id: row.text for row in docs.collect()}
        assert after.keys() <= before.keys()
        changed.append(after != before)
        before = after
    assert sum(changed) >= 3
    pieces = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in pieces.collect()} == before.keys()


def test_odd_rows_pass_every_stage(spark):
    """Nulls, empty and very long texts, repeated rows and columns named like those the stages work with."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    long = " ".join(f"word{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n\n "), (4, "one two"), (4, "one two"), (5, long), (None, "a text without an id, made up"), (None, None),
            (6, "A line that two documents share\nand one of its own"), (7, "a line that two documents share \nand another one here")]
    clashing = ("score", "predicted", "key", "fingerprint", "component_id", "line", "start", "length", "sequence_id")
    schema = "doc_id long, text string, " + ", ".join(f"{name} string" for name in clashing)
    made_up = spark.createDataFrame([row + ("x",) * len(clashing) for row in rows], schema)
    for docs in (made_up, made_up.limit(0)):
        empty = docs.isEmpty()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder).checkpoint()
            assert docs.schema.names == made_up.schema.names, name
            assert docs.filter("score <> 'x' OR length <> 'x'").isEmpty(), name
            kept = {row.doc_id for row in docs.select("doc_id").collect()}
            # Texts without words are near copies of each other: the smallest id stays for them.
            assert kept == (set() if empty else {None, 1, 4, 5, 6, 7} | ({2, 3} if name in ("toxicity", "line dedup") else set())), name
        pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert pieces.isEmpty() == empty
        assert pieces.filter("length > 4096").isEmpty()
