"""Repeated lines equal those of a plain count, also after documents came and went."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from feira.llm.line_dedup import (CuckooFilter, add_documents, build_index, drop_repeated_lines, remove_documents,
                                  repeated_lines)

BLANKS = " \t\n\r\x0b\x0c"


def key(line):
    return line.strip(BLANKS).translate({c: c + 32 for c in range(65, 91)})


def brute_force(documents):
    first = defaultdict(set)
    for i, text in documents.items():
        for line in (text or "").split("\n"):
            first[key(line)].add(i)
    out = {}
    for i, text in documents.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(first[key(x)]) == i]
        out[i] = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return out


def corpus(seed, ids):
    rnd = random.Random(seed)
    shared = ["All rights reserved", "  ALL RIGHTS RESERVED\t", "é" * 9, "é" * 10, "É" * 10, "short", "", "nine char",
              "ten chars!", "Subscribe to our letter \r"]
    return {i: "\n".join(rnd.choice([*shared, f"line number {rnd.randrange(10 ** 6)}"]) for _ in range(rnd.randint(0, 12)))
            for i in ids}


def as_rows(found):
    return {r.doc_id: tuple(r)[1:] for r in found.collect()}


def test_filter_learns_and_forgets():
    values = np.random.default_rng(1).integers(0, 1 << 63, 20000, np.uint64) * np.uint64(2)
    held = CuckooFilter.of(values[:10000])
    assert held.contains(values[:10000]).all()
    assert held.contains(values[10000:]).mean() < 0.01
    for value in values[:5000].tolist():
        held.remove(value)
    assert held.contains(values[5000:10000]).all()
    assert held.contains(values[:5000]).mean() < 0.01


def test_equals_brute_force(spark):
    documents = corpus(1, range(80)) | {90: None, 91: "", 92: "All rights reserved\n" * 3000}
    rows = [(i, text, "x") for i, text in documents.items()]
    table = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, keys string")
    assert repeated_lines(table).count() == len(rows) + 1
    assert as_rows(repeated_lines(table)) == brute_force(documents)
    kept = drop_repeated_lines(table)
    assert kept.columns == table.columns
    assert {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in kept.collect()} == \
        {i: digest for i, (_, _, digest) in brute_force(documents).items()}


def test_adding_and_removing_documents_is_reversible(spark):
    table = lambda documents: spark.createDataFrame([*documents.items()], "doc_id long, text string")
    early, late = corpus(2, range(20, 60)), corpus(3, range(20))
    index = build_index(table(early), shards=3)
    grown = add_documents(index, table(late), shards=3)
    assert as_rows(repeated_lines(table(early | late), grown)) == brute_force(early | late)
    gone = [*range(0, 60, 2)]
    left = {i: text for i, text in (early | late).items() if i % 2}
    shrunk = remove_documents(grown, spark.createDataFrame([(i,) for i in gone], "doc_id long"))
    assert as_rows(repeated_lines(table(left), shrunk)) == brute_force(left)


def test_null_ids_and_empty_table(spark):
    table = spark.createDataFrame([(None, "one long line"), (3, "one long line")], "doc_id long, text string")
    assert {r.doc_id: r.n_dropped for r in repeated_lines(table).collect()} == {None: 1, 3: 0}
    assert repeated_lines(table.limit(0)).count() == 0
