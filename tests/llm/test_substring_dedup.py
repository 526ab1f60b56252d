"""Repeated passages equal those of a comparison of all windows."""

import hashlib
import random

import numpy as np
import pytest

from feira.llm.substring_dedup import COVER, PERIOD, cut_words, remove_repeated_passages, repeated_passages


def brute_force(documents):
    """(n_words, n_removed, digest) by id, from a table of all windows."""
    words = {i: (text or "").encode().split() for i, text in documents.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at:at + 13]), i)
    out = {}
    for i, of in words.items():
        gone = {at + k for at in range(len(of) - 12) if first[tuple(of[at:at + 13])] < i for k in range(13)}
        kept = [w for at, w in enumerate(of) if at not in gone]
        out[i] = len(of), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()
    return out


def corpus(seed):
    """Documents of made-up words that share passages of 8 to 40 words at random places."""
    rnd = random.Random(seed)
    passages = [[rnd.choice("abcdefghij") * 2 for _ in range(rnd.randint(8, 40))] for _ in range(6)]
    documents = {}
    for i in range(60):
        words = []
        for _ in range(rnd.randint(0, 4)):
            words += [f"w{rnd.randrange(10 ** 6)}" for _ in range(rnd.randint(0, 25))]
            passage = rnd.choice(passages)
            words += passage[rnd.randint(0, 3):len(passage) - rnd.randint(0, 3)]
        documents[i * 3 % 61] = rnd.choice([" ", "\n", "\t "]).join(words)
    return documents | {70: None, 71: "", 72: "la " * 500, 73: "la " * 40, 74: "é " * 13, 75: " é" * 14}


def test_cover_brings_any_two_positions_together():
    for a in range(PERIOD):
        for b in range(PERIOD):
            assert any((a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER for s in range(PERIOD))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    documents = corpus(seed)
    rows = [(i, text, "x") for i, text in documents.items()]
    rows += [rows[5], rows[5]]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    found = repeated_passages(table).collect()
    assert len(found) == len(rows)
    expected = brute_force(documents)
    assert sum(n for _, n, _ in expected.values()) > 300
    for row in found:
        assert tuple(row)[1:] == expected[row.doc_id], row.doc_id
    kept = remove_repeated_passages(table)
    assert kept.columns == table.columns
    for row in kept.collect():
        assert hashlib.sha256(b" ".join((row.text or "").encode().split())).hexdigest() == expected[row.doc_id][2]


def test_null_ids_come_last_and_empty_tables_stay_empty(spark):
    text = " ".join(map(str, range(20)))
    table = spark.createDataFrame([(None, text), (4, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_passages(table).collect()} == {None: 20, 4: 0}
    assert repeated_passages(table.limit(0)).count() == 0


def test_other_text_keeps_its_white_space():
    from feira.llm.substring_dedup import WINDOW_FACTOR, hash_windows, hash_words
    words = [b"%d" % k for k in range(13)]
    window = hash_windows(hash_words(b" ".join(words)), np.array([0]), 13, WINDOW_FACTOR).tobytes()
    assert cut_words(b" a\n b  " + b" ".join(words) + b" \n c\td ", window) == b" a\n b  c\td "
    assert cut_words(b"a  " + b"  ".join(words) + b"\n", window) == b"a  "
