"""The token automaton gives the ids of the tokenizers library and restores every text."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from feira.llm.bpe_automaton import TokenAutomaton, decode_documents, encode_documents, verify_round_trip
from feira.llm.tokenizer_files import read_vocabulary

# Texts made up for the test: white space of all kinds, long runs, other scripts, a special token written out.
ODD_TEXTS = ["", " ", "a", "  two  spaces ", "line\r\n\nbreaks\t\tand tabs", "don't we'll I'M", "naïve café ١٢٣ Ⅷ 😀😀",
             "no break　space\x1f\x85", "x" * 3000, "ab" * 2000, " " * 2000, "-" * 999 + "1",
             "stop<|endoftext|>go <|endoftext|>", "\x00�"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_equal_those_of_the_library(vocabulary, library):
    machine, rnd = TokenAutomaton(vocabulary), random.Random(7)
    pieces = ["th", "e", "ing", " ", "  ", "\n", "a", "aa", "é", "'s", ",", "1", "😀", "<|endoftext|>", "ß", "St", "re"]
    texts = ODD_TEXTS + ["".join(rnd.choices(pieces, k=rnd.randint(1, 50))) for _ in range(3000)]
    for text in texts:
        ids = machine.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert machine.decode(ids).decode() == text


def test_documents_keep_every_row(spark, vocabulary, library):
    rows = [(i, text, 5) for i, text in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], 1), (None, "the end", 0), (99, None, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    encoded = encode_documents(documents, vocabulary)
    decoded = decode_documents(encoded, vocabulary).collect()
    key = lambda row: (str(row[0]), row[1])
    assert sorted(map(tuple, decoded), key=key) == sorted(((i, text or "") for i, text, _ in rows), key=key)
    counts = sorted((str(r.doc_id), r.n_tokens) for r in verify_round_trip(documents, vocabulary).collect())
    assert counts == sorted((str(i), len(library.encode(text or "", add_special_tokens=False).ids)) for i, text, _ in rows)


def test_empty_table(spark, vocabulary):
    assert verify_round_trip(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
