"""Packing keeps every token exactly once and leaves no padding."""

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from feira.llm.packing import WordIds, closest_fill, pack_documents
from feira.llm.tokenizer_files import read_vocabulary


def library():
    tokenizer = Tokenizer.from_str(read_vocabulary("word_bpe_49k.json").decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_closest_fill_equals_brute_force():
    rnd = random.Random(3)
    for _ in range(200):
        pieces = [rnd.randint(1, 30) for _ in range(rnd.randint(0, 9))]
        room = rnd.randint(0, 80)
        counts = {x: pieces.count(x) for x in pieces}
        best = max(sum(c) for n in range(len(pieces) + 1) for c in itertools.combinations(pieces, n) if sum(c) <= room)
        taken = closest_fill(counts, room)
        assert sum(k * n for k, n in taken.items()) == best
        assert all(n <= counts[k] for k, n in taken.items())


def test_word_memory_equals_the_library():
    words, tokenizer, rnd = WordIds(read_vocabulary("word_bpe_49k.json")), library(), random.Random(5)
    # Made up for the test: signs in runs, contractions, accents as separate characters, special tokens.
    pieces = ["The", "stop", ".", ",", "...", ".,", "'s", "'S", "É", "é", " ́", " ", "\n", " ", "12", "Σ",
              "<|endoftext|>", "<|ENDOFTEXT|>", "İ", "!", "x"]
    for _ in range(3000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(0, 12)))
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == \
            tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_and_forgetting_equal_the_library(monkeypatch):
    monkeypatch.setattr("feira.llm.packing.REMEMBERED_WORDS", 40)
    words, tokenizer, rnd = WordIds(read_vocabulary("word_bpe_49k.json")), library(), random.Random(7)
    letters = "abcdeÉéßÿªµ×÷"
    for _ in range(300):
        text = " ".join("".join(rnd.choices(letters, k=rnd.randint(1, 9))) + rnd.choice(["", "", ",", ".", "..", "7"])
                        for _ in range(rnd.randint(0, 60)))
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == \
            tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_token_once_and_no_padding(spark):
    rnd = random.Random(1)
    texts = [" ".join(rnd.choices(["alpha", "beta,", "Gamma.", "delta"], k=rnd.choice([0, 1, 7, 40, 333]))) for _ in range(60)]
    texts += [None, "", "long " * 1500]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, sequence_id string"), window=256,
                            with_ids=True).collect()
    tokenizer, of_doc, of_sequence = library(), defaultdict(list), defaultdict(list)
    for piece in pieces:
        of_doc[piece.doc_id].append(piece)
        of_sequence[piece.sequence_id].append(piece)
    assert len(of_doc) == len(texts)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for piece in sorted(of_doc[i], key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert np.frombuffer(piece.ids, "<u4").tolist() == ids[at:at + piece.length]
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[at:at + piece.length], "<u4").tobytes())
            at += piece.length
        assert at == len(ids)
    for sequence in of_sequence.values():
        at = 0
        for piece in sorted(sequence, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 256 and at & (at - 1) == 0


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], schema)
    assert sorted(str(p.doc_id) for p in pack_documents(rows).filter("start = 0").collect()) == ["1", "1", "None"]
    assert pack_documents(spark.createDataFrame([], schema)).count() == 0
