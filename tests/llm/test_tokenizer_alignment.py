"""Alignment equals a plain count over the libraries' own tokens."""

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from feira.llm.tokenizer_alignment import align_tokenizers
from feira.llm.tokenizer_files import read_vocabulary


def brute_force(texts):
    first = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json").decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=read_vocabulary("piece_bpe_32k.model"))
    rows = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        pieces = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
                  for p in map(second.id_to_piece, b)]
        if not text or b"".join(pieces) != (" " + text).encode():
            rows.append((0, 0, [], ""))
            continue
        ends, at = {}, 0
        for i, piece in zip(b, pieces):
            at += len(piece)
            ends[at] = i
        groups, links, left, done = [], [], [], 0
        at = 0
        for i in a.ids:
            at += len(first.id_to_token(i))  # one letter stands for each byte
            left.append(i)
            if at in ends:
                right = [ends[k] for k in sorted(ends) if done < k <= at]
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                links.append((i, ends[at]))
                left, done = [], at
        rows.append((len(a.ids), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for _, _, links, _ in rows for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links),
             sum(counts[x] for x in links), digest) for n_a, n_b, links, digest in rows]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("feira.llm.tokenizer_alignment.BLOCK", 300)  # many runs to merge
    rnd = random.Random(6)
    # Made up for the test: words, accents, signs outside both vocabularies, names of special tokens, odd white space.
    parts = ["the", "tokenization", "Straße", "déjà", " ", "  ", "\n", "漢字", "🙂", "́", "12345", "<s>", "<|endoftext|>", "...", "\t", "ing"]
    texts = ["".join(rnd.choice(parts) + rnd.choice(["", " "]) for _ in range(rnd.randint(1, 60))) for _ in range(120)]
    texts += [None, "", " ", "\n", "▁", "a ▁b", "the the the", "the the the", "word " * 3000, " " * 200_000]
    rows = spark.createDataFrame([(i if i else None, x, 7) for i, x in enumerate(texts)], "doc_id long, text string, n_a int")
    found = {r.doc_id or 0: tuple(r)[1:] for r in align_tokenizers(rows.repartition(5)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_empty_table_and_empty_texts(spark):
    rows = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert [tuple(r) for r in align_tokenizers(rows).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2
    assert align_tokenizers(rows.limit(0)).count() == 0
