"""Tokens of sections add up to those of the whole document."""

import random

import numpy as np
from pyspark.sql import functions as F

from feira.llm.bpe_automaton import automaton
from feira.llm.byte_level import encoder
from feira.llm.token_attribution import attribute, count_section_tokens
from feira.llm.tokenizer_files import read_vocabulary


def brute_force(token_ends, section_ends):
    counts, crossing, at = [0] * len(section_ends), [0] * len(section_ends), 0
    for end in token_ends:
        shares = [max(0, min(end, b) - max(at, a)) for a, b in zip([0, *section_ends], section_ends)]
        owner = shares.index(max(shares))
        counts[owner] += 1
        crossing[owner] += shares[owner] < end - at
        at = end
    return counts, crossing


def test_attribution_equals_brute_force():
    rnd = random.Random(4)
    for _ in range(300):
        size = rnd.randint(1, 40)
        cut = lambda: [*sorted(rnd.sample(range(1, size), rnd.randint(0, min(size - 1, 9)))), size]
        tokens, sections = cut(), cut()
        found = attribute(np.array(tokens), np.array(sections))
        assert tuple(x.tolist() for x in found) == brute_force(tokens, sections)


def test_sections_add_up(spark):
    texts = ["one\ntwo three\n\n\nfour", "é\n", "", None, "\n\n", "a" * 5000 + "\n" + "word " * 20000]
    documents = spark.createDataFrame([(i, t, "src", 1) for i, t in enumerate(texts)] + [(None, "null id", "src", 1)],
                                      "doc_id long, text string, source string, n_tokens int")
    encoding = encoder(read_vocabulary("byte_bpe_50k.tiktoken"))
    for fields in (("text",), ("source", "text")):
        rows = count_section_tokens(documents, fields).groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n"), F.sum("n_bytes").alias("b"), F.count("*").alias("sections")).collect()
        assert len(rows) == len(texts) + 1
        for row in rows:
            text = "null id" if row.doc_id is None else texts[row.doc_id] or ""
            text = text if len(fields) == 1 else f"src\n{text}"
            assert (row.n, row.b) == (len(encoding.encode(text)), len(text.encode()))
            assert row.sections == (text.count("\n") + 1 if len(fields) == 1 else 2)
    assert count_section_tokens(documents.limit(0)).count() == 0


def test_very_long_white_space(spark):
    machine = automaton(read_vocabulary("byte_bpe_50k.json"))
    texts = ["\n" * 100_001 + "end", "a" + " " * 100_000 + "\tc d"]
    whole = encoder(read_vocabulary("byte_bpe_50k.tiktoken"))
    assert all(np.array(whole.encode(x), "<u4").tobytes() == machine.encode(x) for x in texts)
    documents = spark.createDataFrame([(1, " " * 2_000_000)], "doc_id long, text string")
    # All spaces of a run are cut alike, so a thousandth of them has a thousandth of the tokens.
    assert count_section_tokens(documents).first().n_tokens == 1000 * len(machine.encode(" " * 2000)) // 4
