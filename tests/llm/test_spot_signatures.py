"""Fingerprints follow the text, and the search finds what comparing all pairs finds."""

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from feira.llm.spot_signatures import COMMON_WORDS, compare_with_edits, fingerprint, likeness, signatures, similar_texts


def texts(seed, size=60):
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["the", "of", "und", "le"]) if rnd.random() < 0.3 else f"w{rnd.randrange(5000)}"
    found = {i: " ".join(word() for _ in range(rnd.randint(5, 150))) for i in range(size)}
    for i in range(0, size, 4):
        words = found[i].split()
        words[rnd.randrange(len(words))] = "changed"
        found[i + 1] = " ".join(words)
    return found


def test_next_text_and_edit(spark):
    found = {i * 7 - 50: text for i, text in texts(1).items()} | {500: None, 501: "", 502: "é" * 9, 503: "the end"}
    table = spark.createDataFrame([(i, t, "x") for i, t in found.items()], "doc_id long, text string, found string").repartition(3)
    rows = {row.doc_id: row for row in compare_with_edits(table).collect()}
    order = sorted(found)
    assert [*sorted(rows)] == order
    for i, after in zip(order, [*order[1:], order[0]]):
        text, following = found[i] or "", found[after] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
        assert (rows[i].fingerprint == rows[after].fingerprint) == (rows[i].near_next == 1)
    long = [row for row in rows.values() if row.n_chars > 200]
    assert sum(row.near_edited for row in long) / len(long) > 0.5


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    table = spark.createDataFrame([(1, "the cat sat"), (1, "the cat sat"), (None, "of mice"), (None, None)], schema)
    assert sorted(row.n_chars for row in compare_with_edits(table).collect()) == [0, 7, 11, 11]
    assert compare_with_edits(table.filter("doc_id is null")).count() == 2
    assert compare_with_edits(table.limit(0)).count() == 0


def test_search_equals_all_pairs(spark):
    table = spark.createDataFrame([*texts(3).items()], "doc_id long, text string")
    sets = table.select(signatures(F.col("text")).alias("s")).select(fingerprint(F.col("s")).alias("name"), "s").distinct().collect()
    likely = lambda a, b: len({*a} & {*b}) / len({*a} | {*b})
    expected = {frozenset((a.name, b.name)) for a in sets for b in sets if a.name < b.name and likely(a.s, b.s) >= 0.8}
    found = similar_texts(table, 0.8).collect()
    assert len(expected) >= 5 and {frozenset((row.a, row.b)) for row in found} == expected and len(found) == len(expected)
    pair = spark.createDataFrame([([1, 2, 3], [3, 4])], "a array<long>, b array<long>")
    assert pair.select(likeness(F.col("a"), F.col("b"))).first()[0] == 0.25


def plain_signatures(text):
    """The set as words: the first eight, and each anchor with the two content words that follow."""
    words = re.findall(r"[^\W_]+", text.lower())
    places = [i for i, word in enumerate(words) if word not in COMMON_WORDS]
    found = {*words[:8]}
    for k, at in enumerate(places[:-1]):
        after = words[places[k + 1]]
        if at > 0 and at - 1 not in places:
            found.add((words[at - 1], words[at], after))
        elif xxhash.xxh64_intdigest(words[at].encode(), 42) % 8 == 0 or words[at] == after:
            found.add((words[at], words[at], after))
    return found


def test_signatures_equal_plain_ones(spark):
    cases = [*texts(8).values(), "one", "a b", "the of und", "same same same", "Ein Haus, ein HAUS und noch ein Haus", "x " * 40]
    table = spark.createDataFrame([*enumerate(cases)], "i int, text string").select("i", signatures(F.col("text")).alias("s"))
    found = {row.i: {*row.s} for row in table.collect()}
    plain = [plain_signatures(text) for text in cases]
    for i in range(len(cases)):
        assert len(found[i]) == len(plain[i]), cases[i]
        for k in range(i):
            assert len(found[i] & found[k]) == len(plain[i] & plain[k])


def test_one_more_word_changes_little_at_any_length(spark):
    words = [w for i in range(40) for w in ("the", f"w{i}", f"v{i}")]
    table = spark.createDataFrame([(n, " ".join(words[:n])) for n in range(2, 60)], "n int, text string")
    found = {row.n: {*row.s} for row in table.select("n", signatures(F.col("text")).alias("s")).collect()}
    assert all(len(found[n] ^ found[n + 1]) <= 2 for n in range(2, 59))
