"""Spelling variants equal a comparison of all pairs of words."""

import random

from feira.llm.spelling_variants import count_words, spelling_forms


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    forms, rows = {}, {}
    for word, n in words.items():
        close = [x for x in words if near(word, x)]
        best = min(close, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best is not None and words[best] >= 2 * n else None
        rows[word] = len(close)
    for word, count in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, words[word], count, words.get(forms[word]))
    return rows


def found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_equals_brute_force(spark):
    rnd = random.Random(8)
    for letters, longest, count in (("ab", 7, 150), ("aéz", 5, 200), ("ÿà÷", 4, 60)):
        words = {"".join(rnd.choices(letters, k=rnd.randint(1, longest))): rnd.choice([1, 2, 3, 8, 20, 50, 400])
                 for _ in range(count)}
        table = spark.createDataFrame(list(words.items()), "word string, n long")
        assert found(spelling_forms(table)) == expected(words)


def test_words_of_texts(spark):
    rows = [(1, "Colour colour, COLOUR; colour! colou color", "x"), (2, "colour colour color color", "y"), (3, None, None),
            (3, "", ""), (3, "Édith édith édith Édith É", "z"), (None, "abcd " * 40000 + "colou colou", "w")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, word string")
    counted = {r.word: r.n for r in count_words(texts).collect()}
    assert counted == {"colour": 6, "colou": 3, "color": 3}
    assert found(spelling_forms(count_words(texts))) == expected(counted)


def test_odd_tables(spark):
    schema = "word string, n long, root string"
    table = spark.createDataFrame([("x" * 3000, 5, "a"), ("x" * 3001, 10, "a"), (None, 4, "b"), ("abc", None, "c")], schema)
    assert found(spelling_forms(table)) == expected({"x" * 3000: 5, "x" * 3001: 10})
    assert spelling_forms(table.limit(0)).count() == 0
