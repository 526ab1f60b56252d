"""Counts equal a plain count, and texts unlike their kind are rejected."""

import random
import re

import numpy as np
import pytest

from feira.llm.outliers import judge_documents, robust_distances


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def judged(spark):
    rnd, rows = random.Random(6), []
    for i in range(400):
        words = [rnd.choice("bcdfgl") + rnd.choice(["at", "ine", "orem"]) + rnd.choice(["", "s", "ing"]) for _ in range(rnd.randint(12, 200))]
        if i % 40 == 0:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), "en", "a" if i % 3 else "b", "x"))
    odd = [None, "", "  ", "one two", "same line here\nsame line here\nsame line here", "tab\tand\x0bfeed\x0cend é*é 😀 " * 9, "la " * 3000]
    rows += [(1000 + i, text, None, None, "x") for i, text in enumerate(odd)] + [(None, "short", "en", "a", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    return {row[0]: row[1] for row in rows}, judge_documents(table).collect(), judge_documents(table.limit(0)).count()


def test_counts(judged):
    texts, found, of_empty_table = judged
    assert len(found) == len(texts) and of_empty_table == 0
    for row in found:
        counts = plain_counts(texts[row.doc_id])
        assert tuple(row)[1:6] == counts, row.doc_id
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)


def test_only_unlike_texts_go(judged):
    rejected = {row.doc_id for row in judged[1] if not row.base_failed and not row.kept and row.doc_id < 400}
    assert {*range(0, 400, 40)} <= rejected
    assert len(rejected) <= 14


FLOORS = np.array([0.03, 0.05, 0.05, 0.08])


def plain_distances(groups):
    """Squared distances by numpy: concentration steps for each group, then its estimate mixed with that of all."""
    grid = lambda values: np.floor(np.asarray(values) * 1000 + 0.5) / 1000
    cores = {}
    for kind, x in groups.items():
        distance = (((x - np.percentile(grid(x), 50, axis=0)) / FLOORS) ** 2).sum(1)
        for _ in range(5):
            near = grid(np.log1p(distance))
            core = x[near <= np.percentile(near, 50)]
            centre, spread = core.mean(0), 2.11 * np.cov(core.T, bias=True) + np.diag(FLOORS ** 2)
            distance = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread), x - centre)
        cores[kind] = len(core), centre, spread
    total = sum(n for n, _, _ in cores.values())
    middle = sum(n * centre for n, centre, _ in cores.values()) / total
    every = sum(n * (spread + np.outer(centre, centre)) for n, centre, spread in cores.values()) / total - np.outer(middle, middle)
    every = (total * every + 25 * np.diag((5 * FLOORS) ** 2)) / (total + 25)
    found = {}
    for kind, (n, centre, spread) in cores.items():
        own, apart = n / (n + 25), centre - middle
        mixed = own * spread + (1 - own) * every + own * (1 - own) * np.outer(apart, apart)
        away = groups[kind] - own * centre - (1 - own) * middle
        found[kind] = np.einsum("ij,jk,ik->i", away, np.linalg.inv(mixed), away)
    return found


def distances(spark, groups):
    rows = [(kind, i, *map(float, x)) for kind, found in groups.items() for i, x in enumerate(found)]
    table = spark.createDataFrame(rows, "kind string, i int, x0 double, x1 double, x2 double, x3 double")
    found = robust_distances(table).collect()
    return {kind: np.array([row.distance for row in sorted((r for r in found if r.kind == kind), key=lambda r: r.i)]) for kind in groups}


def test_distances_and_no_jump_between_group_sizes(spark):
    rnd = np.random.default_rng(4)
    draw = lambda n, at: rnd.normal(at, [0.1, 0.2, 0.1, 0.3], (n, 4))
    groups = {"large": draw(300, 1.0), "small": draw(51, 1.5), "tiny": draw(3, 0.5), "single": draw(1, 2.0)}
    groups["small"][0] += 3
    found, expected = distances(spark, groups), plain_distances(groups)
    for kind in groups:
        assert np.allclose(found[kind], expected[kind], rtol=1e-6), kind
    assert found["small"][0] > 23.51 > max(found["tiny"].max(), found["single"].max())
    before = distances(spark, groups | {"small": groups["small"][:49]})["small"]
    after = distances(spark, groups | {"small": groups["small"][:50]})["small"]
    assert np.abs(np.sqrt(after[:49]) - np.sqrt(before)).max() < 0.15 * np.sqrt(before).max()
