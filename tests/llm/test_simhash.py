"""SimHash components equal those of a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from feira.llm.components import connected_components
from feira.llm.simhash import fingerprint, fingerprint_links, keep_one_of_each, keys, near_duplicates


def components(nodes, linked):
    """Smallest node of each node's component, by trying all pairs."""
    found = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def test_fingerprint_by_its_definition():
    rnd = random.Random(2)
    for size in (0, 1, 3, 4, 5, 60):
        text = "  ".join(rnd.choices(["The", "cat", "É", "sat\x1fon", "a"], k=size))
        words = [w for w in text.translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").split(" ") if w]
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0
        assert fingerprint(text.encode()) % (1 << 64) == expected


def test_every_pair_within_reach_shares_a_key():
    rnd = np.random.default_rng(0)
    a = rnd.integers(0, 1 << 63, 4000, np.uint64) * np.uint64(2)
    b = a.copy()
    for row in range(len(b)):
        for bit in rnd.choice(64, rnd.integers(0, 5), replace=False):
            b[row] ^= np.uint64(1) << np.uint64(bit)
    of = lambda values: set(zip(*(x.tolist() for x in keys(values.view(np.int64)))))
    shared = {row for row, _ in of(a) & of(b)}
    assert shared == set(range(len(a)))


@pytest.mark.parametrize("spread", [3, 12])
def test_links_connect_what_all_pairs_connect(spark, spread):
    rnd = random.Random(spread)
    centres = [rnd.getrandbits(63) for _ in range(6)]
    values = set()
    for _ in range(220):
        value = rnd.choice(centres)
        for _ in range(rnd.randint(0, spread)):
            value ^= 1 << rnd.randrange(63)
        values.add(value)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    pairs = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    assert components(values, lambda a, b: (a, b) in pairs) == components(values, lambda a, b: (a ^ b).bit_count() <= 4)


def test_long_chain_is_one_component(spark):
    order = list(range(40))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([(order[i], order[i + 1]) for i in range(39)] + [(50, 50), (60, 61), (61, 60)], "x long, y long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(n, 0) for n in order} | {(60, 60), (61, 60)}


def test_documents(spark):
    rnd = random.Random(9)
    base = " ".join(f"w{rnd.randrange(999)}" for _ in range(400))
    texts = {5: base, 3: base + " more", 8: base.upper(), 9: "short text", 7: "short  TEXT", 1: None, 2: " \n", 4: "another one here now ok"}
    rows = [(i, t, "x", 0) for i, t in texts.items()] + [(9, "short text", "x", 0), (None, "alone without an id", "x", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    found = near_duplicates(documents).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == {5: 3, 3: 3, 8: 3, 9: 7, 7: 7, 1: 1, 2: 1, 4: 4, None: None}
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {3, 7, 1, 4, None}
    assert near_duplicates(documents.limit(0)).count() == 0
