"""Near-duplicate documents by SimHash, found through Golay-code keys.

A document's fingerprint has 64 bits: a bit is set if more than half of the hashes
of its word shingles have it. Two documents are linked when at most four bits of
their fingerprints differ.

To find such pairs, the fingerprint is cut into three segments of 22, 21 and 21
bits. Of four differing bits, some two segments hold two at most. The perfect
binary Golay code has a codeword within three bits of every 23-bit word. A segment
yields the index of that codeword, and those of all codewords within four bits.
For each two segments, the keys join the nearest codeword of one with all of the
other's. If the two segments differ in two bits or fewer in total, the fingerprints
share one of these keys: about 29 for each fingerprint, each of 24 bits and the
choice of segments.

Equal fingerprints are merged first. Those that share a key are then compared bit
by bit, and each group of a key gives links enough to keep it connected, not all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feira.llm.arrow import map_batches, utf8
from feira.llm.components import connected_components
from feira.sources.workspace import freeze

SHINGLE_WORDS, MOST_BITS, SEED = 4, 4, 42

#: (shift, bits) of each segment; the keys find every pair up to MOST_BITS differing bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011

#: Groups of a key up to this size are compared pair by pair at once.
SMALL_GROUP = 24


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; 0 if it has no words. Only A-Z are lower-cased; words end at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(size, len(words)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view("<i8")[0])


@lru_cache(maxsize=1)
def golay_indices() -> np.ndarray:
    """For each 23-bit word, the index of the one codeword within three bits."""
    codewords = np.zeros(4096, np.int64)
    for bit in range(12):
        codewords ^= np.where(np.arange(4096) >> bit & 1, GOLAY_GENERATOR << bit, 0)
    errors = np.zeros(1, np.int64)
    for _ in range(3):
        errors = np.unique(np.concatenate([errors, *(errors ^ (1 << bit) for bit in range(23))]))
    indices = np.zeros(1 << 23, np.int16)
    for error in errors:
        indices[codewords ^ error] = np.arange(4096)
    return indices


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of the fingerprint, key) for all keys of all fingerprints, without repeats."""
    indices, nearest, close = golay_indices(), [], []
    for shift, bits in SEGMENTS:
        segment = (fingerprints.view("<u8") >> np.uint64(shift)).astype(np.int64) & ((1 << bits) - 1)
        nearest.append(indices[segment].astype(np.int64))
        close.append(np.stack([indices[segment ^ flip] for flip in (0, *(1 << bit for bit in range(bits)))], 1).astype(np.int64))
    found = []
    for number, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        found += [number << 24 | nearest[a][:, None] << 12 | close[b], number << 24 | close[a] << 12 | nearest[b][:, None]]
    table = np.sort(np.concatenate(found, 1), 1)
    new = np.concatenate([np.ones((len(table), 1), bool), table[:, 1:] != table[:, :-1]], 1)
    return np.nonzero(new)[0], table[new]


def group_links(group_keys: np.ndarray, fingerprints: np.ndarray, most_bits: int) -> list[np.ndarray]:
    """Links within groups of equal, adjacent keys, as arrays of shape (2, n); they connect what pairs within reach connect."""
    bounds = np.flatnonzero(np.concatenate([[True], group_keys[1:] != group_keys[:-1], [True]]))
    sizes, found = np.diff(bounds), []
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for step in range(1, SMALL_GROUP):
        at = np.flatnonzero((group_keys[step:] == group_keys[:-step]) & small[step:])
        if not len(at):
            break
        near = at[np.bitwise_count(fingerprints[at] ^ fingerprints[at + step]) <= most_bits]
        found.append(np.stack([fingerprints[near], fingerprints[near + step]]))
    for start, size in zip(bounds[:-1][sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        rest = fingerprints[start:start + size]
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                near = np.bitwise_count(rest ^ one) <= most_bits
                if near.any():
                    found.append(np.stack([np.full(near.sum(), one), rest[near]]))
                    reached.extend(rest[near])
                    rest = rest[~near]
    return found


def fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between fingerprints, given as one column without repeats, that connect all pairs within reach."""
    if most_bits > MOST_BITS:
        raise ValueError(f"the keys find pairs up to {MOST_BITS} differing bits")

    def expand(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        at, found = keys(values)
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(values[at])], ["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting_keys, waiting = np.zeros(0, np.int32), np.zeros(0, np.uint64)

        def links(k: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            found = group_links(k, f, most_bits) if len(k) else []
            a, b = np.concatenate([np.zeros((2, 0), np.uint64), *found], 1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            k = np.concatenate([waiting_keys, batch.column(0).to_numpy(zero_copy_only=False)])
            f = np.concatenate([waiting, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            whole = int(np.searchsorted(k, k[-1])) if len(k) else 0
            waiting_keys, waiting = k[whole:], f[whole:]
            yield links(k[:whole], f[:whole])
        yield links(waiting_keys, waiting)

    expanded = map_batches(distinct, expand, "key int, fingerprint long")
    return expanded.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row.

    component_id is the smallest doc_id that can be reached over links. Texts with
    fewer words than a shingle hash as a whole. Null texts and texts without words
    have fingerprint zero and are linked like any other. Rows with a null id take
    part, but never name a component unless it has no other id.
    """

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint(text, shingle_words) for text in utf8(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = freeze(map_batches(documents.select("doc_id", "text"), compute, "doc_id long, fingerprint long"))
    groups = freeze(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = connected_components(fingerprint_links(groups.select("fingerprint"), most_bits))
    named = groups.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows, with all their columns, of the document with the smallest id in each component.

    Repeated rows of one document stay or go together; rows with a null id stay.
    """
    found = near_duplicates(documents, shingle_words, most_bits)
    return documents.join(found.filter("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
