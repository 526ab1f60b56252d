"""Aligning the tokens of two vocabularies over a corpus, by external counting in sorted runs.

Both vocabularies tile the same text. Where a token of each ends at the same byte, the
two are linked. How often a pair of ids is linked in the whole corpus tells which token
of the one vocabulary corresponds to one of the other.

1. A task encodes its documents and collects a record (pair, document, times) for each
   linked pair of each document. Once a block is full, its records are sorted by pair,
   dealt into radix partitions by the pair's second id, and spilled as compressed runs.
   The runs are stored as a table in the shared folder.
2. The pairs and their totals in each run, without the documents, are shuffled by radix
   partition. A heap merges the runs of a partition. As they are sorted by second id
   first, all pairs of one id arrive together, and so does their highest count.
3. The counts stream back over the stored runs and add up for each document of a block.

Tokens that end together are such that the bytes of one end with those of the other, so a
token has at most as many shorter partners as it has bytes. This bounds the table of
counts by the two vocabularies, whatever the corpus, and it can be sent to every task.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.arrow import utf8
from feira.llm.byte_level import encoder
from feira.llm.tokenizer_files import read_vocabulary
from feira.sources.workspace import store

#: Links that a task collects before it sorts and spills them.
BLOCK = 1 << 21

#: Bits of a pair that hold the first vocabulary's id; the second one's lies above. Below a pair, so many hold the document.
FIRST_BITS, DOCUMENT_BITS = 20, 22

BLOCKS = ("doc_id array<long>, n_a array<long>, n_b array<long>, n_links array<long>, groups_sha256 array<string>, "
          "totals array<binary>, documents array<binary>")
COUNTS = "pair long, n long, best boolean"
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit integers, compressed; equal bytes of neighbours lie together."""
    return zstandard.compress(np.array(columns, "<i8").view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), 1)


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    found = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1)
    return np.ascontiguousarray(found).view("<i8").reshape(columns, -1)


class Aligner:
    """Links the tokens of one text by a byte-level vocabulary and by a vocabulary of pieces."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.first = encoder(ranks)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size = self.second.get_piece_size()
        self.bytes = [self._bytes(i) for i in range(size)]
        self.lengths = np.array([len(x) for x in self.bytes])
        # Every id as text, twice: followed by a comma, and by what ends its side of a group.
        self.names = [f"{i}{sign}".encode() for i in range(len(self.first.lengths)) for sign in ",|"]
        self.second_name = len(self.names)
        self.names += [f"{i}{sign}".encode() for i in range(size) for sign in ",;"]

    def _bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, text: bytes) -> tuple[np.ndarray, int, int, str]:
        """The linked pairs in order, the numbers of tokens, and the digest of the groups between common ends.

        A text that either vocabulary can't give back, with a space before it, has no tokens.
        """
        plain = text.decode("utf-8", "replace")
        b = self.second.encode(plain) if text else []
        if not b or b"".join(map(self.bytes.__getitem__, b)) != b" " + text:
            return np.zeros(0, np.int64), 0, 0, ""
        a, b = np.array(self.first.encode(" " + plain)), np.array(b)
        ends_a, ends_b = np.cumsum(self.first.lengths[a]), np.cumsum(self.lengths[b])
        if ends_a[-1] != ends_b[-1]:
            return np.zeros(0, np.int64), 0, 0, ""
        marks = np.zeros((2, len(text) + 2), bool)
        marks[0, ends_a], marks[1, ends_b] = True, True
        common_a, common_b = marks[1, ends_a], marks[0, ends_b]
        last_a, last_b = np.flatnonzero(common_a), np.flatnonzero(common_b)
        # Groups in order, in each first the tokens of the one side, then those of the other.
        before = np.concatenate([[0], last_b + 1])
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + before[np.cumsum(common_a) - common_a]] = 2 * a + common_a
        names[np.arange(len(b)) + last_a[np.cumsum(common_b) - common_b] + 1] = self.second_name + 2 * b + common_b
        digest = hashlib.sha256(b"".join(map(self.names.__getitem__, names.tolist()))[:-1]).hexdigest()
        return b[last_b] << FIRST_BITS | a[last_a], len(a), len(b), digest


@lru_cache(maxsize=1)
def aligner(ranks: bytes, pieces: bytes) -> Aligner:
    """Both vocabularies, read once in each worker."""
    return Aligner(ranks, pieces)


def _spill(rows: list[tuple], links: list[np.ndarray], partitions: int) -> pa.RecordBatch:
    """A block of documents with the sorted runs of their records, one for each radix partition."""
    document = np.repeat(np.arange(len(rows)), [len(x) for x in links])
    found, times = np.unique(np.concatenate(links) << DOCUMENT_BITS | document, return_counts=True)
    pair, document = found >> DOCUMENT_BITS, found & ((1 << DOCUMENT_BITS) - 1)
    radix = (pair >> FIRST_BITS) % partitions
    totals, documents = [], []
    for k in range(partitions):
        mine = radix == k
        pairs, at, records = np.unique(pair[mine], return_index=True, return_counts=True)
        totals.append(_packed(pairs, np.add.reduceat(times[mine], at) if len(at) else at, records))
        documents.append(_packed(document[mine], times[mine]))
    kinds = [pa.int64()] * 4 + [pa.string()]
    columns = [pa.array([list(x)], pa.list_(kind)) for x, kind in zip(zip(*rows), kinds)]
    columns += [pa.array([x], pa.list_(pa.binary())) for x in (totals, documents)]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in BLOCKS.split(", ")])


def merge_runs(runs: list[np.ndarray]) -> Iterator[tuple[int, int, bool]]:
    """pair, count and whether no other pair of the same second id has a higher one; each run is sorted by pair."""
    merged = heapq.merge(*(zip(pairs.tolist(), totals.tolist()) for pairs, totals, _ in runs), key=itemgetter(0))
    counted = ((pair, sum(n for _, n in same)) for pair, same in groupby(merged, itemgetter(0)))
    for _, partners in groupby(counted, lambda found: found[0] >> FIRST_BITS):
        partners = list(partners)
        highest = max(n for _, n in partners)
        for pair, n in partners:
            yield pair, n, n == highest


def align_tokenizers(documents: DataFrame, ranks: bytes | None = None, pieces: bytes | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document and in the whole corpus.

    `ranks` is a byte-level rank file (side A), `pieces` a sentencepiece model that puts a
    space before the text (side B); A encodes the text with that space. One row for each
    input row: doc_id, n_a and n_b (tokens), n_groups (stretches between common ends),
    n_links (linked tokens), n_best (links whose pair is the commonest one of its B id, ties
    included), count_sum (corpus-wide counts of the links' pairs, added up) and
    groups_sha256, of the ids as `a1,a2|b1;a3|b2`. Null and empty texts, and those that B
    can't give back unchanged, have zeros and an empty digest. Repeated rows count each.
    """
    ranks = ranks or read_vocabulary("byte_bpe_50k.tiktoken")
    pieces = pieces or read_vocabulary("piece_bpe_32k.model")
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, rows, links, size = aligner(ranks, pieces), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                found, n_a, n_b, digest = tokens.align(text)
                rows.append((doc_id, n_a, n_b, len(found), digest))
                links.append(found)
                size += len(found) + 1
                if size >= BLOCK:
                    yield _spill(rows, links, partitions)
                    rows, links, size = [], [], 0
        if rows:
            yield _spill(rows, links, partitions)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for radix, totals in zip(*(x.to_pylist() for x in batch.columns)):
                runs.setdefault(radix, []).append(_unpacked(totals, 3))
        for radix in sorted(runs):
            found = list(zip(*merge_runs(runs.pop(radix)))) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), pa.bool_()))],
                                             ["pair", "n", "best"])

    blocks = store(documents.select("doc_id", "text").mapInArrow(link, BLOCKS), "token-links")
    runs = blocks.select(F.posexplode("totals").alias("radix", "totals"))
    counts = runs.repartition(partitions, "radix").mapInArrow(count, COUNTS).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast([np.asarray(counts.column(k)) for k in range(3)])

    def contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times_in_all, best = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, n_a, n_b, n_links, digest = (batch.column(k)[row].values for k in range(5))
                n_best, count_sum = np.zeros((2, len(doc_id)), np.int64)
                for totals, records in zip(batch.column(5)[row].as_py(), batch.column(6)[row].as_py()):
                    pair, _, documents_each = _unpacked(totals, 3)
                    document, times = _unpacked(records, 2)
                    at = np.repeat(np.searchsorted(pairs, pair), documents_each)
                    np.add.at(count_sum, document, times * times_in_all[at])
                    np.add.at(n_best, document, times * best[at])
                yield pa.RecordBatch.from_arrays([doc_id, n_a, n_b, n_links, n_links, pa.array(n_best), pa.array(count_sum), digest],
                                                 [x.split()[0] for x in RESULT.split(", ")])

    return blocks.mapInArrow(contribute, RESULT)
