"""Removal of lines that several documents share, kept up to date as documents come and go.

Which lines are repeated is kept in an index of two parts, dealt into shards by the
line's hash:

* the exact references: one row for each document that holds a line;
* a cuckoo filter for each shard, holding the lines that two documents or more refer to.

The filter takes two bytes for a line and never misses one it holds, so most lines
of a document are known to be its own without a look at the references. The few that
pass are looked up there. Unlike a Bloom filter, it can also forget a line. So removing
documents takes back what adding them did: references go, and a line that is left with
one document leaves the filter and stays in that document.

A line's key ignores white space at both ends and the case of A-Z. Keys shorter than
ten characters are never repeated lines. Of the documents that hold a line, the one
with the smallest id keeps it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.arrow import map_batches, utf8
from feira.sources.workspace import scratch_path

LEAST_CHARACTERS = 10

#: Parts that the references of one shard are split into when looked up, so that no line's documents meet in one task.
PARTS = 8

#: Stands for a null id, so that such documents come after all others.
NO_ID = np.iinfo(np.int64).max

REFERENCES = "shard int, high long, low long, doc_id long"


class CuckooFilter:
    """A set of 64-bit hashes that forgets as well as it learns; it may take others for members, rarely.

    A hash leaves a 16-bit mark in one of two buckets of four; either bucket and the mark give the other one.
    """

    SLOTS, KICKS = 4, 500

    def __init__(self, marks: np.ndarray):
        self.marks = marks

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of these distinct hashes, large enough to take them all."""
        buckets = 1 << max(2, int(len(hashes) / cls.SLOTS / 0.85).bit_length())
        while True:
            found = cls(np.zeros((buckets, cls.SLOTS), np.uint16))
            if all(map(found.add, hashes.tolist())):
                return found
            buckets *= 2

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.uint64)
        mark = (hashes >> np.uint64(48)) | np.uint64(1)
        mask = np.uint64(len(self.marks) - 1)
        first = hashes & mask
        return mark, first, first ^ (mark * np.uint64(0x5BD1E995) & mask)

    def add(self, value: int) -> bool:
        """Take in a hash; false if there is no room."""
        mark, size = value >> 48 | 1, len(self.marks) - 1
        at = value & size
        for kick in range(self.KICKS):
            for bucket in (at, at ^ (mark * 0x5BD1E995 & size)):
                free = np.flatnonzero(self.marks[bucket] == 0)
                if len(free):
                    self.marks[bucket, free[0]] = mark
                    return True
            at, slot = bucket, kick % self.SLOTS
            mark, self.marks[at, slot] = int(self.marks[at, slot]), mark
            at ^= mark * 0x5BD1E995 & size
        return False

    def remove(self, value: int) -> None:
        """Forget a hash that was added."""
        mark, size = value >> 48 | 1, len(self.marks) - 1
        for bucket in (value & size, value & size ^ (mark * 0x5BD1E995 & size)):
            held = np.flatnonzero(self.marks[bucket] == mark)
            if len(held):
                self.marks[bucket, held[0]] = 0
                return

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(hashes)
        return ((self.marks[first.astype(np.int64)] == mark[:, None]) | (self.marks[second.astype(np.int64)] == mark[:, None])).any(1)


class LineIndex(NamedTuple):
    """References (shard, high, low, doc_id) and filters (shard, marks), each stored as a table."""

    references: DataFrame
    filters: DataFrame


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line, or none if it is too short to count."""
    line = line.strip().lower()
    if len(line) < LEAST_CHARACTERS or len(line) < 4 * LEAST_CHARACTERS and len(line.decode()) < LEAST_CHARACTERS:
        return None
    return xxhash.xxh3_128_digest(line)


def line_references(documents: DataFrame, shards: int) -> DataFrame:
    """One row for each document and each distinct line of it that counts."""

    def refer(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, sizes = [], []
        for text in utf8(batch.column(1)):
            found = {line_key(line) for line in text.split(b"\n")} - {None}
            keys += found
            sizes.append(len(found))
        ids = np.repeat(np.array([NO_ID if x is None else x for x in batch.column(0).to_pylist()], np.int64), sizes)
        high, low = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ((high % shards).astype(np.int32), high, low, ids)],
                                          ["shard", "high", "low", "doc_id"])

    return map_batches(documents.select("doc_id", "text"), refer, REFERENCES)


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def reference_counts(references: DataFrame) -> DataFrame:
    """For each line: the number of references, and the smallest and largest id among them."""
    return references.groupBy("shard", "high", "low").agg(
        F.count("*").alias("refs"), F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))


def _build_filters(repeated: DataFrame) -> DataFrame:
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        marks = CuckooFilter.of(np.unique(rows["low"].to_numpy()).view(np.uint64)).marks
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "marks": [marks.tobytes()]})

    return repeated.select("shard", "low").groupBy("shard").applyInPandas(build, "shard int, marks binary")


def build_index(documents: DataFrame, shards: int | None = None) -> LineIndex:
    """Index the lines of all documents; by default with as many shards as the session has shuffle partitions."""
    shards = shards or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    references = _stored(line_references(documents, shards), "line-references")
    repeated = reference_counts(references).filter("first_id < last_id")
    return LineIndex(references, _stored(_build_filters(repeated), "line-filters"))


def _change(index: LineIndex, touched: DataFrame, references: DataFrame) -> LineIndex:
    """The index with new references; `touched` has the lines whose references changed."""
    was, now = (reference_counts(x.join(touched, ["shard", "high", "low"], "left_semi")).withColumn(
        "repeated", F.col("first_id") < F.col("last_id")) for x in (index.references, references))
    changed = was.select("shard", "high", "low", F.col("repeated").alias("was")).join(
        now.select("shard", "high", "low", F.col("repeated").alias("now")), ["shard", "high", "low"], "full")
    changed = changed.select("shard", "low", F.coalesce("was", F.lit(False)).alias("was"),
                             F.coalesce("now", F.lit(False)).alias("now")).filter("was <> now")

    def update(filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
        shard = pd.concat([filters["shard"], lines["shard"]]).iloc[:1]
        marks = b"" if filters.empty else filters["marks"].iloc[0]
        held = CuckooFilter(np.frombuffer(marks or bytes(32), "<u2").reshape(-1, CuckooFilter.SLOTS).copy())
        for low in lines.loc[lines["was"], "low"].to_numpy().view(np.uint64).tolist():
            held.remove(low)
        new = lines.loc[lines["now"], "low"].to_numpy().view(np.uint64).tolist()
        full = not all(map(held.add, new))
        return pd.DataFrame({"shard": shard, "marks": [None if full else held.marks.tobytes()]})

    updated = _stored(index.filters.groupBy("shard").cogroup(changed.groupBy("shard")).applyInPandas(
        update, "shard int, marks binary"), "line-filters")
    full = updated.filter("marks is null").select("shard")
    rebuilt = _build_filters(reference_counts(references.join(full, "shard", "left_semi")).filter("first_id < last_id"))
    return LineIndex(references, _stored(updated.filter("marks is not null").unionByName(rebuilt), "line-filters"))


def add_documents(index: LineIndex, documents: DataFrame, shards: int) -> LineIndex:
    """The index after new documents came in. `shards` is that of the index."""
    new = _stored(line_references(documents, shards), "line-references")
    return _change(index, new.select("shard", "high", "low").distinct(), index.references.unionByName(new))


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index after the documents with these ids (column doc_id) are gone."""
    ids = ids.select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id")).distinct()
    touched = index.references.join(ids, "doc_id", "left_semi").select("shard", "high", "low").distinct()
    return _change(index, touched, _stored(index.references.join(ids, "doc_id", "left_anti"), "line-references"))


def lines_to_drop(index: LineIndex) -> DataFrame:
    """doc_id and `keys`, the hashes of its lines that a smaller id also holds, joined into one binary value."""

    def look(references: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if filters.empty or references.empty:
            return references.iloc[:0].drop(columns="part")
        held = CuckooFilter(np.frombuffer(filters["marks"].iloc[0], "<u2").reshape(-1, CuckooFilter.SLOTS))
        return references[held.contains(references["low"].to_numpy().view(np.uint64))].drop(columns="part")

    references = index.references.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    filters = index.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    passed = references.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInPandas(look, REFERENCES)
    passed = _stored(passed, "line-candidates")
    first = reference_counts(passed).filter("first_id < last_id").select("shard", "high", "low", "first_id")
    return passed.join(first, ["shard", "high", "low"]).filter("doc_id > first_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("high", "low")).alias("keys"))


def _kept(text: bytes, keys: list[dict]) -> list[bytes]:
    gone = {np.array([key["high"], key["low"]], "<i8").tobytes() for key in keys}
    return [line for line in text.split(b"\n") if line_key(line) not in gone]


def _with_drops(documents: DataFrame, index: LineIndex) -> DataFrame:
    drops = lines_to_drop(index).select(F.col("doc_id").alias("dropping_id"), F.col("keys").alias("dropped_keys"))
    return documents.join(drops, F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("dropping_id"), "left").drop("dropping_id")


def repeated_lines(documents: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept_sha256 of every row.

    Lines end at line breaks; a null or empty text is one empty line. kept_sha256 is
    of the lines that stay, joined by line breaks, in UTF-8. Repeated rows are one
    document and are treated alike. Rows with a null id come after all others.
    """
    index = index or build_index(documents)

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, keys in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
            n_lines = text.count(b"\n") + 1
            kept = _kept(text, keys) if keys else None
            rows.append((n_lines, n_lines - len(kept) if keys else 0,
                         hashlib.sha256(b"\n".join(kept) if keys else text).hexdigest()))
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                          ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return map_batches(_with_drops(documents.select("doc_id", "text"), index), measure,
                       "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def drop_repeated_lines(documents: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """The rows, with all their columns, without the lines that a document with a smaller id holds."""
    index, names = index or build_index(documents), documents.columns
    column = names.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column).to_pylist()
            for row, keys in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if keys:
                    texts[row] = b"\n".join(_kept(texts[row].encode(), keys)).decode()
            columns = [*batch.columns[:-1]]
            columns[column] = pa.array(texts, batch.column(column).type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return _with_drops(documents, index).mapInArrow(rewrite, documents.schema)
