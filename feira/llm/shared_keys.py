"""Finding which keys of documents also occur in other documents.

Keys are 64-bit hashes. Each task deals its documents' keys into as many buckets as
the session has shuffle partitions, and packs each bucket's share into one row of
numpy arrays: a few bytes for each key instead of a Spark row. Before that it
settles what it can by itself. Of a key that several of its documents hold, only
the smallest id is sent on, so a key that a third of all documents hold costs a
bucket one entry for each block of documents. Answers are packed in the same way on
their way back, by document id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that a task deals out at a time.
BLOCK = 1 << 20

#: Stands for a null id, so that such documents come after all others.
NO_ID = np.iinfo(np.int64).max

#: A bucket's share: entries of `keys`, whose ids are given as runs. Settled ones are answers.
DEALT = "bucket int, settled boolean, ids binary, runs binary, keys binary"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    names, types = zip(*(x.split() for x in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[t]) for x, t in zip(columns, types)], list(names))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])


def _grouped(keys: np.ndarray, ids: np.ndarray, only_later: bool) -> tuple[np.ndarray, ...]:
    """Sorted keys, their ids and whether another (with only_later: an earlier) document has the key; each key with its smallest id."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    starts = _starts(keys)
    smallest = np.minimum.reduceat(ids, starts) if len(keys) else ids
    sizes = np.diff(np.append(starts, len(keys)))
    flagged = ids != np.repeat(smallest, sizes)
    if not only_later and len(keys):
        flagged = np.repeat(np.logical_or.reduceat(flagged, starts), sizes)
    return keys, ids, flagged, keys[starts], smallest


def _packed(bucket: np.ndarray, ids: np.ndarray, keys: np.ndarray, settled: bool) -> list[tuple]:
    """One row for each bucket."""
    order = np.lexsort((ids, bucket))
    bucket, ids, keys = bucket[order], ids[order], keys[order]
    starts, rows = _starts(bucket), []
    for a, b in zip(starts, [*starts[1:], len(bucket)]):
        at = _starts(ids[a:b])
        rows.append((int(bucket[a]), settled, ids[a:b][at].tobytes(), np.diff(np.append(at, b - a)).astype("<u4").tobytes(),
                     keys[a:b].tobytes()))
    return rows


def _unpacked(batch: pa.RecordBatch, kind: np.dtype) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """(bucket, settled, ids, keys) of each row."""
    for bucket, settled, ids, runs, keys in zip(*(x.to_pylist() for x in batch.columns)):
        yield bucket, settled, np.repeat(np.frombuffer(ids, "<i8"), np.frombuffer(runs, "<u4")), np.frombuffer(keys, kind)


def keys_in_other_documents(documents: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[tuple[int | None, np.ndarray]]],
                            short: bool, only_later: bool) -> DataFrame:
    """doc_id and `keys`, a binary array of the document's keys found in another document; one row for each such document.

    `keys_of(batch)` gives (id, 64-bit keys) of each document. With `only_later`, a
    key counts only for documents after the smallest id that holds it. With `short`,
    only 32 bits of each key are sent and returned; then some keys may be flagged
    that no other document has. A null id is returned as NO_ID.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = np.dtype("<u4") if short else np.dtype("<u8")

    def deal(keys: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
        all_ids = np.repeat(np.array(ids, np.int64), [len(x) for x in keys])
        all_keys, all_ids, flagged, distinct, smallest = _grouped(np.concatenate(keys), all_ids, only_later)
        send = lambda found: (found >> np.uint64(32)).astype(kind) if short else found
        bucket = ((distinct & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)
        answers = all_ids[flagged]
        return _batch(_packed(bucket, smallest, send(distinct), False)
                      + _packed(answers % buckets, answers, send(all_keys[flagged]), True), DEALT)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, size = [], [], 0
        for batch in batches:
            for doc_id, found in keys_of(batch):
                keys.append(found)
                ids.append(NO_ID if doc_id is None else doc_id)
                size += len(found)
                if size >= BLOCK:
                    yield deal(keys, ids)
                    keys, ids, size = [], [], 0
        if size:
            yield deal(keys, ids)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = defaultdict(list)
        for batch in batches:
            answered = []
            for row, (bucket, settled, ids, keys) in zip(zip(*(x.to_pylist() for x in batch.columns)), _unpacked(batch, kind)):
                if settled:
                    answered.append(row)
                else:
                    waiting[bucket].append((ids, keys))
            yield _batch(answered, DEALT)
        while waiting:
            ids, keys = map(np.concatenate, zip(*waiting.popitem()[1]))
            keys, ids, flagged, _, _ = _grouped(keys, ids, only_later)
            yield _batch(_packed(ids[flagged] % buckets, ids[flagged], keys[flagged], True), DEALT)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(ids, keys) for batch in batches for _, _, ids, keys in _unpacked(batch, kind)]
        if found:
            ids, keys = map(np.concatenate, zip(*found))
            rows = _packed(ids, ids, keys, True)
            yield _batch([(row[0], row[4]) for row in rows], "doc_id long, keys binary")

    compared = documents.mapInArrow(spread, DEALT).repartition(buckets, "bucket").mapInArrow(compare, DEALT)
    return compared.repartition(buckets, "bucket").mapInArrow(collect, "doc_id long, keys binary")


def with_keys(documents: DataFrame, flagged: DataFrame, how: str) -> DataFrame:
    """The documents with a column `flagged_keys`, the binary array found for their id."""
    found = flagged.select(F.col("doc_id").alias("flagged_id"), F.col("keys").alias("flagged_keys"))
    return documents.join(found, F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("flagged_id"), how).drop("flagged_id")
