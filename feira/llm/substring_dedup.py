"""Removal of word passages that an earlier document already has, found by difference-cover anchors.

A passage counts as repeated from 13 words on. Comparing all windows of 13 words would
mean a hash for every word of the corpus. The numbers 0, 1 and 3 are a difference
cover modulo 7: for any two positions there is a shift below 7 that brings both onto
positions with one of these remainders. So two equal windows of 13 words, wherever
they lie in their documents, share an equal window of 7 words that starts at such a
position in both. Only these anchors are hashed and exchanged, three for seven words,
with 32 bits each.

An anchor found in two documents is then extended: the windows of 13 words around it
are hashed in full and exchanged, and those that a smaller doc_id also has are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feira.llm.arrow import map_batches, utf8
from feira.llm.shared_keys import keys_in_other_documents, with_keys

WINDOW, PERIOD, COVER = 13, 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

#: Odd multipliers of the rolling sums behind the hashes of words, anchors and windows.
WORD_FACTOR, ANCHOR_FACTOR, WINDOW_FACTOR = (
    np.uint64(0xA0761D6478BD642F), np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))

WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

#: What each byte adds to a word's sum.
BYTE_VALUES = np.random.default_rng(0).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of WORD_FACTOR and of its inverse modulo 2**64."""
    back = np.uint64(pow(int(WORD_FACTOR), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, x)])) for x in (WORD_FACTOR, back))


def hash_words(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words, from running sums over its bytes."""
    if not text:
        return np.zeros(0, np.uint64)
    values = np.frombuffer(text, np.uint8)
    edges = np.diff(np.concatenate([[True], WHITE[values], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    up, down = powers(1 << max(16, len(text).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[values] * up[:len(values)])])
    found = (sums[ends] - sums[starts]) * down[starts]
    return found ^ found >> np.uint64(32)


def hash_windows(words: np.ndarray, starts: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """Hashes of the windows of `length` words at `starts`."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(length):
        total = total * factor + words[starts + k]
    total ^= total >> np.uint64(32)
    return total * factor ^ total >> np.uint64(29)


def anchor_starts(n_words: int) -> np.ndarray:
    """Positions whose remainder is in the cover and where an anchor fits."""
    starts = (np.arange(0, max(n_words, 0), PERIOD)[:, None] + np.array(COVER)).ravel()
    return starts[starts <= n_words - ANCHOR]


def windows_around(words: np.ndarray, anchors: bytes) -> np.ndarray:
    """Starts of the windows that hold one of these anchors, given by the high halves of their hashes."""
    starts = anchor_starts(len(words))
    high = (hash_windows(words, starts, ANCHOR, ANCHOR_FACTOR) >> np.uint64(32)).astype("<u4")
    found = starts[np.isin(high, np.frombuffer(anchors, "<u4"))]
    near = np.unique(found[:, None] - np.arange(PERIOD))
    return near[(near >= 0) & (near <= len(words) - WINDOW)]


def covered(n_words: int, starts: np.ndarray) -> np.ndarray:
    """Which words lie in a window that starts at one of `starts`."""
    edges = np.zeros(n_words + WINDOW + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return np.cumsum(edges)[:n_words] > 0


def repeated_words(text: bytes, windows: bytes) -> np.ndarray:
    """Which words go, given the hashes of the document's windows that an earlier one has."""
    words = hash_words(text)
    starts = np.arange(len(words) - WINDOW + 1)
    found = np.isin(hash_windows(words, starts, WINDOW, WINDOW_FACTOR), np.frombuffer(windows, "<u8"))
    return covered(len(words), starts[found])


def _anchors(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
        words = hash_words(text)
        if len(words) >= WINDOW:
            yield doc_id, hash_windows(words, anchor_starts(len(words)), ANCHOR, ANCHOR_FACTOR)


def _windows(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    for doc_id, text, anchors in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
        words = hash_words(text)
        yield doc_id, hash_windows(words, windows_around(words, anchors), WINDOW, WINDOW_FACTOR)


def with_repeated_windows(documents: DataFrame) -> DataFrame:
    """The documents with a column `flagged_keys`: hashes of their windows that also start in a smaller doc_id."""
    texts = documents.select("doc_id", "text")
    anchors = keys_in_other_documents(texts, _anchors, short=True, only_later=False)
    windows = keys_in_other_documents(with_keys(texts, anchors, "inner"), _windows, short=False, only_later=True)
    return with_keys(documents, windows, "left")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of every row.

    Words end at ASCII white space. A word is removed if a window of 13 words around it
    also starts in a document with a smaller id, removed there or not. kept_sha256 is of
    the other words, joined by spaces, in UTF-8. Null texts have no words. Repeated rows
    are one document and are treated alike. Rows with a null id come after all others.
    """

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, windows in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
            words = text.split()
            kept = [w for w, gone in zip(words, repeated_words(text, windows).tolist()) if not gone] if windows else words
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                          ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return map_batches(with_repeated_windows(documents.select("doc_id", "text")), measure,
                       "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """The rows, with all their columns, without repeated passages; other text keeps its white space."""
    names = documents.columns
    column = names.index("text")

    def rewrite(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(column).to_pylist()
        for row, windows in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
            if windows:
                texts[row] = cut_words(texts[row].encode(), windows).decode()
        columns = [*batch.columns[:-1]]
        columns[column] = pa.array(texts, batch.column(column).type)
        return pa.RecordBatch.from_arrays(columns, names)

    return map_batches(with_repeated_windows(documents), rewrite, documents.schema)


def cut_words(text: bytes, windows: bytes) -> bytes:
    """The text without its repeated words, each taken out with the white space after it."""
    words = text.split()
    gone, out, at, kept_to = repeated_words(text, windows), [], 0, 0
    for word, removed, before in zip(words, gone.tolist(), [False, *gone.tolist()]):
        start = text.index(word, at)
        if removed and not before:
            out.append(text[kept_to:start])
        elif before and not removed:
            kept_to = start
        at = start + len(word)
    if not (len(gone) and gone[-1]):
        out.append(text[kept_to:])
    return b"".join(out)
