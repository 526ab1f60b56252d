"""Packing documents into training sequences by minimum bin slack.

Each document becomes token ids and an end-of-document id. Stretches that fill a
whole window go out as they are. What remains of each document waits in a pool;
a window starts with the pool's longest piece, and subset-sum dynamic
programming over the pool's lengths picks the pieces that fill the rest closest
to capacity. A bitset holds the reachable sums (bit s: some choice adds up to s);
the bitset before each length is kept, so the number of pieces of each length is
read back from the last one. Where even the best choice leaves slack, another
piece is cut to close it, so windows are full without exception.

Only the last window of a task may stay short. It is cut into sequences whose
lengths are powers of two, which need no padding.

Documents are packed where they are read, with no shuffle: a task holds the token
ids of its pool and of one Arrow batch. Sequence ids are made from the task's
partition number, so a task that runs again gives the same rows.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feira.llm.arrow import utf8
from feira.llm.bpe_automaton import byte_letters
from feira.llm.tokenizer_files import read_vocabulary

WINDOW = 4096
END_OF_DOCUMENT = 2

#: Pieces that wait for a window before packing starts, and those it leaves for the next ones to choose from.
POOL, RESERVE = 4096, 1024

#: Encoded words that a worker keeps at most; it forgets them all when full.
REMEMBERED_WORDS = 150_000

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
IDS = ", ids binary"


class WordIds:
    """Token ids, as bytes, of text between ASCII white space, which no token of the vocabulary crosses.

    New words of a text that consist of Latin letters, with or without a final comma
    or full stop, are encoded together in one call. A space ends each word there, as
    the end-of-word mark does in the vocabulary: its merges keep their order, after
    those that join a last byte with its mark. All other words go to the tokenizer.
    """

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.signs = {sign: self._any(sign) for sign in ("", ",", ".")}
        self.known: dict[bytes, bytes] = {}
        model, letters = json.loads(vocabulary)["model"], byte_letters()
        mark = model["end_of_word_suffix"]

        def spelled(token: str) -> bytes:
            body = token.removesuffix(mark)
            return bytes(letters[c] for c in body) + b" " * (body != token)

        single = [bytes([b]) for b in range(256)]
        ranks: dict[bytes, int] = {}
        for token in [*single, *(b + b" " for b in single), *(spelled(a) + spelled(b) for a, b in model["merges"])]:
            ranks.setdefault(token, len(ranks))
        self.letters = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.zeros(len(ranks), "<u4")
        self.ends = np.zeros(len(ranks), bool)
        for token, i in model["vocab"].items():
            rank = ranks.get(spelled(token))
            if rank is not None:
                self.ids[rank], self.ends[rank] = i, token.endswith(mark)

    def _any(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known.clear()
        plain, stems, signs = [], [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            sign = text[-1] if text[-1] in ",." else ""
            stem = text[:-1] if sign else text
            if stem.isalpha() and (stem.isascii() or max(stem) <= "\xff"):
                plain.append(word)
                stems.append(stem)
                signs.append(sign)
            else:
                self.known[word] = self._any(text)
        if plain:
            ranks = np.array(self.letters.encode_ordinary(" ".join(stems).lower() + " "), np.int64)
            ids, ends = self.ids[ranks].tobytes(), (4 * np.flatnonzero(self.ends[ranks]) + 4).tolist()
            for word, sign, start, end in zip(plain, signs, [0, *ends], ends):
                self.known[word] = ids[start:end] + self.signs[sign] if sign else ids[start:end]

    def encode(self, text: bytes) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        words = (text if b"<|" in text else text.lower()).split()
        new = set(words).difference(self.known)
        if new:
            self._learn(new | set(words) if len(self.known) + len(new) > REMEMBERED_WORDS else new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def word_ids(vocabulary: bytes) -> WordIds:
    """The tokenizer with its memory of words, made once in each worker."""
    return WordIds(vocabulary)


class Piece(NamedTuple):
    """Consecutive token ids of one document."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first `length` ids and the rest."""
        return (self._replace(ids=self.ids[:4 * length]),
                self._replace(start=self.start + length, ids=self.ids[4 * length:]))


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as large as `room` allows."""
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        steps.append((length, sums))
        left, some = min(counts[length], room // length), 1
        while left:
            some = min(some, left)
            sums |= (sums << (length * some)) & mask
            left -= some
            some *= 2
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        number = 0
        while not before >> total & 1:
            total -= length
            number += 1
        if number:
            taken[length] = number
    return taken


class Packer:
    """Collects pieces and lays them out in sequences; `rows` holds what is laid out."""

    def __init__(self, window: int, first_sequence: int, with_ids: bool = False):
        self.window, self.sequence, self.with_ids = window, first_sequence, with_ids
        self.pool: dict[int, list[Piece]] = defaultdict(list)
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, piece: Piece) -> None:
        """Take a whole document: full windows go out at once, the rest waits."""
        while piece.length >= self.window:
            full, piece = piece.cut(self.window)
            self._lay_out([full])
        self._wait(piece)

    def _wait(self, piece: Piece) -> None:
        if piece.length:
            self.pool[piece.length].append(piece)
            self.waiting += 1

    def _take(self, length: int) -> Piece:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def _lay_out(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            row = (piece.doc_id, piece.start, piece.length, zlib.crc32(piece.ids), piece.doc_tokens, self.sequence, offset)
            self.rows.append((*row, piece.ids) if self.with_ids else row)
            offset += piece.length
        self.sequence += 1

    def fill(self, leave: int = 0) -> None:
        """Fill windows until at most `leave` pieces wait."""
        while self.waiting > leave:
            chosen = [self._take(max(self.pool))]
            room = self.window - chosen[0].length
            for length, number in closest_fill({k: len(v) for k, v in self.pool.items()}, room).items():
                chosen += [self._take(length) for _ in range(number)]
                room -= length * number
            if room and self.pool:
                head, rest = self._take(max(self.pool)).cut(room)
                chosen.append(head)
                self._wait(rest)
                room = 0
            if room:
                self._lay_out_in_powers_of_two(chosen)
            else:
                self._lay_out(chosen)

    def _lay_out_in_powers_of_two(self, pieces: list[Piece]) -> None:
        left = sum(piece.length for piece in pieces)
        pieces = pieces[::-1]
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            chosen = []
            while room:
                piece = pieces.pop()
                if piece.length > room:
                    piece, rest = piece.cut(room)
                    pieces.append(rest)
                chosen.append(piece)
                room -= piece.length
            self._lay_out(chosen)

    def batch(self) -> pa.RecordBatch:
        """The rows laid out since the last call."""
        fields = [field.split() for field in (PIECES + IDS * self.with_ids).split(", ")]
        columns = list(zip(*self.rows)) or [()] * len(fields)
        self.rows = []
        kinds = {"long": pa.int64(), "binary": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(x, kinds[kind]) for x, (_, kind) in zip(columns, fields)],
                                          [name for name, _ in fields])


def pack_documents(documents: DataFrame, vocabulary: bytes | None = None, window: int = WINDOW,
                   end_id: int = END_OF_DOCUMENT, with_ids: bool = False) -> DataFrame:
    """Lay out all documents in sequences of at most `window` tokens.

    One row for each piece: doc_id, start (ids of its document before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers), doc_tokens
    (with the end id), sequence_id and offset in that sequence. Each token id lies
    in exactly one piece. With `with_ids`, the column ids holds those integers, so that
    training needs no second encoding. Null and empty texts consist of the end id alone.
    Repeated rows are packed as often as they occur, and rows with a null id like
    any other. An empty table gives no rows.
    """
    vocabulary = vocabulary or read_vocabulary("word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, words = Packer(window, TaskContext.get().partitionId() << 33, with_ids), word_ids(vocabulary)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids = words.encode(text) + end
                packer.add(Piece(doc_id, 0, ids, len(ids) // 4))
                if packer.waiting >= POOL:
                    packer.fill(RESERVE)
            yield packer.batch()
        packer.fill()
        yield packer.batch()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES + IDS * with_ids)
