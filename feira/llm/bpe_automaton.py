"""Byte-pair encoding and decoding by a deterministic automaton over tokens.

The automaton reads sequences of tokens and accepts exactly those that byte-pair
encoding produces. It starts as one state with a loop for each byte. Every merge
(left, right) -> token then applies one gadget, in order of priority:

* `left` followed by `right` is no longer a result, so arcs labelled `left` now
  lead to a copy of their state that lacks the arc `right`;
* wherever `left` could be read, the new `token` can be read too, and it leads
  to where `right` led.

All arcs with the same label lead to the same state, so the automaton is stored
as a target state for each label and, for each state, the arcs it lost and when.
A token made later from a lost arc's label never got an arc there either; the
lookup follows the token's left parts for that.

Exactly one path spells a given text. Encoding follows it from the left, longest
label first, and steps back where a path ends; each position of the text is
reached once at most. Decoding joins the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from feira.llm.arrow import map_batches, strings
from feira.llm.tokenizer_files import read_vocabulary

#: How byte-level vocabularies cut a text before merging: contractions, words, numbers, signs, white space.
PRE_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Encoded words that a worker keeps at most; it forgets them all when full.
REMEMBERED_WORDS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenAutomaton:
    """The automaton of a byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: bytes):
        model = json.loads(vocabulary)
        letters = byte_letters()
        ids = model["model"]["vocab"]
        self.labels = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.tokens = {label: i for i, label in self.labels.items()}
        self.longest = max(map(len, self.tokens))
        self.special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        self.labels |= {i: text.encode() for text, i in self.special.items()}
        self._compile([(ids[a], ids[b], ids[a + b]) for a, b in model["model"]["merges"]])
        found = "|".join(regex.escape(x) for x in sorted(self.special, key=len, reverse=True))
        self.split_special = regex.compile(f"({found})") if found else None
        self.words: dict[str, bytes] = {}

    def _compile(self, merges: list[tuple[int, int, int]]) -> None:
        self.target = dict.fromkeys(self.labels, 0)
        self.lost: list[dict[int, int]] = [{}]
        self.made: dict[int, tuple[int, int]] = {}
        users = [len(self.labels)]
        for time, (left, right, token) in enumerate(merges):
            old, self.target[token] = self.target[left], self.target[right]
            users[self.target[token]] += 1
            users[old] -= 1
            self.target[left] = len(self.lost)
            self.lost.append(self.lost[old] | {right: time})
            users.append(1)
            if not users[old]:
                self.lost[old] = {}
            self.made[token] = (left, time)

    def has_arc(self, state: int, token: int) -> bool:
        """Whether `token` can be read in `state`."""
        lost, before = self.lost[state], len(self.made)
        while lost:
            if lost.get(token, before + 1) <= before:
                return False
            if token not in self.made:
                break
            token, before = self.made[token]
        return True

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of a word that is merged as a whole."""
        if word in self.tokens and len(word) == 1:
            return [self.tokens[word]]
        path: list[int] = []
        at, state, end = 0, 0, min(len(word), self.longest)
        while at < len(word):
            while end > at:
                token = self.tokens.get(word[at:end])
                if token is not None and self.has_arc(state, token):
                    break
                end -= 1
            if end > at:
                path.append(token)
                at, state = end, self.target[token]
                end = min(len(word), at + self.longest)
            else:
                token = path.pop()
                end = at - 1
                at -= len(self.labels[token])
                state = self.target[path[-1]] if path else 0
        return path

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if self.split_special and self.split_special.search(text):
            return b"".join(
                np.array([self.special[part]], "<u4").tobytes() if part in self.special else self._plain(part)
                for part in self.split_special.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        words, out = self.words, []
        for word in PRE_SPLIT.findall(text):
            ids = words.get(word)
            if ids is None:
                if len(words) >= REMEMBERED_WORDS:
                    words.clear()
                ids = np.array(self.encode_word(word.encode()), "<u4").tobytes()
                if len(word) <= 64:
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The labels along the path, joined: the text in UTF-8."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def automaton(vocabulary: bytes) -> TokenAutomaton:
    """The compiled automaton, made once in each worker."""
    return TokenAutomaton(vocabulary)


def _encode(batch: pa.RecordBatch, vocabulary: bytes) -> pa.RecordBatch:
    machine = automaton(vocabulary)
    ids = [machine.encode(text) for text in strings(batch.column(1))]
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "n_tokens", "ids"])


def _decode(batch: pa.RecordBatch, vocabulary: bytes) -> pa.RecordBatch:
    machine = automaton(vocabulary)
    texts = [machine.decode(ids or b"").decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])


def _round_trip(batch: pa.RecordBatch, vocabulary: bytes) -> pa.RecordBatch:
    machine = automaton(vocabulary)
    ids = [machine.encode(text) for text in strings(batch.column(1))]
    decoded = [machine.decode(x).decode("utf-8", "replace").encode() for x in ids]
    digest = lambda values: pa.array([hashlib.sha256(x).hexdigest() for x in values], pa.string())
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), digest(ids), digest(decoded)],
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_documents(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of every text.

    One row for each input row, repeated rows and null ids included. Null and
    empty texts have no ids. Special tokens written out in a text count as such.
    """
    return map_batches(documents.select("doc_id", "text"), _encode, "doc_id long, n_tokens long, ids binary", vocabulary)


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id and text of documents given as doc_id and ids, as encode_documents returns them."""
    return map_batches(encoded.select("doc_id", "ids"), _decode, "doc_id long, text string", vocabulary)


def verify_round_trip(documents: DataFrame, vocabulary: bytes | None = None) -> DataFrame:
    """Encode and decode every text; digests of the ids and of the decoded text, to compare with other tokenizers.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8), both in
    lower-case hexadecimal.
    """
    vocabulary = vocabulary or read_vocabulary("byte_bpe_50k.json")
    return map_batches(documents.select("doc_id", "text"), _round_trip,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", vocabulary)
