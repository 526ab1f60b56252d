"""Byte-level encoding of any text with tiktoken, very long white space included."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: How byte-level vocabularies cut a text before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space from this length on is encoded by itself: the pattern's look-ahead can't step back over much more.
LONG_SPACE = 100_000

FIND_LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE},}}+")


class ByteLevelEncoder:
    """Token ids by a vocabulary given as the text of its rank file; special tokens' names are plain text."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.lengths = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, rank in tokens.items():
            self.lengths[rank] = len(token)
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=tokens, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        if len(text) < LONG_SPACE:
            return self.words.encode_ordinary(text)
        ids, at = [], 0
        for space in FIND_LONG_SPACE.finditer(text):
            # The last character before a word belongs to the word, or stands alone.
            end = space.end() - (space.end() < len(text))
            ids += self.words.encode_ordinary(text[at:space.start()]) + self.whole.encode_ordinary(text[space.start():end])
            at = end
        return ids + self.words.encode_ordinary(text[at:])


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> ByteLevelEncoder:
    """The encoder, made once in each worker."""
    return ByteLevelEncoder(ranks)
