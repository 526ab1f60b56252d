"""Counting words where the documents are read, before anything is shuffled."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different words that a task counts before it hands its counts on and starts anew.
WAITING_WORDS = 250_000


def tally(documents: DataFrame, words_of: Callable[[pa.RecordBatch], Iterable[tuple[str | None, Mapping[str, int]]]]) -> DataFrame:
    """kind, word and n, how often the word occurs in all rows of that kind.

    `words_of(batch)` gives (kind, word counts) of each row. Each task adds up its own
    rows first, so that a word in every document costs the shuffle a few rows per task.
    """

    def hand_on(counts: dict[str | None, dict[str, int]]) -> pa.RecordBatch:
        kinds = [kind for kind, words in counts.items() for _ in words]
        words = [word for words in counts.values() for word in words]
        times = [n for words in counts.values() for n in words.values()]
        return pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(words, pa.string()), pa.array(times, pa.int64())], ["kind", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str | None, dict[str, int]] = defaultdict(dict)
        for batch in batches:
            for kind, words in words_of(batch):
                known = counts[kind]
                for word, n in words.items():
                    known[word] = known.get(word, 0) + n
                if sum(map(len, counts.values())) >= WAITING_WORDS:
                    yield hand_on(counts)
                    counts.clear()
        yield hand_on(counts)

    return documents.mapInArrow(count, "kind string, word string, n long").groupBy("kind", "word").agg(F.sum("n").alias("n"))
