"""Language identification by word frequencies, with backoff to character n-grams.

Each language has a table of how frequent its words are. A text's score for a
language adds up the logarithms of its words' frequencies there. A word that no
language knows is scored by the character n-grams it consists of: by those of five
characters if any is known, else by those of four, and so on down to single letters.

Words are counted over all labelled documents. The most frequent ones are kept, as
many in all as `KEPT` says, so the model stays small enough to send to every executor.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.arrow import map_batches, strings
from feira.llm.tally import tally
from feira.sources.workspace import freeze, store

#: Words, and again n-grams, that a model keeps in all; each language gets an equal share.
KEPT = 100_000

#: The longest n-grams, and the longest words that n-grams are learned from. A space marks a word's start and end.
LONGEST_GRAM, LONGEST_WORD = 5, 100

#: The language of texts without a letter.
UNDETERMINED = "und"

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _counted_words(text: str) -> Counter:
    return Counter(WORD.findall(text.lower()))


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams: one row for each, one column for each language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray

    def _grams_of(self, word: str) -> list[int]:
        marked = f" {word} "
        for size in range(min(LONGEST_GRAM, len(marked)), 0, -1):
            found = [self.grams.get(marked[i:i + size]) for i in range(len(marked) - size + 1)]
            found = [row for row in found if row is not None]
            if found:
                return found
        return []

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability among the known ones; of equal ones, the first by name."""
        rows, shares = [], []
        words = _counted_words(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        for word, times in words.items():
            row = self.words.get(word)
            if row is not None:
                rows.append(row)
                shares.append(times)
            elif found := self._grams_of(word):
                rows += found
                shares += [times / len(found)] * len(found)
        evidence = np.array(shares) @ self.weights[rows] if rows else np.zeros(len(self.languages))
        best = int(np.argmax(evidence))
        return self.languages[best], float(1 / np.exp(evidence - evidence[best]).sum())


def _most_frequent(counts: DataFrame, kept: int) -> DataFrame:
    """The most frequent words of each kind, at most `kept`, and whether they are all that it has.

    A table of how many words occur how often tells from which count on they are kept.
    """
    sizes = counts.groupBy("kind", "n").agg(F.count("*").alias("words"))
    above = F.sum("words").over(Window.partitionBy("kind").orderBy(F.desc("n")))
    limits = sizes.withColumn("above", above).groupBy("kind").agg(
        F.min(F.when(F.col("above") <= kept, F.col("n"))).alias("least"), F.min("n").alias("rarest"))
    return (counts.join(F.broadcast(limits), "kind").filter("n >= least")  # one row for each language
            .select("kind", "word", "n", (F.col("least") == F.col("rarest")).alias("all_words")))


def _grams(word: str) -> str:
    """SQL for all n-grams of the column `word`, its start and end marked."""
    marked = f"concat(' ', {word}, ' ')"
    return (f"flatten(transform(sequence(1, least({LONGEST_GRAM}, length({marked}))), size -> "
            f"transform(sequence(1, length({marked}) - size + 1), at -> substring({marked}, at, size))))")


def _weights(rows: list, total: dict[str, int]) -> tuple[dict[str, int], np.ndarray]:
    """The row number of each word and the log frequencies. Where a word isn't listed, half the least listed count holds."""
    column = {language: k for k, language in enumerate(sorted(total))}
    names = {word: k for k, word in enumerate(sorted({row.word for row in rows}))}
    floor = dict.fromkeys(column, 0.5 / max(total.values(), default=1))
    for row in sorted(rows, key=lambda row: -row.n):
        if not row.all_words:
            floor[row.kind] = row.n / 2 / total[row.kind]
    weights = np.tile(np.log(np.array(list(floor.values()), np.float32)), (len(names), 1))
    for row in rows:
        weights[names[row.word], column[row.kind]] = np.log(row.n / total[row.kind])
    return names, weights


def fit_languages(documents: DataFrame, kept: int = KEPT) -> LanguageModel:
    """Learn from all rows with a text and a language (columns text and lang)."""
    known = documents.select(F.col("lang").alias("kind"), "text").dropna()
    kept //= max(known.select("kind").distinct().count(), 1)

    def words_of(batch: pa.RecordBatch) -> Iterator[tuple[str, Counter]]:
        for language, text in zip(batch.column(0).to_pylist(), strings(batch.column(1))):
            words = _counted_words(text)
            if words:
                words[""] = words.total()  # the empty word stands for all of a language's words
                yield language, words

    words = freeze(_most_frequent(store(tally(known, words_of), "words"), kept + 1))
    grams = (words.filter((F.length("word") > 0) & (F.length("word") <= LONGEST_WORD))
             .select("kind", "n", F.explode(F.expr(_grams("word"))).alias("word"))
             .groupBy("kind", "word").agg(F.sum("n").alias("n")))
    rows = words.collect()
    total = {row.kind: row.n for row in rows if not row.word}
    known_words, word_weights = _weights([row for row in rows if row.word], total)
    known_grams, gram_weights = _weights(_most_frequent(freeze(grams), kept).collect(), total)
    return LanguageModel(sorted(total), known_words, {gram: k + len(known_words) for gram, k in known_grams.items()},
                         np.concatenate([word_weights, gram_weights]))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row; only the text is looked at.

    Null and empty texts and those without a letter get `und` and 0, and so does every
    text if the model knows no language. Equal texts get equal results, and repeated rows
    stay. Texts in letters that no known language uses get the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(text) for text in strings(batch.column(1))]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
            ["doc_id", "lang_pred", "score"])

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, lang_pred string, score double")
