"""Grouping spelling variants: words that differ by one character, found through their rotations.

Every word gets an end mark and all its rotations. A rotation without its last
character is what stays of the word when that character is skipped, read from the
place behind it: `cat` without its `a` is `t|c`. Sorted by that text, a word meets all
others that have another character in this place, and the word that has none there (its
whole rotation is the same text). So a scan of each group of equal texts finds every
pair that one replaced, inserted or deleted character sets apart. A group holds no more
words than there are characters to skip, one for each and one for none.

Where a character is repeated, as in `all`, skipping either gives the same word; only
the first of the run counts, so that each pair is found once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.arrow import utf8
from feira.llm.tally import tally
from feira.sources.workspace import freeze

#: Longer rotations are compared by their digests, so that very long words take little memory.
LONGEST_ROTATION = 64

LETTERS = re.compile("[a-zÀ-ÿ]+")

#: Ends a word in its rotations; no word may contain it.
END = "\\u0000"

#: Shorter and rarer words aren't compared.
LEAST_LENGTH, LEAST_TIMES = 5, 3

#: How many times more frequent a neighbour must be to count as a word's usual form.
TIMES_MORE_FREQUENT = 2


def count_words(documents: DataFrame, least_length: int = LEAST_LENGTH, least_times: int = LEAST_TIMES) -> DataFrame:
    """word and n for the words, in Latin letters with A to Z lower-cased, that are long and frequent enough to compare."""

    def words_of(batch: pa.RecordBatch) -> Iterator[tuple[None, Counter]]:
        for text in utf8(batch.column(0)):
            yield None, Counter(LETTERS.findall(text.lower().decode("utf-8", "replace")))

    counted = tally(documents.select("text"), words_of).select("word", "n")
    return counted.filter((F.length("word") >= least_length) & (F.col("n") >= least_times))


def neighbours(words: DataFrame) -> DataFrame:
    """word, n_near and the nearest form for every word with a neighbour; `words` has distinct words and their n."""
    def rest(left: str) -> str:
        rotation = f"concat(substring(word, i + 1), '{END}', left(word, {left}))"
        return f"if(length({rotation}) <= {LONGEST_ROTATION}, {rotation}, md5({rotation})) AS rest"

    rotations = words.select("word", "n", F.expr(f"""
        inline(concat(
            transform(sequence(1, length(word)), i -> struct({rest("i - 1")}, true AS skips,
                i = 1 OR substring(word, i, 1) <> substring(word, i - 1, 1) AS starts_run)),
            transform(sequence(0, length(word)), i -> struct({rest("i")}, false AS skips, true AS starts_run))))"""))
    member = F.struct((-F.col("n")).alias("less"), "word", "skips", "starts_run")
    groups = rotations.withColumn("group", F.collect_list(member).over(Window.partitionBy("rest"))).filter(F.size("group") > 1)
    # Two words that skip a character differ in it; one that skips none lacks the other's character.
    near = groups.select("word", F.expr("""
        filter(group, x -> x.word <> word AND (x.skips AND skips OR x.skips <> skips AND x.starts_run AND starts_run))""").alias("near"))
    return near.filter(F.size("near") > 0).groupBy("word").agg(
        F.sum(F.size("near")).alias("n_near"), F.min(F.expr("array_min(transform(near, x -> struct(x.less, x.word)))")).alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root for every word that has a form: where its form, that one's form and so on end.

    Each round doubles how far the links reach. A form is always more frequent than its
    word, so there are no circles.
    """
    links = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = freeze(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.isnotnull("next").alias("moved")))
        if links.filter("moved").isEmpty():
            return links.select("word", "root")


def spelling_forms(words: DataFrame) -> DataFrame:
    """The usual form of every word, and the root where following the forms ends.

    `words` has distinct words and their n. Columns: word, form, root, n, n_near (how many
    words differ by exactly one inserted, deleted or replaced character) and form_n. The
    form is the most frequent of those words (of equal ones the first by code points), if
    it is at least TIMES_MORE_FREQUENT times as frequent as the word; else it is null, and
    the word is its own root. Rows with a null in word or n are left out. An empty table
    gives no rows.
    """
    words = freeze(words.select("word", "n").dropna())
    found = words.join(neighbours(words), "word", "left")
    usual = -F.col("best.less") >= TIMES_MORE_FREQUENT * F.col("n")
    found = freeze(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = follow_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
