"""Quality rules by robust multivariate outliers.

Fixed rules first reject texts with too few or too many repeated words. The others are
judged against their own kind: for each language and source, the usual values of four
measures and how they vary together are estimated by the minimum covariance determinant,
and texts far from them, by Mahalanobis distance, are rejected.

The estimate is made by concentration steps. The first centre is the median. Each step
takes the half of a group that lies closest, and computes their mean and
covariance anew, so outliers lose their say. All steps are grouped aggregates: means of
products, and quantiles of rounded distances, whose partial results stay small however
large a group is.

Small groups say little about what is usual. Each group's estimate is therefore mixed with
that of all groups together, and this one with a wide guess, as if each brought a fixed
number of texts: the more texts a group has, the more it is judged by itself.

The measures are rates for each word, damped for short texts, on a logarithmic or square
root scale. A floor under their variance lets groups pass in which a measure is nearly
always zero.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.columns import let, positions
from feira.sources.workspace import freeze

LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW_WORDS = 10, 20, 5

#: Words of typical text that each text's rates are mixed with, and their mean length.
DAMPING_WORDS, DAMPING_LENGTH = 50, 5

#: Share of a group that estimates its centre; concentration steps.
SHARE, STEPS = 0.5, 5

#: So many texts all groups together add to each group's estimate, and the wide guess to theirs.
PRIOR_TEXTS = 25

#: Makes the covariance of the closer half of a normal distribution in four dimensions that of the whole.
CONSISTENCY = 2.11

#: Smallest standard deviation of each measure.
FLOORS = {"x0": 0.03, "x1": 0.05, "x2": 0.05, "x3": 0.08}

#: The wide guess: standard deviations of so many times the smallest.
WIDE = 5

#: Tables with one row for each group are broadcast up to this number of groups.
MOST_BROADCAST = 100_000

#: The 0.9999 quantile of the chi-square distribution with four degrees of freedom.
FARTHEST = 23.51

NAMES = [*FLOORS]
PAIRS = [*itertools.combinations_with_replacement(NAMES, 2)]


def repeated_words(words: Column) -> Column:
    """Number of words in five-word windows that occur at least twice in the text."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.when(
            k + 1 < F.size(starts), F.least(F.lit(WINDOW_WORDS), F.get(starts, k + 1) - at)).otherwise(WINDOW_WORDS))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def starts(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        again = lambda found: F.filter(found, lambda x, k: (F.get(found, k - 1)["h"].eqNullSafe(x["h"])
                                                            | F.get(found, k + 1)["h"].eqNullSafe(x["h"])))
        return F.sort_array(F.transform(let(ordered, again), lambda x: x["at"]))

    def windows(hashes: Column) -> Column:
        return F.transform(positions(F.size(hashes) - (WINDOW_WORDS - 1)),
                           lambda at: F.xxhash64(*(F.get(hashes, at + k) for k in range(WINDOW_WORDS))))

    count = lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(starts(found), covered))
    return let(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: let(windows(hashes), count))


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use, one row for each row."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = let(words, lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"), F.char_length(F.array_join(found, "")).cast("long").alias("word_chars"),
        repeated_words(found).cast("long").alias("n_repeat_words")))
    found = documents.select(
        "doc_id", "lang", "source", counts.alias("counts"), F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"))
    return found.select("doc_id", "lang", "source", "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines",
                        "counts.n_repeat_words")


def measures() -> list[Column]:
    """Mean word length, symbols, repeated lines and repeated words, for each word."""
    words = F.col("n_words") + DAMPING_WORDS
    return [F.log((F.col("word_chars") + DAMPING_WORDS * DAMPING_LENGTH) / words).alias("x0"),
            *(F.sqrt(F.col(name) / words).alias(x)
              for name, x in (("n_symbols", "x1"), ("n_dup_lines", "x2"), ("n_repeat_words", "x3")))]


def _by_group(table: DataFrame) -> DataFrame:
    """A table with one row for each group, stored, and sent to every task unless there are very many groups."""
    table = freeze(table)
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table


def _estimate(rows: DataFrame) -> DataFrame:
    """Number of rows, means m_i and covariances c_ij for each kind."""
    means = [F.avg(x).alias(f"m{i}") for i, x in enumerate(NAMES)]
    products = [F.avg(F.col(a) * F.col(b)).alias(f"p{NAMES.index(a)}{NAMES.index(b)}") for a, b in PAIRS]
    found = rows.groupBy("kind").agg(F.count("*").alias("size"), *means, *products)
    covariances = []
    for a, b in PAIRS:
        i, j = NAMES.index(a), NAMES.index(b)
        floor = FLOORS[a] ** 2 if i == j else 0.0
        covariances.append((CONSISTENCY * (F.col(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")) + floor).alias(f"c{i}{j}"))
    return found.select("kind", "size", *(f"m{i}" for i in range(len(NAMES))), *covariances)


def _mixed_with_all(estimate: DataFrame) -> DataFrame:
    """Each kind's estimate mixed with that of all kinds together, by its number of rows."""
    places = [(NAMES.index(a), NAMES.index(b)) for a, b in PAIRS]
    weighted = lambda value: F.sum(F.col("size") * value) / F.sum("size")
    means = [weighted(F.col(f"m{i}")).alias(f"m{i}") for i in range(len(NAMES))]
    products = [weighted(F.col(f"c{i}{j}") + F.col(f"m{i}") * F.col(f"m{j}")).alias(f"p{i}{j}") for i, j in places]
    every = estimate.agg(F.sum("size").alias("size"), *means, *products).first()
    if every.size is None:
        return estimate
    of_all = lambda i, j: (every.size * (every[f"p{i}{j}"] - every[f"m{i}"] * every[f"m{j}"]) + (
        PRIOR_TEXTS * (WIDE * FLOORS[NAMES[i]]) ** 2 if i == j else 0.0)) / (every.size + PRIOR_TEXTS)
    own = F.col("size") / (F.col("size") + PRIOR_TEXTS)
    apart = lambda i: F.col(f"m{i}") - every[f"m{i}"]
    return estimate.select(
        "kind", "size", *((own * F.col(f"m{i}") + (1 - own) * every[f"m{i}"]).alias(f"m{i}") for i in range(len(NAMES))),
        *((own * F.col(f"c{i}{j}") + (1 - own) * of_all(i, j) + own * (1 - own) * apart(i) * apart(j)).alias(f"c{i}{j}")
          for i, j in places))


def _with_triangle(estimate: DataFrame) -> DataFrame:
    """The means, and the Cholesky factor of each kind's covariance, row by row, as columns l_ij."""
    factor: dict[tuple[int, int], Column] = {}
    for i, j in ((i, j) for i in range(len(NAMES)) for j in range(i + 1)):
        rest = F.col(f"c{j}{i}") - sum((factor[i, k] * factor[j, k] for k in range(j)), F.lit(0.0))
        factor[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / factor[j, j]
    return estimate.select("kind", *(f"m{i}" for i in range(len(NAMES))),
                           *(value.alias(f"l{i}{j}") for (i, j), value in factor.items()))


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution."""
    steps: list[Column] = []
    for i, x in enumerate(NAMES):
        rest = F.col(x) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * steps[k] for k in range(i)), F.lit(0.0))
        steps.append(rest / F.col(f"l{i}{i}"))
    return sum((step * step for step in steps), F.lit(0.0))


def robust_distances(rows: DataFrame) -> DataFrame:
    """The rows (kind and measures) with `distance`, squared, from what is usual for their kind."""
    grid = lambda value: F.round(value, 3)
    centre = _by_group(rows.groupBy("kind").agg(*(F.percentile(grid(x), 0.5).alias(f"m{i}") for i, x in enumerate(NAMES))))
    start = sum((((F.col(x) - F.col(f"m{i}")) / FLOORS[x]) ** 2 for i, x in enumerate(NAMES)), F.lit(0.0))
    near = rows.join(centre, "kind").select("kind", *NAMES, start.alias("distance"))
    for _ in range(STEPS):
        edge = _by_group(near.groupBy("kind").agg(F.percentile(grid(F.log1p("distance")), SHARE).alias("edge")))
        estimate = freeze(_estimate(near.join(edge, "kind").filter(grid(F.log1p("distance")) <= F.col("edge"))))
        near = rows.join(_by_group(_with_triangle(estimate)), "kind").withColumn("distance", _distance())
    return rows.join(_by_group(_with_triangle(_mixed_with_all(estimate))), "kind").withColumn("distance", _distance())


def judge_documents(documents: DataFrame) -> DataFrame:
    """The counts of every row, whether the fixed rules reject it (base_failed), and whether it stays (kept).

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept. Words end at ASCII white space. Null and empty texts have no words
    and fail. Null languages and sources are groups like any other. Repeated rows count as
    often as they occur and are judged alike.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = freeze(text_statistics(documents).withColumn("base_failed", failed).select("*", *measures()))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = robust_distances(counted.filter("not base_failed").withColumn("kind", F.to_json(F.struct("lang", "source"))))
    return judged.select(*counts, (F.col("distance") <= FARTHEST).alias("kept")).unionByName(
        counted.filter("base_failed").select(*counts, F.lit(False).alias("kept")))
