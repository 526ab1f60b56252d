"""Document fingerprints from spot signatures.

Common words such as "the" or "und" are spread evenly through running text, and seldom
through menus and lists. Each of them is an anchor; its signature is the anchor with the
two content words that follow, other common words skipped. The set of signatures describes
a text, and changes only where the text does. Texts without common words still get a
signature here and there: a content word also serves as anchor if its hash is divisible
by eight or the same word follows. A text's first eight words are members by themselves,
so that a text of a few words has some, too.

Likeness is the Jaccard coefficient of two sets. It can't exceed the ratio of their
sizes, so a search for similar texts compares sets of the same or the next size class only,
and among them only those that share one of their first signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.columns import let, positions

#: Common words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "auf das dem den der die ein eine einer für im ist mit nicht sich sie und von zu "
    "al con del el es las los no por se su una y").split()

#: One of so many content words is an anchor too.
RARE_ANCHORS = 8

#: So many words at the start of a text are members of its set.
OPENING_WORDS = 8

#: Ranges of ids that documents are dealt into, for each shuffle partition.
RANGES = 4


def signatures(text: Column) -> Column:
    """The set of a text's signatures, as 64-bit hashes; for a text without words, the hash of the whole."""
    whole = F.lower(text)

    def chains(words: Column) -> Column:
        content = F.filter(positions(F.size(words)), lambda at: ~F.get(words, at).isin(*(
            F.xxhash64(F.lit(word)) for word in COMMON_WORDS)))

        def spots(places: Column) -> Column:
            def spot(at: Column, k: Column) -> Column:
                after = F.get(words, F.get(places, k + 1))
                before = F.get(words, F.when(at > F.coalesce(F.get(places, k - 1), F.lit(-1)) + 1, at - 1)
                               .when((F.get(words, at) % RARE_ANCHORS == 0) | (F.get(words, at) == after), at))
                return F.when(before.isNotNull() & after.isNotNull(), F.xxhash64(before, F.get(words, at), after))

            found = F.filter(F.transform(places, spot), lambda h: h.isNotNull())
            return F.array_union(F.slice(words, 1, OPENING_WORDS), found)

        return let(content, spots)

    words = F.transform(F.filter(F.split(whole, r"[^\p{L}\p{N}]+"), lambda word: word != ""), lambda word: F.xxhash64(word))
    return let(let(words, chains), lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(whole))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard coefficient of two sets that aren't empty."""
    return let(F.size(F.array_intersect(a, b)), lambda both: both / (F.size(a) + F.size(b) - both))


def fingerprint(found: Column) -> Column:
    """A short name of a set: its size and a hash of its members, both in hexadecimal."""
    return F.concat(F.lpad(F.lower(F.hex(F.size(found))), 6, "0"), F.lit("-"),
                    F.lpad(F.lower(F.hex(F.xxhash64(F.sort_array(found)))), 16, "0"))


def similar_texts(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of fingerprints whose sets have at least this likeness.

    Texts with equal fingerprints are alike and give no pair; fingerprint_documents says
    which texts have which. In a fixed order of signatures, two such sets share one of the
    first size - threshold * size + 1.
    """
    sets = documents.select(signatures(F.coalesce("text", F.lit(""))).alias("found"))
    sets = sets.select(fingerprint(F.col("found")).alias("name"), F.sort_array("found").alias("found")).dropDuplicates(["name"])
    size = F.size("found")
    length_class = F.floor(F.log(size.cast("double")) / -math.log(threshold))
    first = F.explode(F.slice("found", F.lit(1), (size - F.ceil(size * threshold - 1e-9) + 1).cast("int")))
    sets = sets.select("name", "found", length_class.alias("class"))
    short = sets.select("name", "found", "class", first.alias("key"))
    long = short.select(F.col("name").alias("other"), F.col("found").alias("others"), "key",
                        F.explode(F.array(F.col("class"), F.col("class") - 1)).alias("class"))
    smaller = (F.size("found") < F.size("others")) | (F.size("found") == F.size("others")) & (F.col("name") < F.col("other"))
    pairs = short.join(long, ["class", "key"]).filter(smaller & (F.size("found") >= threshold * F.size("others") - 1e-9))
    pairs = pairs.dropDuplicates(["name", "other"]).withColumn("likeness", likeness(F.col("found"), F.col("others")))
    return pairs.filter(F.col("likeness") >= threshold).select(F.col("name").alias("a"), F.col("other").alias("b"), "likeness")


def with_next_text(documents: DataFrame) -> DataFrame:
    """doc_id, text, its signatures, and both of the next document by id; the first one follows the last.

    Documents are dealt into ranges of ids, and each range also gets the first document of
    the next one, so no task sees more than its range. Null ids come last.
    """
    ranges = RANGES * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx("doc_id", [k / ranges for k in range(ranges)], 100 * ranges), F.min("doc_id")).first()
    cuts = sorted({*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])})
    bounds = F.lit(cuts) if cuts else F.array().cast("array<long>")
    number = F.when(F.col("doc_id").isNull(), max(len(cuts), 1)).otherwise(
        F.size(F.filter(bounds, lambda cut: cut <= F.col("doc_id"))))
    rows = rows.withColumn("range", number)
    starts = rows.filter(F.col("doc_id").isin(cuts)).withColumn(
        "range", F.when(F.col("range") > 1, F.col("range") - 1).otherwise(len(cuts)))
    dealt = rows.withColumn("guest", F.lit(False)).unionByName(starts.withColumn("guest", F.lit(True)))
    dealt = dealt.repartition("range").withColumn("found", signatures(F.col("text")))
    order = Window.partitionBy("range").orderBy("guest", F.col("doc_id").asc_nulls_last(), "text")
    following = dealt.select("doc_id", "text", "found", "guest", F.lead("text").over(order).alias("next_text"),
                             F.lead("found").over(order).alias("next_found")).filter("not guest")
    return following.select("doc_id", "text", "found", F.coalesce("next_text", "text").alias("next_text"),
                            F.coalesce("next_found", "found").alias("next_found"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """How the fingerprint of every text answers to an edit, and how near the next document is.

    The edited text has its last quarter replaced by as many characters from the start of
    the next document by id. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, likenesses from 0 to 1. Null texts count
    as empty. Rows with the same id follow one another; equal texts have equal fingerprints.
    """
    size = F.char_length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    columns = let(edited, lambda text: let(signatures(text), lambda found: F.struct(
        F.sha2(text, 256).alias("edited_sha256"), fingerprint(found).alias("edited_fingerprint"),
        likeness(F.col("found"), found).alias("near_edited"))))
    rows = with_next_text(documents).withColumn("edited", columns)
    return rows.select("doc_id", size.cast("long").alias("n_chars"), "edited.edited_sha256", fingerprint(F.col("found")).alias("fingerprint"),
                       "edited.edited_fingerprint", "edited.near_edited",
                       likeness(F.col("found"), F.col("next_found")).alias("near_next"))
