"""Document fingerprints from closed syncmers.

Of all runs of five words, those are chosen whose least word hash lies at their first or
last word. The choice looks at nothing outside the run, so an edit changes only the runs
that it touches. A fingerprint holds the 128 least hashes of the chosen runs; two
fingerprints give an estimate of the share of runs that their texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tables import texts

RUN = 5
SIZE = 128
FIRST = -(1 << 63)  # sorts rows without an id before all others


def anchors(text: Column) -> Column:
    """Places and hashes of the chosen runs; a text without any counts as a single run."""

    def run(hashes: Column, place: Column) -> Column:
        words = [F.get(hashes, place + n) for n in range(RUN)]
        closed = F.least(words[0], words[-1]) <= F.least(*words[1:-1])
        return F.when(closed, F.struct(place.alias("place"), F.xxhash64(*words).alias("hash")))

    def runs(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(hashes) - RUN, F.lit(0)))
        return F.array_compact(F.transform(places, lambda place: run(hashes, place)))

    # The array of one element names the hashes, which are then computed once.
    hashes = F.array(F.transform(F.split(F.lower(text), r"\s+"), lambda w: F.xxhash64(w)))
    found = F.flatten(F.transform(hashes, runs))
    single = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(text).alias("hash")))
    return F.flatten(F.transform(F.array(found), lambda f: F.when(F.size(f) == 0, single).otherwise(f)))


def sketch(text: Column) -> Column:
    """The least hashes, in order, cut to 32 bits. Equal texts have equal sketches."""
    cut = F.transform(anchors(text), lambda a: F.shiftright(a["hash"], 32).cast("int"))
    return F.slice(F.sort_array(F.array_distinct(cut)), 1, SIZE)


def printed(sketch: Column) -> Column:
    """Eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(
        sketch, lambda h: F.substring(F.hex(h.cast("long").bitwiseAND((1 << 32) - 1) + (1 << 32)), 2, 8)), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common runs: that among the least hashes of both together."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)
    return F.size(F.array_intersect(least, F.array_intersect(a, b))) / F.size(least)


def with_next(docs: DataFrame, key: str, *columns: str) -> DataFrame:
    """Adds ``next``: the given columns of the row that follows by ``key``; after the last, the first.

    Rows are dealt into ranges of the key that begin at rows of the table. The first row
    of each range also goes to the range before it, so one shuffle does and no task sees
    all rows. Rows with equal keys follow the order of the columns.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    size = 1 << parts.bit_length()
    least, cuts = docs.agg(F.min(key), F.percentile_approx(key, [n / size for n in range(1, size)], size * 10)).first()
    begins = sorted({c for c in cuts or [] if c > least})
    ends = F.array(*map(F.lit, begins + [(1 << 63) - 1] * (size - 1 - len(begins))))
    steps = F.array(*(F.lit(size >> n) for n in range(1, size.bit_length())))
    part = F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        F.get(ends, low + step - 1) <= F.col(key), low + step).otherwise(low))
    first = F.when(F.col("part") == 0, F.col(key) == least).otherwise(F.get(ends, F.col("part") - 1) == F.col(key))
    copies = F.when(first, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    dealt = (docs.withColumn("part", part).withColumn("copy", F.explode(copies))
             .withColumn("part", F.when(~F.col("copy"), F.col("part"))
                         .otherwise(F.pmod(F.col("part") - 1, F.lit(len(begins) + 1)))))
    order = Window.partitionBy("part").orderBy("copy", key, *columns)
    return (dealt.withColumn("next", F.lead(F.struct(*columns)).over(order))
            .where(~F.col("copy")).drop("part", "copy"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Each whole text's fingerprint, and how it stands up to an edit.

    The edited text has its last quarter replaced by the beginning of the next document.
    ``near_edited`` and ``near_next`` are the likeness to the edited text and to the next
    document. Empty texts share one fingerprint.
    """
    rows = (texts(docs).withColumn("key", F.coalesce("doc_id", F.lit(FIRST)))
            .withColumn("sketch", sketch(F.col("text"))))
    n_chars = F.char_length("text")
    tail = F.floor(n_chars / 4).cast("int")
    edited = (with_next(rows, "key", "text", "sketch")
              .withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), n_chars - tail),
                                             F.substring(F.col("next.text"), F.lit(1), tail)))
              .select("doc_id", n_chars.cast("long").alias("n_chars"), "sketch", "next.sketch", "edited")
              .toDF("doc_id", "n_chars", "sketch", "next_sketch", "edited"))
    return edited.withColumn("edited_sketch", sketch(F.col("edited"))).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("sketch")).alias("fingerprint"), printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
