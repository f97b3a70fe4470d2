"""Benchmark questions found in documents, also with other numbers, names or units.

Runs of five words are looked up among those of the benchmark, once as they are, in lower
case, and once with placeholders for numbers, capitalised words and units after a number.
Neighbouring numbers form one placeholder, and so do neighbouring capitalised words: 1,200
may become 950, and New York Oslo. A name with small words inside, such as Rio de Janeiro, is
several.
A place in a document that holds most runs of a question as they are is a leak. Where
placeholders are needed, the words behind them must also agree: the same word of the
question always stands for the same word in the document, and the other way round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import SEPARATOR, stored, texts, words

RUN = 5
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "ml", "l", "s", "ms", "h", "min", "mph", "kmh", "w", "kw", "v", "hours",
         "minutes", "seconds", "days", "weeks", "years", "meters", "metres", "miles", "feet", "inches", "kilometers",
         "kilograms", "grams", "pounds", "liters", "litres", "dollars", "euros", "cents", "percent", "degrees")


def _is_slot(word: Column) -> Column:
    """Digits and capitals sort before all other first characters of a word."""
    return word < "["


def _kind(word: Column) -> Column:
    """0 for a number, A for a capitalised word; null for others."""
    return F.when(word < ":", "0").when(_is_slot(word), "A")


def phrase_starts(found: Column) -> Column:
    """Where numbers, names and other words begin: all places but those that continue a number or name."""
    starts = F.transform(found, lambda word, place: F.when(
        F.coalesce(_kind(word) != _kind(F.get(found, place - 1)), F.lit(True)), place))
    return F.array_compact(starts)


def phrases(found: Column) -> Column:
    """``place`` and ``text``, in lower case, of all numbers, names and other words."""
    def phrase(starts: Column) -> Column:
        return F.transform(starts, lambda start, n: F.struct(start.alias("place"), F.lower(F.array_join(F.slice(
            found, start + 1, F.coalesce(F.get(starts, n + 1), F.size(found)) - start), " ")).alias("text"),
            _is_slot(F.get(found, start)).alias("slot")))

    return F.flatten(F.transform(F.array(phrase_starts(found)), phrase))


def runs(found: Column, lengths: Sequence[int] = (RUN,)) -> Column:
    """Place, hash and ``length`` of runs of words in lower case, and of ``RUN`` phrases with placeholders.

    The latter have the length 0, and their place is that among the phrases.
    """

    def pattern(found: Column) -> Column:
        def canonical(place: Column) -> Column:
            word = F.get(found, place)
            unit = word.isin(*UNITS) & (F.get(found, place - 1) < ":")
            return F.xxhash64(F.coalesce(_kind(word), F.when(unit, "a 0").otherwise(word)))

        return F.transform(phrase_starts(found), canonical)

    def literal(found: Column) -> Column:
        return F.transform(found, lambda word: F.xxhash64(F.lower(word)))

    def all_runs(hashes: Column, size: int, length: int) -> Column:
        def run(place: Column) -> Column:
            words = (F.get(hashes, place + n) for n in range(size))
            return F.struct(place.alias("place"), F.xxhash64(F.lit(length), *words).alias("run"), F.lit(length).alias("length"))

        places = F.sequence(F.lit(0), F.size(hashes) - size)
        return F.when(F.size(hashes) >= size, F.transform(places, run))

    def literal_runs(hashes: Column) -> Column:
        return F.flatten(F.array_compact(F.array(*(all_runs(hashes, n, n) for n in lengths))))

    # Arrays of one element name what lies in them, which is then computed once.
    return F.flatten(F.array_compact(F.concat(
        F.transform(F.transform(F.array(found), pattern), lambda hashes: all_runs(hashes, RUN, 0)),
        F.transform(F.transform(F.array(found), literal), literal_runs))))


def _next_words(rows: DataFrame, *kept: str) -> DataFrame:
    """Each word with the next ones, ``w0`` to ``w4``, in lower case, and again with placeholders; null past the end.

    A stands for capitalised words, N for numbers and U for a unit after a number. Strings
    in rows of their own take far less memory than the records that ``runs`` makes.
    """
    text = pattern = F.trim(F.regexp_replace("text", SEPARATOR, " "))
    for kind, first in (("A", "A-Z"), ("N", "0-9")):
        pattern = F.regexp_replace(pattern, f"(?<![^ ])[{first}][^ ]*+(?: [{first}][^ ]*+)*+", kind)
    pattern = F.regexp_replace(pattern, f"(?<![^ ])N (?:{'|'.join(UNITS)})(?![^ ])", "N U")
    gap = F.array(*[F.lit(None).cast("string")] * (RUN - 1))
    lines = rows.select(*kept, F.concat(F.split(F.lower(text), " "), gap, F.split(pattern, " ")).alias("line"))
    places = lines.select(*kept, "line", F.explode(F.sequence(F.lit(0), F.size("line") - 1)).alias("place"))
    return places.select(*kept, "place", *(F.get("line", F.col("place") + n).alias(f"w{n}") for n in range(RUN)))


def _with_enough_runs(docs: DataFrame, questions: DataFrame, lengths: Sequence[int], share: float, at_most: int) -> DataFrame:
    """The documents that hold ``share`` of a question's runs, at whatever places: no others can have a leak."""
    following = [f"w{n}" for n in range(RUN)]
    n_runs = F.greatest(F.size(phrase_starts(F.col("asked"))) - RUN + 1, F.lit(1))
    # A question of fewer words is one run. Nulls don't count in a hash.
    asked = (_next_words(questions.select(F.xxhash64("asked").alias("question"), n_runs.alias("n_runs"), F.array_join("asked", " ").alias("text")),
                         "question", "n_runs")
             .where(F.col(following[-1]).isNotNull() | (F.col("place") == 0)).where(F.concat_ws("", *following).rlike("[^AN]"))
             .select("question", "n_runs", "place", F.xxhash64(*following).alias("run")))
    if asked.count() <= at_most:
        asked = F.broadcast(asked)
    hashes = [F.xxhash64(*following[:n]) for n in lengths]
    held = (_next_words(docs, "doc_id", "text_hash")
            .select("doc_id", "text_hash", (F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]).alias("run"))
            .join(asked, "run").groupBy("doc_id", "text_hash", "question", "n_runs").agg(F.countDistinct("place").alias("n"))
            .where(F.col("n") / F.col("n_runs") >= share).select("doc_id", "text_hash").distinct())
    held = stored(held, "ids-with-enough-runs").alias("h")
    found = docs.alias("d").join(held, F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))
                                 & (F.col("d.text_hash") == F.col("h.text_hash")), "left_semi")
    # Stored, as Spark would otherwise look for runs in all texts before it joins.
    return stored(found, "documents-with-enough-runs")


def _with_hits(docs: DataFrame, wanted: DataFrame, lengths: Sequence[int], at_most: int) -> DataFrame:
    """Documents that hold any wanted run, with their words and the runs found."""
    docs = docs.withColumn("words", words(F.col("text")))
    if wanted.count() <= at_most:
        known = ",".join(str(r.run) for r in wanted.collect()) or "NULL"
        return (docs.withColumn("runs", runs(F.col("words"), lengths))
                .withColumn("hits", F.expr(f"filter(runs, r -> r.run IN ({known}))"))
                .where(F.size("hits") > 0).select("doc_id", "text_hash", "words", "hits"))
    hits = (docs.select("doc_id", "text_hash", F.explode(runs(F.col("words"), lengths)).alias("hit"))
            .join(wanted, F.col("hit.run") == F.col("run"), "left_semi")
            .groupBy("doc_id", "text_hash").agg(F.collect_set("hit").alias("hits")))
    return (docs.alias("d").join(hits.alias("h"), F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))
                                 & (F.col("d.text_hash") == F.col("h.text_hash")))
            .select("d.doc_id", "d.text_hash", "words", "hits"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, at_most: int = 100_000) -> DataFrame:
    """Pairs of a document and a question of which one place holds ``share`` of the runs or more.

    ``text_hash`` is the XXH64 of the text, which tells rows with equal ids apart. Questions
    of fewer than five words are looked for whole. Up to ``at_most`` runs of the benchmark
    are looked up in place; more are joined by a shuffle.
    """
    questions = benchmark.select("item_id", words(F.coalesce("text", F.lit(""))).alias("asked")).where(F.size("asked") > 0).distinct()
    length = F.least(F.size("asked"), F.lit(RUN))
    lengths = sorted({RUN} | {r.n for r in questions.select(length.alias("n")).distinct().collect()})
    literal = F.col("r.length") > 0
    run_phrases = F.when(~literal, F.slice("phrases", F.col("r.place") + 1, RUN))
    n_phrase_runs = F.greatest(F.size("phrases") - RUN + 1, F.lit(1))
    asked = (questions.select("item_id", "asked", phrases(F.col("asked")).alias("phrases"), F.explode(runs(F.col("asked"), lengths)).alias("r"))
             .where(F.col("r.length").isin(0, length))
             .select("item_id", F.greatest(F.size("asked") - RUN + 1, F.lit(1)).alias("n_runs"), n_phrase_runs.alias("n_phrase_runs"), "r.run",
                     F.when(literal, F.col("r.place")).otherwise(F.get("phrases", F.col("r.place"))["place"]).alias("place"),
                     F.slice("phrases", F.lit(1), n_phrase_runs)["place"].alias("starts"),
                     literal.alias("literal"), run_phrases.alias("asked"))
             .withColumn("n_plain", F.when(~F.col("literal"), F.size(F.filter("asked", lambda p: ~p["slot"]))))
             # Places inside a number or name have no run with placeholders.
             .withColumn("begins", F.array_contains("starts", F.col("place"))).drop("starts")
             # Placeholders alone say nothing: tables and headlines are full of such runs.
             .where(F.col("literal") | (F.col("n_plain") > 0)))
    rows = texts(docs).withColumn("text_hash", F.xxhash64("text"))
    rows = _with_enough_runs(rows, questions, lengths, share, at_most)
    held = _with_hits(rows, asked.select("run").distinct(), lengths, at_most)
    held = held.withColumn("phrases", phrases(F.col("words")))
    # For each placeholder of a run, the question's number or name and the one in its place.
    slots = F.coalesce(F.transform(F.filter(F.transform("asked", lambda p, n: F.struct(
        p.alias("asked"), F.get("phrases", F.col("hit.place") + n).alias("held"))), lambda s: s["asked"]["slot"]),
        lambda s: F.struct(s["asked"]["text"].alias("asked"), s["held"]["text"].alias("held"))),
        F.array().cast("array<struct<asked: string, held: string>>"))
    begin = F.when(F.col("literal"), F.col("hit.place")).otherwise(F.get("phrases", F.col("hit.place"))["place"])
    key = ["doc_id", "text_hash", "item_id", "n_runs", "n_phrase_runs"]
    aligned = (held.withColumn("hit", F.explode("hits")).join(asked, F.col("hit.run") == F.col("run"))
               .select(*key, "place", "literal", "begins", "n_plain", (begin - F.col("place")).alias("shift"), slots.alias("slots"))
               .groupBy(*key, "shift").agg(F.collect_set(F.when(F.col("begins"), F.col("place"))).alias("found"), F.collect_set("slots").alias("slots"),
                                           F.collect_set(F.when(F.col("literal"), F.col("place"))).alias("literal"),
                                           F.max("n_plain").alias("n_plain")))
    # Words left out or put in shift a part of the question, so each place takes in its neighbours.
    places = (aligned.withColumn("near", F.explode(F.sequence(F.col("shift") - RUN, F.col("shift") + RUN)))
              .groupBy(*key, "near").agg(F.max("n_plain").alias("n_plain"), *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("found", "literal", "slots")))
              .withColumn("pairs", F.array_distinct(F.flatten("slots"))))

    def distinct(side: str) -> Column:
        return F.size(F.array_distinct(F.transform("pairs", lambda p: p[side])))

    # One plain word among placeholders is too little, unless a run with more stands beside it.
    agree = (F.col("n_plain") >= 2) & (F.size("pairs") == distinct("asked")) & (F.size("pairs") == distinct("held"))
    same = ~F.exists("pairs", lambda p: p["asked"] != p["held"])
    as_is, alike = F.size("literal") / F.col("n_runs"), F.size("found") / F.col("n_phrase_runs")
    return (places.where((as_is >= share) | ((alike >= share) & agree))
            .groupBy("doc_id", "text_hash", "item_id")
            .agg(F.max(F.struct(F.greatest(as_is, alike).alias("share"), same.alias("same"))).alias("best"))
            .select("doc_id", "text_hash", "item_id", "best.share", (~F.col("best.same")).alias("changed")))
