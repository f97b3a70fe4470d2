"""Quality, language-model scores, benchmark leaks, near-duplicates and the pipeline."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import millrace.llm.decontamination as decontamination
import millrace.llm.near_duplicates as near
from millrace.llm.components import components
from millrace.llm.decontamination import find_leaks
from millrace.llm.near_duplicates import SIZE, likeness, near_duplicates, signatures, sketches, weighted_runs
from millrace.llm.quality_model import quality, train
from tests.llm.conftest import ODD

SYLLABLES = ("ka", "lo", "mi", "ren", "tos", "va", "shi", "dor", "el", "un")


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of runs of five words."""
    a, b = (Counter(tuple(w[n:n + 5]) for n in range(max(len(w) - 4, 1))) for w in (a.lower().split(), b.lower().split()))
    return (a & b).total() / (a | b).total()


def test_signatures_agree_as_often_as_texts_are_similar():
    rng = random.Random(1)
    words = prose(rng, 400)
    texts = [" ".join(w) for w in (words, words[:350] + prose(rng, 50), words[:200] + prose(rng, 200), words[:3], [])]
    texts.append(texts[0] + " " + texts[0])
    signed = signatures(*weighted_runs(pa.array(texts)))
    assert (signed != 0).all()
    for n, text in enumerate(texts):
        assert abs((signed[0] == signed[n]).mean() - similarity(texts[0], text)) < 4 * 0.5 / math.sqrt(SIZE)


def least_linked(rows: list[tuple[int, str]]) -> dict[int, int]:
    """The least id that each text is linked with, by comparing all with all."""
    parent = {i: i for i, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in rows:
        for j, b in rows:
            if i < j and similarity(a, b) >= 0.8:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i, _ in rows}


def test_near_duplicates_match_all_pairs(spark, odd):
    rng, rows = random.Random(2), []
    for group in range(12):
        words = prose(rng, rng.choice([30, 120, 400]))
        for copy in range(rng.randint(1, 9)):
            changed = list(words)
            for _ in range(copy % 3 * len(words) // 150):
                changed[rng.randrange(len(words))] = "changed"
            rows.append((group * 100 + copy, " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == least_linked(rows)
    classes = near_duplicates(odd).collect()
    assert len(classes) == len(ODD)
    assert {r.doc_id: r.class_id for r in classes if r.doc_id in (1, 2, 5, 6, 8)} == {1: 1, 2: 1, 5: 5, 6: 5, 8: 8}


def test_large_group_of_scattered_copies(spark, monkeypatch):
    """Copies of one text, many of them not similar enough to most others, met in blocks of 40."""
    monkeypatch.setattr(near, "BLOCK", 40)
    rng, rows = random.Random(3), []
    words = prose(rng, 150)
    for copy in range(160):
        changed = list(words)
        for _ in range(rng.randint(0, 4)):
            changed[rng.randrange(len(words))] = f"changed{copy}"
        rows.append((copy, " ".join(changed)))
    expected = least_linked(rows)
    assert len(set(expected.values())) > 5
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == expected


def test_links_behind_rejected_ones(spark):
    """Copies whose similarities lie so close to the limit that estimates rank many wrong pairs first."""
    rng, rows = random.Random(6), []
    words = prose(rng, 600)
    for copy in range(120):
        changed = list(words)
        for _ in range(rng.randint(7, 9)):
            changed[rng.randrange(600)] = f"changed{copy}"
        rows.append((copy, " ".join(changed)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == least_linked(rows)


def test_rejected_pairs_are_not_kept(monkeypatch, spark):
    """A block gives fewer links than components, and a large component isn't copied to all its blocks."""
    rng = random.Random(8)
    one, other = prose(rng, 200), prose(rng, 200)
    texts = [" ".join([*words[:-1], f"end{n}"]) for n in range(30) for words in (one, other)]
    runs, counts = weighted_runs(pa.array(texts))
    found = near.joining(np.arange(60), sketches(runs, counts), runs, counts, 0.8)
    assert len(found) == 58 and all(a % 2 == b % 2 for a, b in found)
    monkeypatch.setattr(near, "BLOCK", 50)
    members = spark.range(1000).select(F.lit(1).cast("long").alias("band"), F.col("id").alias("node"),
                                       F.least("id", F.lit(4)).alias("component"), F.lit(9).alias("size"))
    dealt = near.dealt_apart(members)
    assert dealt.count() < 1100
    sides = [dealt.select("first", "second", F.col("node").alias(n)) for n in "ab"]
    met = sides[0].join(sides[1], ["first", "second"]).where("a < 4 and a < b").select("a", "b").distinct()
    assert met.count() == 999 + 998 + 997 + 996


def test_sketches_tell_how_similar_texts_are():
    rng = random.Random(4)
    for size in (3, 170, 1700, 20_000):
        words = prose(rng, size)
        texts = [" ".join(words + prose(rng, size * n // 40)) for n in range(12)]
        sketched = sketches(*weighted_runs(pa.array(texts)))
        for text, like in zip(texts, likeness(sketched[0], sketched), strict=True):
            assert abs(like - similarity(texts[0], text)) < near.MARGIN


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (300, 299)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == ({n: 0 for n in range(41)} | {n: 100 for n in range(100, 160)} | {299: 299, 300: 299})


def test_leaks_with_other_numbers_and_names(spark, odd):
    rng = random.Random(3)

    def around(text):
        return " ".join([*prose(rng, 40), text, *prose(rng, 40)])

    # Made up for the test: a question, and documents that hold it changed in several ways.
    asked = ("A train leaves Oslo at 9 and travels 120 km to Bergen at an even speed; if Bergen is reached at 12, "
             "how fast does the train from Oslo go and when would it arrive with half that speed")
    same, other = around(asked), around(asked.replace("Oslo", "Lyon").replace("Bergen", "Nice").replace("120 km", "300 miles"))
    mixed = other.replace("Lyon", "Rome", 1)
    part = around(" ".join(asked.split()[:14]))
    short = around(asked.replace("an even", "even"))
    docs = spark.createDataFrame([*enumerate([same, other, mixed, part, short, around("")])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, asked), (2, "too short"), (3, None), (4, " ".join(prose(rng, 30)))],
                                      "item_id long, text string")
    for at_most in (10_000, 0):
        found = {(r.doc_id, r.item_id): r.changed for r in find_leaks(docs, benchmark, at_most=at_most).collect()}
        assert found == {(0, 1): False, (1, 1): True, (4, 1): False}
    assert find_leaks(odd, benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_at_any_place_and_of_any_length(spark):
    # Made up for the test: questions, and documents that hold them.
    asked = ("A train leaves Oslo at 9 and travels 120 km to Bergen at an even speed; if Bergen is reached at 12, "
             "how fast does the train from Oslo go and when would it arrive with half that speed")
    other = asked.replace("Bergen", "Nice").replace("120 km", "300 miles").replace("Oslo", "Lyon")
    broken = other.replace("Lyon", "Rome", 1)
    filler = " ".join(prose(random.Random(5), 40))
    texts = [f"{other} {filler} {broken}", broken, asked.replace("Oslo", "Lyon", 1), asked.lower(),
             f"{filler} What is 12 + 7 - 3 {filler}", "What is 12 + 8 - 3", f"{filler} Name the largest moon", "the largest moon"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, asked), (2, "What is 12 + 7 - 3"), (3, "Name the largest moon?"), (4, "WHO WON THE CUP IN 1998")],
                                      "item_id long, text string")
    for at_most in (10_000, 0):
        found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark, at_most=at_most).collect()}
        assert found == {(0, 1), (2, 1), (3, 1), (4, 2), (6, 3)}


def test_leaks_with_numbers_and_names_of_several_words(spark):
    # Made up for the test: a question, the same with other values, with inconsistent ones, and another question.
    asked = ("A shop in New York sells 1,200 apples at 3.50 dollars each and pays 2.25 dollars for every apple, so "
             "how much does the shop in New York earn once all 1,200 apples have found a buyer")

    def changed(city, number, price, cost):
        return asked.replace("New York", city).replace("1,200", number).replace("3.50", price).replace("2.25", cost)

    texts = [changed("New York", "4,300", "4.75", "1.15"), changed("New York", "950", "4", "3"), changed("Oslo", "950", "4.10", "3"),
             changed("Oslo", "950", "4", "3").replace("950", "12,000", 1), asked.lower(),
             "A shop in New York sells 1,200 pears and buys them from a farm that lies 3.50 miles out of town"]
    docs = spark.createDataFrame([*enumerate(f"so it was said {t} and that was all" for t in texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    for at_most in (10_000, 0):
        assert {r.doc_id for r in find_leaks(docs, benchmark, at_most=at_most).collect()} == {0, 1, 2, 4}


def test_only_documents_with_most_runs_of_a_question_are_taken_apart(spark, monkeypatch):
    # Made up for the test: a question, the same with other values, a part of it, and long texts without it.
    asked = "A train leaves Oslo at 9 and travels 120 km to Bergen at an even speed before it turns back"
    other = asked.replace("Oslo", "New York").replace("120 km", "1,300 miles")
    part = " ".join(asked.split()[:6])
    texts = [asked, asked.lower(), f"so {other} again", part, "NAMES " * 30_000, "7 " * 30_000, " ".join(prose(random.Random(6), 3000)), "", None]
    docs = spark.createDataFrame([*enumerate(texts), (None, asked)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, asked), (2, "Who is it")], "item_id long, text string")
    with_hits, taken = decontamination._with_hits, []

    def watched(docs, *rest):
        taken.append({r.doc_id for r in docs.collect()})
        return with_hits(docs, *rest)

    monkeypatch.setattr(decontamination, "_with_hits", watched)
    for at_most in (10_000, 0):
        assert {r.doc_id for r in find_leaks(docs, benchmark, at_most=at_most).collect()} == {0, 1, 2, None}
    assert taken == [{0, 1, 2, None}] * 2


@pytest.fixture(scope="module")
def rated(spark):
    """Made up for the test: prose, and the same kind of words broken by symbols or shouted."""
    rng, rows = random.Random(4), []
    for n in range(600):
        words, good = prose(rng, rng.randint(20, 200)), n % 4 > 0
        rows.append((n, " ".join(words) if good else " ".join(w.upper() + "!!" if n % 8 else w + "$$" for w in words), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_of_held_out_documents(rated, odd):
    model = train(rated.select("doc_id", "text"), rated.where("doc_id % 3 > 0").select("doc_id", "quality"))
    rows = rated.where("doc_id % 3 = 0").select("quality", quality(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.97
    assert all(0 <= r.s <= 1 for r in odd.select(quality(model, F.col("text")).alias("s")).collect())


def test_quality_without_labels(odd, rated):
    model = train(odd, rated.select("doc_id", "quality").limit(0))
    assert {r.s for r in odd.select(quality(model, F.col("text")).alias("s")).collect()} == {0.5}


def test_pipeline_keeps_clean_documents_once(spark, rated, odd, scratch):
    rng = random.Random(6)
    question = " ".join(prose(rng, 30))
    extra = [(5000, rated.first().text), (5001, " ".join([*prose(rng, 50), question])), (5002, None)]
    docs = rated.select("doc_id", "text").union(spark.createDataFrame(
        [*extra, (5003, " ".join(prose(rng, 90))), (5003, " ".join(prose(rng, 90)))], "doc_id long, text string"))
    docs.withColumn("_x", F.lit(1)).write.parquet(f"{scratch}/documents.parquet")
    rated.select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    ids = Counter(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect())
    good = {r.doc_id for r in rated.where("quality = 1").collect()}
    kept = set(ids) - {5000, 5001, 5002, 5003}
    assert len(kept ^ good) < 12
    assert 5001 not in ids and ids[5003] == 2 and max(ids[i] for i in kept) == 1


def test_stages_keep_all_columns_and_rows_without_an_id(spark):
    rows = [(None, "a text of its own", 1, "x"), (-1, "a text of its own", 2, "y"), (-1, "another text", 3, "z"), (None, "third", 4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, _node string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["_id"] for r in kept.collect()} in ({2, 3, 4}, {1, 3, 4})
