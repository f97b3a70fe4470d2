"""Search, spelling variants and repeated lines against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import lexical_search
from millrace.llm.lexical_search import search
from millrace.llm.line_dedup import kept_digests, line_bitmaps, unpacked
from millrace.llm.spelling_variants import spelling_variants
from tests.llm.conftest import ODD

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def table(spark, rows, parts=3):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)


# -- search ----------------------------------------------------------------------------

def ranked(docs, items, k=50):
    """All scores, one by one. Rows without an id come first among equal scores."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(i, Counter(split.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, n_all = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in counts:
            length = 50 + 50 * sum(c.values()) * n_docs // n_all
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * length))
                for t in set(split.findall((text or "").translate(LOWER))) if t in c), i is not None, i or 0, i))
        out += [(item, n + 1, s[3], -s[0]) for n, s in enumerate(sorted(scores)[:k]) if s[0]]
    return sorted(out, key=repr)


def test_search_ranks_like_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "HELD", 3000)  # every task makes several indexes
    draw = random.Random(5)
    vocabulary = [f"w{n}" for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    rows = [(n // 2 if n % 50 == 0 else n, " ".join(draw.choices(vocabulary, weights, k=draw.randint(1, 60))))
            for n in range(1500)] + ODD
    rows += [(5000 + n, "w7 w9, w200!") for n in range(70)]  # more equal scores than are returned
    items = [(n, " ".join(draw.choices(vocabulary, k=8))) for n in range(20)]
    items += [(20, "W7 w9"), (20, "w200"), (21, None), (22, "unheard"), (None, "Straße one"), (20, "w200"), (23, "é")]
    docs = table(spark, rows)
    found = search(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == ranked(rows, items)


NONE = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def test_search_stops_before_the_lists_end(monkeypatch):
    ids = np.arange(10_000)
    impacts = np.tile(np.arange(10_000, 0, -1), 2)
    lists = lexical_search.ImpactLists(ids, np.tile(ids, 2), np.repeat([0, 1], 10_000), impacts, 2)
    looked, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda a: looked.append(len(a)) or unique(a))
    scores, found = lists.search([0, 1], 5, NONE)
    assert list(found) == [0, 1, 2, 3, 4] and scores[0] == 20_000 and sum(looked) < 1000


def test_search_stops_only_below_the_last_score(monkeypatch):
    monkeypatch.setattr(lexical_search, "READ", 1)
    draw = np.random.default_rng(1)
    for _ in range(50):
        held = draw.random((4, 60)) < 0.5
        impacts = draw.integers(1, 4, (4, 60)) * held  # many equal scores
        codes, documents = np.nonzero(held)
        lists = lexical_search.ImpactLists(np.arange(60), documents, codes, impacts[held], 4)
        scores = impacts.sum(0)
        best = sorted((-s, n) for n, s in enumerate(scores) if s)[:7]
        for _ in range(2):  # a search leaves no marks behind
            found = lists.search([0, 1, 2, 3], 7, NONE)
            assert [(-s, n) for s, n in zip(*found, strict=True)] == best


def test_large_query_sets_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 20)
    docs = table(spark, [(1, "a b"), (2, "b c"), (3, "c d d")])
    items = [(n, t) for n, t in enumerate(["a b c", "b", "c d", "a d", "x", "d d d d d"])]
    found = search(docs, spark.createDataFrame(items, "item_id long, text string"), k=2)
    assert sorted(map(tuple, found.collect()), key=repr) == ranked([(1, "a b"), (2, "b c"), (3, "c d d")], items, 2)


# -- spelling variants --------------------------------------------------------------------

def variants(texts):
    counts = Counter(re.findall("[a-zà-ÿÀ-ÿ]+", "\n".join(t or "" for t in texts).translate(LOWER)))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = defaultdict(set)
    for a in words:
        for b in words:
            if len(a) == len(b):
                close = sum(x != y for x, y in zip(a, b, strict=True)) == 1
            else:
                short, long = sorted((a, b), key=len)
                close = any(long[:n] + long[n + 1:] == short for n in range(len(long)))
            if close:
                near[a].add(b)
    forms = {}
    for w, n in words.items():
        best = min(near[w], key=lambda b: (-words[b], b), default=None)
        if best and words[best] >= 5 * n:
            forms[w] = best
    out = set()
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n, len(near[w]), words.get(forms.get(w))))
    return out


def test_variants_match_a_comparison_of_all_pairs(spark, odd):
    draw = random.Random(3)
    texts = [t for _, t in ODD]
    # Few letters give many near words, also with repeated letters at the edges of a window.
    words = ["".join(draw.choices("aabé", k=draw.randint(6, 8))) for _ in range(400)]
    texts += [" ".join([w.upper() if w.isascii() else w] * draw.choice([1, 4, 5, 25, 130])) for w in words]
    # A chain of forms, a word far longer than any window, and one that occurs too seldom.
    long = "abcdefghij" * 30
    texts += ["necessary " * 625, "neccessary " * 125, "neccesssary " * 25, "neccesssarry " * 5, "seldom " * 4,
              f"{long} " * 50, f"{long[:150]}{long[151:]}_{long}z " * 5]
    docs = table(spark, [*enumerate(texts)])
    found = spelling_variants(docs).collect()
    assert len(found) == len({r.word for r in found})
    expected = variants(texts)
    assert {tuple(r) for r in found} == expected
    assert ("neccesssarry", "neccesssary", "necessary", 5, 1, 25) in expected
    assert spelling_variants(odd).count() == len(variants([t for _, t in ODD]))


# -- repeated lines ------------------------------------------------------------------------

def kept_lines(rows):
    """Per row its number of lines and the lines that stay; a missing id counts as the least."""
    keys = {}

    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    def order(i):
        return -math.inf if i is None else i

    for i, t in rows:
        for line in (t or "").split("\n"):
            keys[key(line)] = min(keys.get(key(line), math.inf), order(i))
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or keys[key(x)] == order(i)]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=repr)


LINES = [
    (1, "Shared heading\nfirst\nfirst\n  A line of text \r\n"), (2, "a LINE of text\nshort\n\tshared heading"),
    (3, "straße ÄÖÜ"), (4, "straße äöü"), (5, "STRASSE ÄÖÜ\nstraße ÄÖÜ"), (6, "éééééééééé"), (7, "éééééééééé\nééééééééé"),
    (8, "ééééééééé"), (9, "twice in a line\ntwice in a line"), (10, "twice in a line\n\ntwice in a line\n"),
    (None, "Shared heading\nno id"), (None, "Shared heading\nother"), (2, "another row of id 2\nshared heading"),
    (11, "\x1cunit separators stay\x1c"), (12, "unit separators stay"), *ODD,
]


@pytest.mark.parametrize("ranges", ["1", "40"])
def test_repeated_lines_go_from_all_but_the_first_document(spark, ranges):
    # One line is in a third of all documents; many ranges cut through its copies.
    hot = [(100 + n, f"the line that everyone has\nown line number {n % 170}\n{n}") for n in range(300)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sorted(map(tuple, kept_digests(table(spark, LINES + hot)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == kept_lines(LINES + hot)


def test_bitmaps_are_small_and_say_which_lines_stay(spark):
    text = "\n".join(f"line number {n}" for n in range(5000))
    rows = line_bitmaps(table(spark, [(1, "line number 7"), (2, text), (3, "x")])).orderBy("id").collect()
    assert [r.n_lines for r in rows] == [1, 5000, 1] and len(rows[1]["keep"]) < 100
    assert list(np.flatnonzero(~unpacked(rows[1]["keep"], 5000))) == [7]


def test_empty_tables_and_other_columns(spark, odd):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(empty, items).count() == 0 and search(odd, items.limit(0)).count() == 0
    assert spelling_variants(empty).count() == 0 and kept_digests(empty).count() == 0
    # ``odd`` has further columns, some named like those of the results.
    assert sorted(map(tuple, kept_digests(odd).collect()), key=repr) == kept_lines(ODD)
    assert {tuple(r) for r in search(odd, items.withColumn("id", F.lit(9))).collect()} == set(ranked(ODD, [(1, "one")]))
