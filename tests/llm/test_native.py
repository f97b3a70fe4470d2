"""Shards, licence notices and fingerprints against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from millrace.llm.fingerprints import fingerprints
from millrace.llm.license_scan import scan_licenses
from millrace.llm.sharding import assign_shards, draw_shard, layout
from tests.llm.conftest import ODD


def test_a_new_region_takes_rows_only_into_itself(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("ab").alias("text"))
    rows = assign_shards(docs, layout(16), layout(17)).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    moved = sum(r.grown_shard == 16 for r in rows)
    assert 0.8 < moved * 17 / len(rows) < 1.2
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.2 * min(sizes.values())
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_heavier_shards_move_rows_only_within_their_rack(spark):
    before = [(0, 0, 0, 1.0), (0, 0, 1, 1.0), (0, 1, 2, 2.0), (1, 2, 3, 4.0)]
    after = [(0, 0, 0, 0.5), (0, 0, 1, 1.5), *before[2:]]
    rows = spark.range(5000).select(draw_shard(F.col("id"), before), draw_shard(F.col("id"), after)).collect()
    assert {(a, b) for a, b in rows if a != b} == {(0, 1)}


def test_shards_of_odd_rows(odd):
    rows = assign_shards(odd, layout(16), layout(17)).collect()
    expected = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in ODD]
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in rows) == sorted((i or -1, *x) for i, *x in expected)


def test_license_places_match_a_plain_search(spark, odd):
    # Made up for the test: notices with other separators, repeats and near misses.
    texts = ["Released under the MIT License.", "x UNDER-the-mit/license under the mit license", "",
             "Apache License, Version 2.0; CC BY-NC 4.0 and cc  by\nnc", "under the mitlicense apache license 2", None,
             "é under the MIT\x00License ß", "GNU General Public License, version 3", "...", "Mozilla Public License",
             "Permission is hereby granted, free of charge, to any person obtaining a copy"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").unionByName(
        odd.select((F.col("doc_id") + 100).alias("doc_id"), "text"))
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    given = {(r.doc_id, r.text) for r in docs.collect()}
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(texts) + len(ODD)
    for r in rows:
        text = next(t for i, t in given if i == r.doc_id) or ""
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        found = [(n, label) for phrase, label in phrases.items() for n in range(len(words))
                 if words[n:n + len(phrase.split())] == phrase.split()]
        places = [n for n, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found}))), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[7].labels, by_id[9].labels, by_id[10].labels) == ("gpl-3", "mpl-2", "mit")
    assert 0.5 < by_id[9].score < 1 and by_id[10].score == 1


def test_notices_repeated_in_one_text(spark):
    """Joined source files hold a notice in each; the time must not grow with its square."""
    full = "Permission is hereby granted, free of charge, to any person obtaining a copy. "
    part = "Permission is hereby granted, free of charge, to any person. "
    docs = spark.createDataFrame([(1, "Released under the MIT License. " * 100_000), (2, part * 3 + full), (3, part * 4)], "doc_id long, text string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word) == (100_000, 1, 499_996)
    assert (rows[2].labels, rows[2].score, rows[3].labels) == ("mit", 1, "mit") and 0.7 < rows[3].score < 1


def test_standard_license_notices(spark):
    notices = {
        "the GNU General Public License as published by the Free Software Foundation, either version 3 of": "gpl-3",
        "the GNU General Public License as published by the Free Software Foundation; version 2.": "gpl-2",
        "the GNU Lesser General Public License": "lgpl", "GNU Affero General Public License v3": "agpl",
        "CC0 1.0 Universal": "cc0", "CC BY 4.0": "cc-by", "Creative Commons Attribution 4.0 International License": "cc-by",
        "Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc", "a general public notice": ""}
    docs = spark.createDataFrame([*enumerate(notices)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == dict(enumerate(notices.values()))


def test_fingerprints_follow_the_edits(spark, odd):
    words = [f"w{n * n % 911}" for n in range(900)]
    texts = [" ".join(words[n * 90:(n + 4) * 90]) for n in range(6)]
    docs = spark.createDataFrame([*enumerate(texts), (20, texts[0])], "doc_id long, text string").unionByName(
        odd.select((F.col("doc_id") + 100).alias("doc_id"), "text"))
    ordered = [(r.doc_id, r.text or "") for r in docs.orderBy(F.col("doc_id").asc_nulls_first(), "text").collect()]
    rows = {}
    for r in fingerprints(docs).collect():
        rows.setdefault(r.doc_id, r)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 and r.fingerprint and r.edited_fingerprint
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        if doc_id != 108:  # two equal rows, of which only one is followed by another text
            cut = len(text) // 4
            edited = text[:len(text) - cut] + following[:cut]
            assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert rows[doc_id].n_chars == len(text)
    assert rows[0].fingerprint == rows[20].fingerprint != rows[1].fingerprint
    assert all(0.4 < rows[n].near_edited < 0.8 for n in range(5))
    assert 0.4 < rows[0].near_next < 0.8 and rows[5].near_next < 0.3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert assign_shards(docs, layout(16), layout(17)).count() == 0
    assert scan_licenses(docs).count() == 0
    assert fingerprints(docs).count() == 0
