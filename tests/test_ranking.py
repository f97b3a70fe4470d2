"""Distributed ranking against a brute-force ranking, with ties, NULLs and a hot value."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from millrace.operators.ranking import global_rank, top_k, top_k_per_group


def test_global_rank_matches_sorted_positions(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1.5, 2.0, 2.0, 3.25]) if i % 3 else 9.0, f"n{rnd.randint(0, 5)}")
            for i in range(3000)]  # a third of the rows share one value
    df = spark.createDataFrame(rows, "id bigint, v double, name string")
    order = [F.desc_nulls_last("v"), F.asc("name"), F.asc("id")]
    ranked = global_rank(df, order, num_partitions=7).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2], r[0]))
    by_id = {r.id: r["rank"] for r in ranked}
    assert [by_id[r[0]] for r in expected] == list(range(1, len(rows) + 1))


def test_global_rank_of_full_ties_is_consecutive(spark):
    df = spark.createDataFrame([(1, "a")] * 50 + [(2, "b")] * 30, "k bigint, v string")
    ranked = global_rank(df, [F.asc("k")], num_partitions=4).collect()
    assert sorted(r["rank"] for r in ranked if r.k == 1) == list(range(1, 51))
    assert sorted(r["rank"] for r in ranked if r.k == 2) == list(range(51, 81))


def test_global_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert global_rank(df, [F.asc("k")]).count() == 0


def test_top_k(spark):
    df = spark.createDataFrame([(i, float(i % 17)) for i in range(500)], "id bigint, v double")
    out = [tuple(r) for r in top_k(df, [F.desc("v"), F.asc("id")], 5).select("rank", "id").collect()]
    assert out == [(1, 16), (2, 33), (3, 50), (4, 67), (5, 84)]


def test_top_k_per_group_with_a_hot_group(spark):
    rows = [(0 if i % 2 else i % 5, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g bigint, v bigint")
    out = top_k_per_group(df, ["g"], [F.asc("v")], 3).collect()
    got = sorted((r.g, r["rank"], r.v) for r in out)
    expected = []
    for g in sorted({r[0] for r in rows}):
        vs = sorted(v for gg, v in rows if gg == g)[:3]
        expected += [(g, i + 1, v) for i, v in enumerate(vs)]
    assert got == expected
