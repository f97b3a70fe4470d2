"""Property checks against brute force on small random inputs (few examples: each runs Spark jobs)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.operators import storage
from millrace.operators.ranking import global_rank

NAMES = st.sampled_from(["a.csv", "A.csv", "b.json", "c", "d e.parquet"])
LISTING = st.lists(st.tuples(st.sampled_from(["local", "remote"]), st.sampled_from(["raw", "logs"]), NAMES,
                             st.one_of(st.none(), st.integers(0, 3))), max_size=25)


@settings(max_examples=12, deadline=None)
@given(LISTING)
def test_reconcile_matches_brute_force(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    unique = {(side, c, n): size for side, c, n, size in rows}  # a side lists a file once
    listing = spark.createDataFrame([(s, c, n, size, ts) for (s, c, n), size in unique.items()],
                                    "side string, container string, name string, size_bytes bigint, "
                                    "modified_at timestamp")
    got = {(r.container, r.name): r.status for r in storage.reconcile(listing).collect()}
    expected = {}
    for c, n in {(c, n) for _, c, n in unique}:
        loc, rem = ("local", c, n) in unique, ("remote", c, n) in unique
        if loc and rem:
            a, b = unique[("local", c, n)], unique[("remote", c, n)]
            expected[(c, n)] = "MATCH" if a is not None and a == b else "DIFFER"
        else:
            expected[(c, n)] = "LOCAL ONLY" if loc else "REMOTE ONLY"
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 3)), max_size=60),
       st.integers(1, 5))
def test_global_rank_is_a_stable_total_order(spark, rows, parts):
    df = spark.createDataFrame([(i, v, w) for i, (v, w) in enumerate(rows)], "id bigint, v bigint, w bigint")
    ranked = global_rank(df, [F.desc_nulls_last("v"), F.asc("w"), F.asc("id")], num_partitions=parts).collect()
    expected = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, -(rows[i][0] or 0), rows[i][1], i))
    assert [r.id for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(rows) + 1))
