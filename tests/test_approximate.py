"""Approximate aggregates checked against exact answers computed here."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from millrace.plans import commerce, transit


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_monthly_customer_estimates_are_within_five_percent(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    approx = {r.month: r for r in commerce.approx_monthly_customers(spark, root).collect()}
    stg = commerce.staged_orders(spark, root).where(F.col("order_date").isNotNull())
    exact = {r.month: r for r in stg.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines")).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for m in exact if abs(approx[m].customers - exact[m].customers) <= 0.05 * exact[m].customers)
    assert close >= 0.95 * len(exact)
    assert all(approx[m].order_lines == exact[m].lines for m in exact)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_delay_percentiles_are_within_one_percent_of_rank(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    out = {r.transport_mode: r for r in transit.approx_delay_percentiles(spark, root).collect()}
    mart = transit.departures_mart(spark, root).where(F.col("delay_minutes").isNotNull())
    by_mode = {}
    for r in mart.select(F.upper(F.trim("transport_mode")).alias("m"), "delay_minutes").collect():
        by_mode.setdefault(r.m, []).append(r.delay_minutes)
    assert set(out) == set(by_mode)
    for mode, values in by_mode.items():
        values.sort()
        n = len(values)
        assert out[mode].departures == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == out[mode][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (mode, col)
        assert out[mode].p50 <= out[mode].p90 <= out[mode].p99
