"""Readers, streams and builds take every row, also of inputs that are old or were replaced."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace.functions import money_sum, parse_iso_date
from millrace.plans import weather
from millrace.streaming.files import ingest_new_files


def test_a_stream_loads_files_a_year_older_than_the_newest(spark, scratch):
    landing = f"{scratch}/landing"
    for n, age in enumerate((0, 365)):
        spark.createDataFrame([(n,)], "n int").coalesce(1).write.mode("append").parquet(landing)
        for name in os.listdir(landing):
            if name.startswith("part-") and name not in seen_names(scratch):
                then = os.path.getmtime(f"{landing}/{name}") - age * 86_400
                os.utime(f"{landing}/{name}", (then, then))
                with open(f"{scratch}/seen", "a") as file:
                    file.write(name + "\n")
        ingest_new_files(spark, landing, "n int", f"{scratch}/out", f"{scratch}/check")
    assert sorted(r.n for r in spark.read.parquet(f"{scratch}/out").collect()) == [0, 1]


def seen_names(folder: str) -> list[str]:
    path = f"{folder}/seen"
    return open(path).read().split() if os.path.exists(path) else []


def test_money_sums_have_no_upper_limit(spark):
    rows = spark.range(4).select(F.lit(9e12).alias("x")).union(spark.range(1).select(F.lit(0.25)))
    assert rows.agg(money_sum(F.col("x")).alias("s")).first().s == 36_000_000_000_000.25


def test_a_date_with_a_line_break_is_none(spark):
    rows = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",)], "d string")
    assert [r.d is None for r in rows.select(parse_iso_date(F.col("d")).alias("d")).collect()] == [False, True]


def test_each_weather_build_carries_its_own_time(spark, data_dir):
    times = [weather.build_weather_daily(spark, f"{data_dir}/sf0.001").agg(F.max("updated_at")).first()[0] for _ in range(2)]
    assert times[0] < times[1]
