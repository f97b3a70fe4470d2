"""Boundary, NULL and rounding cases of the column functions and operators, on small
frames built here (including odd rows: NULLs, repeats, ragged arrays)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.functions import (
    comfort_zone,
    customer_segment,
    day_of_week,
    is_weekend,
    money_sum,
    parse_iso_date,
    precipitation_category,
    rain_band,
    round_half_away,
    temperature_category,
    wind_category,
)
from millrace.operators import commerce, quality, reports, storage, weather


def values(spark, expr, rows, ddl="x double"):
    df = spark.createDataFrame([(r,) for r in rows], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_segment_bands(spark):
    assert values(spark, customer_segment, [None, 1, 2, 5, 6, 0], "x bigint") == \
        ["No Orders", "New", "Regular", "Regular", "VIP", "VIP"]


def test_precipitation_bands(spark):
    assert values(spark, precipitation_category, [0.0, 0.1, 2.0, 2.1, 10.0, 10.1, None]) == [
        "dry", "light_precipitation", "light_precipitation", "moderate_precipitation",
        "moderate_precipitation", "heavy_precipitation", "dry"]


def test_temperature_bands(spark):
    assert values(spark, temperature_category, [-0.1, 0.0, 10.0, 20.0, 30.0, None]) == \
        ["freezing", "cold", "mild", "warm", "hot", "hot"]


def test_wind_bands(spark):
    assert values(spark, wind_category, [4.9, 5.0, 20.0, 40.0, 60.0, None]) == \
        ["calm", "light", "moderate", "strong", "very_strong", "very_strong"]


def test_comfort_zone_and_rain_band(spark):
    assert values(spark, comfort_zone, [29.9, 30.0, 70.0, None]) == ["Poor", "Moderate", "Good", "Poor"]
    assert values(spark, rain_band, [5.1, 5.0, 0.1, 0.0, None]) == ["heavy", "light", "light", "none", "none"]


def test_comfort_score(spark):
    df = spark.createDataFrame([(40.0, 0.0, 0.0), (0.0, 20.0, 0.0), (None, 1.0, 1.0)], "a double, p double, w double")
    out = [r[0] for r in df.select(weather.comfort_score(F.col("a"), F.col("p"), F.col("w"))).collect()]
    assert out == [110.0, -50.0, None]


def test_rounding_of_a_computed_midpoint(spark):
    df = spark.createDataFrame([(-15.0, 8.3)], "a double, b double")
    mid = (F.col("a") + F.col("b")) / 2.0
    row = df.select(round_half_away(mid, 1).alias("ours"), F.round(mid, 1).alias("plain")).first()
    assert row.ours == -3.4
    assert row.plain == -3.3  # why the library does not use F.round(x, 1)


def test_day_of_week_and_weekend(spark):
    rows = [dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 8), None]
    assert values(spark, day_of_week, rows, "x date") == [6, 0, 1, None]
    assert values(spark, is_weekend, rows, "x date") == [True, True, False, False]


def test_iso_dates(spark):
    rows = ["2024-01-05", "2024-02-30", "31/01/2024", "", None, "2024-1-5", "2024-01-05 10:00", "2024-02-29"]
    assert values(spark, parse_iso_date, rows, "x string") == [
        dt.date(2024, 1, 5), None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_money_sum_is_exact_and_order_free(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (None,)], "x double").repartition(3)
    assert df.agg(money_sum(F.col("x"))).first()[0] == 0.6


ORDERS_DDL = ("order_id bigint, customer_id bigint, order_date string, product_name string, "
              "quantity bigint, unit_price double, status string")
CUSTOMERS_DDL = "customer_id bigint, customer_name string, email string, city string, country string, created_at string"


def test_orders_summary_counts_ids_and_lines(spark):
    raw = spark.createDataFrame([
        (1, 10, "2024-01-01", "A", 1, 5.0, "completed"),
        (1, 10, "2024-01-01", "B", 2, 2.5, "completed"),      # second line of order 1
        (2, 10, "2024-01-03", "A", 1, 5.0, "Completed"),      # case matters
        (3, 10, None, "A", 1, 5.0, None),                     # NULL status and date
        (None, 11, "2024-01-02", "A", 1, 5.0, "pending"),     # only NULL order ids
    ], ORDERS_DDL)
    s = {r.customer_id: r for r in commerce.orders_summary(commerce.stage_orders(raw)).collect()}
    assert (s[10].total_orders, s[10].completed_orders, s[10].pending_orders) == (3, 2, 0)
    assert s[10].total_revenue == 10.0
    assert (s[10].first_order_date, s[10].last_order_date) == (dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    assert (s[11].total_orders, s[11].pending_orders, s[11].total_revenue) == (0, 1, 0.0)


def test_customer_mart_joins_and_segments(spark):
    # Customers, e-mails and orders below are made up for the test.
    raw_orders = spark.createDataFrame([
        (1, 10, "2024-01-01", "A", 1, 5.0, "completed"),
        (2, 99, "2024-01-01", "A", 1, 5.0, "completed"),      # customer not in the export
        (None, 12, "2024-01-01", "A", 1, 5.0, "pending"),
    ], ORDERS_DDL)
    raw_customers = spark.createDataFrame([
        (10, "Ann", "ANN@X.ORG ", "C", "K", "2020-01-01"),
        (11, "Bob", None, "C", "K", "n/a"),                    # no orders
        (12, "Cy", "c@x", "C", "K", None),                     # only NULL order ids
        (10, "Ann", "ann@y.org", "D", "K", "2020-01-01"),      # repeated id
    ], CUSTOMERS_DDL)
    summary = commerce.orders_summary(commerce.stage_orders(raw_orders))
    mart = commerce.customer_orders(commerce.stage_customers(raw_customers), summary)
    rows = sorted(mart.collect(), key=lambda r: (r.customer_id, r.city))
    assert [r.customer_id for r in rows] == [10, 10, 11, 12]
    assert rows[0].email == "ann@x.org "
    assert [r.customer_segment for r in rows] == ["New", "New", "No Orders", "VIP"]
    assert (rows[2].total_orders, rows[2].total_revenue, rows[2].first_order_date) == (0, 0.0, None)
    assert rows[2].customer_since is None


def test_margin_pct(spark):
    raw = spark.createDataFrame([("P1", "a", "c", 80.0, 60.0, "s"), ("P2", "b", "c", 0.0, 1.0, "s"),
                                 ("P3", "c", None, 10.0, None, "s")],
                                "product_id string, product_name string, category string, unit_price double, "
                                "cost_price double, supplier string")
    out = {r.product_id: r.margin_pct for r in commerce.stage_products(raw).collect()}
    assert out == {"P1": 25.0, "P2": None, "P3": None}


def test_kpis_on_empty_input(spark):
    empty = spark.createDataFrame([], "customer_id bigint, total_orders bigint, completed_orders bigint, "
                                      "pending_orders bigint, cancelled_orders bigint, total_revenue double, "
                                      "customer_segment string")
    o = reports.overview_kpis(empty).first()
    assert tuple(o) == (0, 0, 0.0, 0)
    s = reports.sales_kpis(empty).first()
    assert (s.total_orders, s.total_revenue, s.avg_customer_value, s.completion_rate) == (0, 0.0, 0.0, 0.0)
    k = reports.segment_kpis(empty, "VIP").first()
    assert tuple(k) == ("VIP", 0, 0.0, 0.0)
    assert reports.status_breakdown(reports.sales_kpis(empty)).count() == 0


def test_status_breakdown_drops_zero_counts(spark):
    kpis = spark.createDataFrame([(5, 0, 2)], "completed bigint, pending bigint, cancelled bigint")
    rows = [tuple(r) for r in reports.status_breakdown(kpis).collect()]
    assert rows == [("Completed", 5, 1, 0, 5), ("Cancelled", 2, 2, 5, 7)]


def test_flatten_pads_ragged_and_null_arrays(spark):
    daily = ("struct<time: array<string>, temperature_2m_max: array<double>, temperature_2m_min: array<double>, "
             "precipitation_sum: array<double>, wind_speed_10m_max: array<double>>")
    ddl = (f"extracted_at timestamp, data struct<latitude: double, longitude: double, timezone: string, "
           f"elevation: double, daily: {daily}>")
    t = dt.datetime(2024, 1, 1, 6)
    rows = [
        (t, (1.0, 2.0, "UTC", 5.0, (["2024-01-01", "2024-01-02"], [1.0], [0.0, -1.0], [0.0, 0.0], [1.0, 2.0]))),
        (t, (3.0, 4.0, "UTC", 5.0, (["2024-01-01", "2024-01-02"], [1.0, 2.0], None, [0.0, 0.0], [1.0, 2.0]))),
        (t, (5.0, 6.0, "UTC", 5.0, ([], [], [], [], []))),
    ]
    stg = weather.stage_weather_forecast(spark.createDataFrame(rows, ddl))
    out = sorted((r.latitude, str(r.forecast_date), r.temperature_max_c, r.temperature_min_c) for r in stg.collect())
    assert out == [(1.0, "2024-01-01", 1.0, 0.0), (1.0, "2024-01-02", None, -1.0),
                   (3.0, "2024-01-01", 1.0, None), (3.0, "2024-01-02", 2.0, None)]


def test_assertions_treat_nulls(spark):
    df = spark.createDataFrame([(None, None), (None, None), (1, "x"), (1, "ok")], "k bigint, v string")
    res = {(r.test, r.column_name): r.failures for r in quality.run_assertions(df, "m", [
        quality.Assertion("not_null", "k"), quality.Assertion("unique", "k"),
        quality.Assertion("accepted_values", "v", ("ok",))]).collect()}
    assert res == {("not_null", "k"): 2, ("unique", "k"): 1, ("accepted_values", "v"): 1}


def test_reconcile_statuses(spark):
    ts = dt.datetime(2024, 1, 1)
    listing = spark.createDataFrame([
        ("local", "raw", "same.csv", 10, ts), ("remote", "raw", "same.csv", 10, ts),
        ("local", "raw", "diff.csv", 10, ts), ("remote", "raw", "diff.csv", 11, ts),
        ("local", "raw", "nosize.csv", None, ts), ("remote", "raw", "nosize.csv", None, ts),
        ("local", "raw", "mine.csv", 1, ts), ("remote", "raw", "theirs.csv", 1, ts),
        ("remote", "raw", "Same.csv", 10, ts),                 # case matters
    ], "side string, container string, name string, size_bytes bigint, modified_at timestamp")
    expected = spark.createDataFrame([("raw", "gone.csv"), ("raw", "same.csv")], "container string, name string")
    got = {r.name: r.status for r in storage.reconcile(listing, expected).collect()}
    assert got == {"same.csv": "MATCH", "diff.csv": "DIFFER", "nosize.csv": "DIFFER", "mine.csv": "LOCAL ONLY",
                   "theirs.csv": "REMOTE ONLY", "Same.csv": "REMOTE ONLY", "gone.csv": "NOT FOUND"}
    plan = {r.name: r.action for r in storage.publish_plan(listing, overwrite=False).collect()}
    assert plan == {"same.csv": "skip", "diff.csv": "skip", "nosize.csv": "skip", "mine.csv": "copy"}
    assert {r.name for r in storage.publish_plan(listing, suffix=".CSV").collect()} == set(plan)


def test_classify_files(spark):
    ts = dt.datetime(2024, 1, 1)
    listing = spark.createDataFrame([
        ("local", "raw", "Sales-2024 Q1.CSV", 1, ts), ("local", "raw", "sales_2024_q1.json", 1, ts),
        ("local", "raw", "notes", 1, ts), ("local", "raw", "run.log", 1, ts), ("local", "raw", "a.tar.gz", 1, ts),
    ], "side string, container string, name string, size_bytes bigint, modified_at timestamp")
    got = {r.name: (r.extension, r.reader, r.table_name, r.content_type, r.clashes)
           for r in storage.classify_files(listing).collect()}
    assert got == {
        "Sales-2024 Q1.CSV": ("csv", "csv", "raw_sales_2024_q1", "text/csv", 2),
        "sales_2024_q1.json": ("json", "json", "raw_sales_2024_q1", "application/json", 2),
        "notes": (None, None, "raw_notes", "application/octet-stream", 0),
        "run.log": ("log", None, "raw_run", "text/plain", 0),
        "a.tar.gz": ("gz", None, "raw_a.tar", "application/octet-stream", 0),
    }


@pytest.mark.parametrize("segment,expected", [("All", 3), ("VIP", 1), ("Unknown", 0)])
def test_filter_segment(spark, segment, expected):
    cols = ", ".join(f"{c} string" for c in reports.MART_OUTPUT if c != "customer_segment")
    co = spark.createDataFrame([tuple([None] * 13 + [seg]) for seg in ("VIP", "New", "New")],
                               f"{cols}, customer_segment string")
    out = reports.filter_segment(co, segment)
    assert out.count() == expected
    assert out.columns == list(reports.MART_OUTPUT)


def test_quarantine_passes_valid_lines_to_staging(spark, data_dir):
    from millrace.plans import commerce as commerce_jobs
    root = f"{data_dir}/sf0.001"
    bad = commerce_jobs.quarantine_invalid_orders(spark, root)
    staged = spark.table("stg_orders")
    total = spark.read.parquet(f"{root}/raw_orders.parquet").count()
    assert bad.count() + staged.count() == total
    assert staged.where("order_id IS NULL OR customer_id IS NULL OR order_date IS NULL").count() == 0


def test_daily_build_reports_within_its_budget(spark, data_dir):
    from millrace.plans.daily import run_daily_build
    report = run_daily_build(spark, f"{data_dir}/sf0.001", budget_minutes=10)
    rows = report.collect()
    assert len(rows) == 25
    assert {r.status for r in rows if r.model == "weather_daily"} <= {"pass", "fail", "skipped"}


def test_select_requests_parameters(spark):
    from millrace.operators import api
    registry = spark.createDataFrame([
        ("a", True, "https://a", "none", None, "posts", "/p", "GET", {}),
        ("a", True, "https://a", "none", None, "users", "/u", "GET", {}),
        ("b", False, "https://b", "bearer", "B_TOKEN", "posts", "/v1/p", "POST", {"x": "1"}),
    ], "source string, enabled boolean, base_url string, auth_type string, auth_env_var string, "
       "endpoint string, path string, method string, params map<string,string>")
    def keys(df):
        return sorted((r.source, r.endpoint) for r in df.collect())
    assert keys(api.select_requests(registry)) == [("a", "posts"), ("a", "users")]
    assert keys(api.select_requests(registry, api="b")) == [("b", "posts")]          # disabled, but named
    assert keys(api.select_requests(registry, endpoint="posts")) == [("a", "posts")]
    row = api.select_requests(registry, api="b").first()
    assert (row.url, row.params) == ("https://b/v1/p", {"x": "1"})


def test_schema_drift_names_each_kind_of_change(spark):
    schema = "table_name string, column_name string, data_type string"
    declared = spark.createDataFrame(
        [("orders", "id", "bigint"), ("orders", "day", "date"), ("orders", "note", "string"), ("stock", "id", "bigint")], schema)
    actual = spark.createDataFrame(
        [("orders", "id", "bigint"), ("orders", "day", "string"), ("orders", "city", "string"), ("stock", "id", "bigint"),
         ("stock", "note", "string")], schema)
    assert sorted(map(tuple, quality.schema_drift(declared, actual).collect())) == [
        ("orders", "city", "added", None, "string"),
        ("orders", "day", "retyped", "date", "string"),
        ("orders", "note", "removed", "string", None),
        ("stock", "note", "added", None, "string"),
    ]
