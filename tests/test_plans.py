"""Physical-plan properties the jobs rely on at scale.

* Table jobs run JVM-side: no Python UDF or pandas operator in their plans.
* Scans read only the columns (and nested fields) a job uses.
* A single-partition exchange only ever carries aggregated rows.
* Per-group top-k inserts a group limit before its shuffle.
* The distinct order count shuffles on (customer, order), so a customer with a large
  share of the lines is spread over many tasks.
"""

from __future__ import annotations

import re

import pytest

from millrace.operators import commerce as commerce_ops
from millrace.operators import reports
from millrace.operators import transit as transit_ops
from millrace.operators import weather as weather_ops
from millrace.plans import api, commerce, quality, storage, transit, weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

TABLE_JOBS = {
    "stage_orders": commerce.stage_orders, "orphan_orders": commerce.orphan_orders,
    "overview_kpis": commerce.overview_kpis, "sales_kpis": commerce.sales_kpis,
    "status_breakdown": commerce.status_breakdown, "revenue_contribution": commerce.revenue_contribution,
    "top_customers": commerce.top_customers, "revenue_over_time": commerce.revenue_over_time,
    "product_performance": commerce.product_performance, "lifetime_value_trend": commerce.lifetime_value_trend,
    "approx_monthly_customers": commerce.approx_monthly_customers, "not_null_check": quality.not_null_check,
    "check_load": quality.check_load, "reconcile_storage": storage.reconcile_storage,
    "classify_listed_files": storage.classify_listed_files, "wrap_api_envelopes": api.wrap_api_envelopes,
    "api_extraction_summary": api.api_extraction_summary, "stage_users": api.stage_users,
    "load_run_summary": api.load_run_summary, "stage_transit_lines": transit.stage_transit_lines,
    "next_departures": transit.next_departures, "transit_weather": transit.transit_weather,
    "approx_delay_percentiles": transit.approx_delay_percentiles,
    "latest_forecast_daily": weather.latest_forecast_daily, "forecast_outlook": weather.forecast_outlook,
    "forecast_key_check": weather.forecast_key_check,
    "weather_sales_correlation": weather.weather_sales_correlation,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", sorted(TABLE_JOBS))
def test_table_jobs_stay_in_the_jvm(spark, root, name):
    plan = plan_text(TABLE_JOBS[name](spark, root))
    assert not [n for n in PYTHON_NODES if n in plan], plan


@pytest.mark.parametrize("name", sorted(TABLE_JOBS))
def test_single_partition_exchanges_carry_aggregates(spark, root, name):
    lines = plan_text(TABLE_JOBS[name](spark, root)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            assert re.search(r"HashAggregate|SortAggregate|ObjectHashAggregate|TakeOrderedAndProject|LocalLimit",
                             child), f"{name}: unaggregated rows to one partition:\n" + "\n".join(lines)


def scan_schema(plan: str, table: str) -> str:
    for line in plan.splitlines():
        if "FileScan" in line and f"{table}.parquet" in line:
            return line.split("ReadSchema:", 1)[1]
    raise AssertionError(f"no scan of {table}")


def test_customer_reports_read_only_needed_order_columns(spark, root):
    raw_orders = spark.read.parquet(f"{root}/raw_orders.parquet")
    raw_customers = spark.read.parquet(f"{root}/raw_customers.parquet")
    # A pinned load time keeps this plan apart from the session's shared (cached) mart.
    now = "2024-01-01 00:00:00"
    summary = commerce_ops.orders_summary(commerce_ops.stage_orders(raw_orders, now), now)
    mart = commerce_ops.customer_orders(commerce_ops.stage_customers(raw_customers, now), summary, now)
    schema = scan_schema(plan_text(reports.overview_kpis(mart)), "raw_orders")
    assert "product_name" not in schema and "order_date" not in schema
    assert "status" in schema and "unit_price" in schema


def test_customer_mart_reads_only_mart_columns(spark, root):
    summary = commerce_ops.orders_summary(commerce.staged_orders(spark, root))
    mart = commerce_ops.customer_orders(commerce.staged_customers(spark, root), summary)
    schema = scan_schema(plan_text(mart), "raw_orders")
    assert "product_name" not in schema and "order_date" in schema


def test_daily_weather_reads_no_hourly_arrays(spark, root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        raw = spark.read.parquet(f"{root}/raw_weather_forecast.parquet")
        now = "2024-01-01 00:00:00"  # keeps the plan apart from the session's shared mart
        daily = weather_ops.weather_daily(weather_ops.stage_weather_forecast(raw, now), now)
        schema = scan_schema(plan_text(weather_ops.latest_forecast_daily(daily)), "raw_weather_forecast")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "daily" in schema and "hourly" not in schema and "daily_units" not in schema


def test_filters_reach_the_scan(spark, root):
    plan = plan_text(commerce.orphan_orders(spark, root))
    assert re.search(r"PushedFilters: \[IsNotNull\(customer_id\)", plan)


@pytest.mark.parametrize("job", [weather.forecast_outlook, transit.next_departures])
def test_top_k_per_group_limits_before_the_shuffle(spark, root, job):
    plan = plan_text(job(spark, root))
    assert "WindowGroupLimit" in plan


def test_distinct_order_count_spreads_hot_customers(spark, root):
    plan = plan_text(commerce_ops.orders_summary(commerce.staged_orders(spark, root)))
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, order_id#\d+L?", plan)


def test_departures_read_only_used_fields(spark, root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        raw = spark.read.parquet(f"{root}/raw_transit_departures.parquet")
        # A non-default threshold keeps this plan apart from the session's shared (cached) mart.
        mart = transit_ops.transit_departures(transit_ops.stage_transit_departures(raw), delayed_after=2.5)
        schema = scan_schema(plan_text(transit_ops.departures_by_mode(mart)), "raw_transit_departures")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "journey:struct<id:bigint>" in schema
    assert "display" not in schema and "via" not in schema and "group_of_lines" not in schema


def test_shared_mart_is_rebuilt_when_inputs_change(spark, scratch):
    from millrace.plans.marts import shared_mart
    spark.range(3).write.parquet(f"{scratch}/t.parquet")
    first = shared_mart(spark, scratch, "m", ("t",), lambda: spark.read.parquet(f"{scratch}/t.parquet"))
    assert shared_mart(spark, scratch, "m", ("t",), lambda: None) is first
    spark.range(5).write.mode("overwrite").parquet(f"{scratch}/t.parquet")
    second = shared_mart(spark, scratch, "m", ("t",), lambda: spark.read.parquet(f"{scratch}/t.parquet"))
    assert second is not first and second.count() == 5
