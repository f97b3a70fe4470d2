"""Each job returns the same rows as its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from millrace.plans import api, commerce, quality, storage, transit, weather
from tests.compare import assert_same_rows

CASES = {
    "orphan_orders": (commerce.orphan_orders, commerce.ORPHAN_ORDERS_SQL),
    "quarantine_invalid_orders": (commerce.quarantine_invalid_orders, commerce.QUARANTINE_INVALID_ORDERS_SQL),
    "build_and_test_marts": (quality.build_and_test_marts, quality.BUILD_AND_TEST_MARTS_SQL),
    "select_requests": (api.select_requests, api.SELECT_REQUESTS_SQL),
    "wrap_api_envelopes": (api.wrap_api_envelopes, api.WRAP_API_ENVELOPES_SQL),
    "write_latest_envelopes": (api.write_latest_envelopes, api.WRITE_LATEST_ENVELOPES_SQL),
    "api_extraction_summary": (api.api_extraction_summary, api.API_EXTRACTION_SUMMARY_SQL),
    "load_run_summary": (api.load_run_summary, api.LOAD_RUN_SUMMARY_SQL),
    "not_null_check": (quality.not_null_check, quality.NOT_NULL_CHECK_SQL),
    "unique_check": (quality.unique_check, quality.UNIQUE_CHECK_SQL),
    "accepted_values_check": (quality.accepted_values_check, quality.ACCEPTED_VALUES_CHECK_SQL),
    "check_load": (quality.check_load, quality.CHECK_LOAD_SQL),
    "weather_range_check": (weather.weather_range_check, weather.WEATHER_RANGE_CHECK_SQL),
    "forecast_key_check": (weather.forecast_key_check, weather.FORECAST_KEY_CHECK_SQL),
    "overview_kpis": (commerce.overview_kpis, commerce.OVERVIEW_KPIS_SQL),
    "segment_counts": (commerce.segment_counts, commerce.SEGMENT_COUNTS_SQL),
    "sales_kpis": (commerce.sales_kpis, commerce.SALES_KPIS_SQL),
    "status_breakdown": (commerce.status_breakdown, commerce.STATUS_BREAKDOWN_SQL),
    "segment_stats": (commerce.segment_stats, commerce.SEGMENT_STATS_SQL),
    "geo_distribution": (commerce.geo_distribution, commerce.GEO_DISTRIBUTION_SQL),
    "segment_kpis": (commerce.segment_kpis, commerce.SEGMENT_KPIS_SQL),
    "distinct_segments": (commerce.distinct_segments, commerce.DISTINCT_SEGMENTS_SQL),
    "revenue_contribution": (commerce.revenue_contribution, commerce.REVENUE_CONTRIBUTION_SQL),
    "avg_order_value": (commerce.avg_order_value, commerce.AVG_ORDER_VALUE_SQL),
    "top_customers": (commerce.top_customers, commerce.TOP_CUSTOMERS_SQL),
    "revenue_ranking": (commerce.revenue_ranking, commerce.REVENUE_RANKING_SQL),
    "orders_ranking": (commerce.orders_ranking, commerce.ORDERS_RANKING_SQL),
    "customer_details": (commerce.customer_details, commerce.CUSTOMER_DETAILS_SQL),
    "customer_value": (commerce.customer_value, commerce.CUSTOMER_VALUE_SQL),
    "revenue_over_time": (commerce.revenue_over_time, commerce.REVENUE_OVER_TIME_SQL),
    "product_performance": (commerce.product_performance, commerce.PRODUCT_PERFORMANCE_SQL),
    "lifetime_value_trend": (commerce.lifetime_value_trend, commerce.LIFETIME_VALUE_TREND_SQL),
    "revenue_by_product_month": (commerce.revenue_by_product_month, commerce.REVENUE_BY_PRODUCT_MONTH_SQL),
    "delay_by_stop": (transit.delay_by_stop, transit.DELAY_BY_STOP_SQL),
    "hourly_weather_rollup": (weather.hourly_weather_rollup, weather.HOURLY_WEATHER_ROLLUP_SQL),
    "hourly_weather_daily_check": (weather.hourly_weather_daily_check, weather.HOURLY_WEATHER_DAILY_CHECK_SQL),
    "build_sales_cube": (commerce.build_sales_cube, commerce.BUILD_SALES_CUBE_SQL),
    "products_bought_together": (commerce.products_bought_together, commerce.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "vip_kpis": (commerce.vip_kpis, commerce.VIP_KPIS_SQL),
    "regular_customers": (commerce.regular_customers, commerce.REGULAR_CUSTOMERS_SQL),
    "customer_cohort_retention": (commerce.customer_cohort_retention, commerce.CUSTOMER_COHORT_RETENTION_SQL),
    "category_sales_to_vips": (commerce.category_sales_to_vips, commerce.CATEGORY_SALES_TO_VIPS_SQL),
    "forecast_accuracy_by_lead": (weather.forecast_accuracy_by_lead, weather.FORECAST_ACCURACY_BY_LEAD_SQL),
    "stop_delay_trend": (transit.stop_delay_trend, transit.STOP_DELAY_TREND_SQL),
    "line_disruptions": (transit.line_disruptions, transit.LINE_DISRUPTIONS_SQL),
    "departures_with_forecast": (transit.departures_with_forecast, transit.DEPARTURES_WITH_FORECAST_SQL),
    "filter_segment": (commerce.filter_segment, commerce.FILTER_SEGMENT_SQL),
    "customers_by_revenue": (commerce.customers_by_revenue, commerce.CUSTOMERS_BY_REVENUE_SQL),
    "file_inventory": (storage.file_inventory, storage.FILE_INVENTORY_SQL),
    "reconcile_storage": (storage.reconcile_storage, storage.RECONCILE_STORAGE_SQL),
    "only_local": (storage.only_local, storage.ONLY_LOCAL_SQL),
    "only_remote": (storage.only_remote, storage.ONLY_REMOTE_SQL),
    "in_both": (storage.in_both, storage.IN_BOTH_SQL),
    "publish_datasets": (storage.publish_new_datasets, storage.PUBLISH_DATASETS_SQL),
    "classify_listed_files": (storage.classify_listed_files, storage.CLASSIFY_LISTED_FILES_SQL),
    "stage_posts": (api.stage_posts, api.STAGE_POSTS_SQL),
    "stage_users": (api.stage_users, api.STAGE_USERS_SQL),
    "stage_transit_lines": (transit.stage_transit_lines, transit.STAGE_TRANSIT_LINES_SQL),
    "stage_transit_departures": (transit.stage_transit_departures, transit.STAGE_TRANSIT_DEPARTURES_SQL),
    "build_transit_departures": (transit.build_transit_departures, transit.BUILD_TRANSIT_DEPARTURES_SQL),
    "departures_by_mode": (transit.departures_by_mode, transit.DEPARTURES_BY_MODE_SQL),
    "delay_by_line": (transit.delay_by_line, transit.DELAY_BY_LINE_SQL),
    "line_frequency": (transit.line_frequency, transit.LINE_FREQUENCY_SQL),
    "next_departures": (transit.next_departures, transit.NEXT_DEPARTURES_SQL),
    "transit_weather": (transit.transit_weather, transit.TRANSIT_WEATHER_SQL),
    "stage_weather_hourly": (weather.stage_weather_hourly, weather.STAGE_WEATHER_HOURLY_SQL),
    "latest_forecast_daily": (weather.latest_forecast_daily, weather.LATEST_FORECAST_DAILY_SQL),
    "forecast_revisions": (weather.forecast_revisions, weather.FORECAST_REVISIONS_SQL),
    "forecast_table": (weather.forecast_table, weather.FORECAST_TABLE_SQL),
    "forecast_outlook": (weather.forecast_outlook, weather.FORECAST_OUTLOOK_SQL),
    "current_conditions": (weather.current_conditions, weather.CURRENT_CONDITIONS_SQL),
    "weekend_comparison": (weather.weekend_comparison, weather.WEEKEND_COMPARISON_SQL),
    "weather_sales_correlation": (weather.weather_sales_correlation, weather.WEATHER_SALES_CORRELATION_SQL),
}

# Jobs whose output carries a load or build time; the clock column is left out of the
# comparison and every other column is checked.
CLOCK_CASES = {
    "stage_orders": (commerce.stage_orders, f"WITH {commerce.STAGED_ORDERS_CTE} SELECT * FROM stg_orders",
                     ("loaded_at",)),
    "build_customer_orders": (commerce.build_customer_orders,
                              f"WITH {commerce.CUSTOMER_MART_CTES} SELECT * FROM customer_orders", ("updated_at",)),
    "build_orders_summary": (commerce.build_orders_summary,
                             f"WITH {commerce.CUSTOMER_MART_CTES} SELECT * FROM orders_summary", ("updated_at",)),
    "build_weather_daily": (weather.build_weather_daily,
                            f"WITH {weather.WEATHER_DAILY_CTES} SELECT * FROM weather_daily", ("updated_at",)),
    "stage_weather_forecast": (weather.stage_weather_forecast,
                               f"WITH {weather.WEATHER_DAILY_CTES} SELECT * FROM stg_weather", ("loaded_at",)),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name, tables):
    job, sql = CASES[name]
    root = f"{data_dir}/{tables}"
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CLOCK_CASES))
def test_clocked_job_matches_reference_sql(spark, data_dir, name, tables):
    job, sql, clock = CLOCK_CASES[name]
    root = f"{data_dir}/{tables}"
    out = job(spark, root)
    assert_same_rows(out, root, sql)
    assert out.select(*clock).distinct().count() == 1, "one load time for all rows"
