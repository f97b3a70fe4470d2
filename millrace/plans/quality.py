"""Quality jobs: the daily build with its 25 column assertions, and standalone checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import commerce, quality, weather
from millrace.operators.quality import Assertion
from millrace.plans.commerce import STAGED_ORDERS_CTE, staged_customers, staged_orders
from millrace.plans.weather import WEATHER_DAILY_CTES, staged_forecast
from millrace.session import write_table
from millrace.sources.files import parse_schemas
from millrace.sources.tables import RAW_TABLES, read_raw

TEMPERATURE_CATEGORIES = ("freezing", "cold", "mild", "warm", "hot")
PRECIPITATION_CATEGORIES = ("dry", "light_precipitation", "moderate_precipitation", "heavy_precipitation")
WIND_CATEGORIES = ("calm", "light", "moderate", "strong", "very_strong")
WEATHER_REQUIRED = ("forecast_date", "latitude", "longitude", "temperature_max_c", "temperature_min_c",
                    "precipitation_mm", "wind_speed_max_kmh")

STG_ORDERS_ASSERTIONS = (
    Assertion("not_null", "order_id"),
    Assertion("not_null", "customer_id"),
    Assertion("not_null", "order_date"),
    Assertion("unique", "order_id"),
    Assertion("accepted_values", "status", commerce.ACCEPTED_STATUSES),
)

STG_WEATHER_ASSERTIONS = (
    *[Assertion("not_null", c) for c in WEATHER_REQUIRED],
    Assertion("unique", "forecast_date"),
    Assertion("accepted_values", "temperature_category", TEMPERATURE_CATEGORIES),
    Assertion("accepted_values", "precipitation_category", PRECIPITATION_CATEGORIES),
)

WEATHER_DAILY_ASSERTIONS = (
    *[Assertion("not_null", c) for c in WEATHER_REQUIRED],
    Assertion("unique", "forecast_date"),
    Assertion("accepted_values", "temperature_category", TEMPERATURE_CATEGORIES),
    Assertion("accepted_values", "wind_category", WIND_CATEGORIES),
)

RESULT_SCHEMA = "model string, test string, column_name string, failures bigint, status string"


def _rows(results: DataFrame) -> list[tuple]:
    """Assertion results are one row per assertion: small, safe to bring to the driver."""
    return [(r.model, r.test, r.column_name, int(r.failures), "pass" if r.failures == 0 else "fail")
            for r in results.collect()]


def build_and_test_marts(spark: SparkSession, root: str) -> DataFrame:
    """Daily build: stage, test staging, build and test the marts, report every assertion.

    Staging assertions of both domains run in one Spark job. A mart is rebuilt only
    when the assertions of its staging model pass; the daily weather assertions run on
    the rebuilt mart and are reported as skipped when staging failed.
    """
    stg_orders = staged_orders(spark, root)
    stg_weather = staged_forecast(spark, root)
    staging = _rows(quality.run_assertions(stg_orders, "stg_orders", STG_ORDERS_ASSERTIONS).unionByName(
        quality.run_assertions(stg_weather, "stg_weather_forecast", STG_WEATHER_ASSERTIONS)))
    orders_ok = all(r[4] == "pass" for r in staging if r[0] == "stg_orders")
    weather_ok = all(r[4] == "pass" for r in staging if r[0] == "stg_weather_forecast")

    if orders_ok:
        summary = write_table(commerce.orders_summary(stg_orders), "orders_summary")
        write_table(commerce.customer_orders(staged_customers(spark, root), summary), "customer_orders")
    if weather_ok:
        wd = write_table(weather.weather_daily(stg_weather), "weather_daily")
        mart = _rows(quality.run_assertions(wd, "weather_daily", WEATHER_DAILY_ASSERTIONS))
    else:
        mart = [("weather_daily", a.test, a.column, None, "skipped") for a in WEATHER_DAILY_ASSERTIONS]
    return spark.createDataFrame(staging + mart, RESULT_SCHEMA)


def not_null_check(spark, root):
    """Staged order lines with a NULL required column: one row per (line, NULL column)."""
    stg = staged_orders(spark, root)
    required = [a.column for a in STG_ORDERS_ASSERTIONS if a.test == "not_null"]
    nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                     lambda x: x.isNotNull())
    return stg.select(F.explode(nulls).alias("column_name"),
                      "order_id", "customer_id", "order_date", "product_name", "status")


def unique_check(spark, root):
    return quality.unique(staged_orders(spark, root), "order_id")


def accepted_values_check(spark, root):
    return quality.accepted_values(read_raw(spark, root, "raw_orders"), "status", commerce.ACCEPTED_STATUSES)


def check_load(spark, root, min_rows: int = 1):
    tables = {name: read_raw(spark, root, name) for name in RAW_TABLES}
    return quality.check_load(quality.table_row_counts(tables), min_rows)


# Declared schemas of the commerce source files.
DECLARED_SCHEMAS = {
    "raw_orders": "order_id bigint, customer_id bigint, order_date date, product_name string, "
                  "quantity bigint, unit_price double, status string",
    "raw_customers": "customer_id bigint, customer_name string, email string, city string, "
                     "country string, created_at date",
    "raw_products": "product_id string, product_name string, category string, unit_price double, "
                    "cost_price double, supplier string",
}


def schema_drift(spark, root):
    declared = quality.schema_columns(spark, parse_schemas(spark, DECLARED_SCHEMAS))
    actual = quality.schema_columns(
        spark, {name: read_raw(spark, root, name).schema for name in DECLARED_SCHEMAS})
    return quality.schema_drift(declared, actual)


# -- reference SQL (DuckDB) ----------------------------------------------------
# Independent statements of what the jobs return, over the raw tables registered as
# views under their own names.

NOT_NULL_CHECK_SQL = f"""WITH {STAGED_ORDERS_CTE}
SELECT 'order_id' AS column_name, order_id, customer_id, order_date, product_name, status
FROM stg_orders WHERE order_id IS NULL
UNION ALL
SELECT 'customer_id', order_id, customer_id, order_date, product_name, status FROM stg_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'order_date', order_id, customer_id, order_date, product_name, status FROM stg_orders WHERE order_date IS NULL"""

UNIQUE_CHECK_SQL = """
SELECT order_id, count(*) AS occurrences FROM raw_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1"""

ACCEPTED_VALUES_CHECK_SQL = """
SELECT status, count(*) AS occurrences FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN ('completed', 'pending', 'cancelled') GROUP BY status"""

CHECK_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty, count(*) >= 1 AS passed FROM {t}"
    for t in RAW_TABLES)


def _assertion_sql(model: str, relation: str, assertions) -> str:
    parts = []
    for a in assertions:
        if a.test == "not_null":
            expr = f"(SELECT count(*) FROM {relation} WHERE {a.column} IS NULL)"
        elif a.test == "unique":
            expr = (f"(SELECT count(*) FROM (SELECT {a.column} FROM {relation} WHERE {a.column} IS NOT NULL "
                    f"GROUP BY {a.column} HAVING count(*) > 1))")
        else:
            values = ", ".join(f"'{v}'" for v in a.values)
            expr = f"(SELECT count(DISTINCT {a.column}) FROM {relation} WHERE {a.column} NOT IN ({values}))"
        parts.append(f"SELECT '{model}' AS model, '{a.test}' AS test, '{a.column}' AS column_name, "
                     f"{expr} AS failures")
    return "\nUNION ALL\n".join(parts)


BUILD_AND_TEST_MARTS_SQL = f"""WITH {STAGED_ORDERS_CTE}, {WEATHER_DAILY_CTES},
staging AS (
{_assertion_sql('stg_orders', 'stg_orders', STG_ORDERS_ASSERTIONS)}
UNION ALL
{_assertion_sql('stg_weather_forecast', 'stg_weather', STG_WEATHER_ASSERTIONS)}),
mart AS (
{_assertion_sql('weather_daily', 'weather_daily', WEATHER_DAILY_ASSERTIONS)}),
weather_ok AS (SELECT coalesce(max(failures), 0) = 0 AS ok FROM staging WHERE model = 'stg_weather_forecast')
SELECT model, test, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM staging
UNION ALL
SELECT model, test, column_name, CASE WHEN (SELECT ok FROM weather_ok) THEN failures END AS failures,
       CASE WHEN NOT (SELECT ok FROM weather_ok) THEN 'skipped' WHEN failures = 0 THEN 'pass' ELSE 'fail' END
FROM mart"""
