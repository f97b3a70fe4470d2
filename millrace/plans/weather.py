"""Weather jobs over the forecast envelopes under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import weather
from millrace.plans.marts import shared_mart
from millrace.plans.commerce import ISO_DATE_SQL, MONEY_SUM_SQL, STAGED_ORDERS_CTE, staged_orders
from millrace.session import write_table
from millrace.sources.tables import read_raw


def staged_forecast(spark: SparkSession, root: str) -> DataFrame:
    return weather.stage_weather_forecast(read_raw(spark, root, "raw_weather_forecast"))


def daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """The daily weather mart the reports read: built once per version of the envelopes."""
    return shared_mart(spark, root, "weather_daily", ("raw_weather_forecast",),
                       lambda: weather.weather_daily(staged_forecast(spark, root)))


def latest_daily(spark: SparkSession, root: str) -> DataFrame:
    """Latest extraction per location and day, shared like the mart it comes from."""
    return shared_mart(spark, root, "latest_forecast_daily", ("raw_weather_forecast",),
                       lambda: weather.latest_forecast_daily(daily_mart(spark, root)))


def stage_weather_forecast(spark, root):
    return staged_forecast(spark, root)


def build_weather_daily(spark, root):
    return write_table(weather.weather_daily(staged_forecast(spark, root)), "weather_daily")


def stage_weather_hourly(spark, root):
    return weather.stage_weather_hourly(read_raw(spark, root, "raw_weather_forecast"))


def hourly_weather_rollup(spark, root):
    return weather.hourly_weather_rollup(stage_weather_hourly(spark, root))


def hourly_weather_daily_check(spark, root):
    return weather.hourly_daily_consistency(staged_forecast(spark, root), stage_weather_hourly(spark, root))


def latest_forecast_daily(spark, root):
    return latest_daily(spark, root)


def forecast_revisions(spark, root):
    return weather.forecast_revisions(daily_mart(spark, root))


def forecast_accuracy_by_lead(spark, root):
    return weather.forecast_accuracy_by_lead(daily_mart(spark, root))


def forecast_table(spark, root):
    return weather.forecast_table(latest_daily(spark, root))


def forecast_outlook(spark, root, days: int = 7):
    return weather.forecast_outlook(latest_daily(spark, root), days)


def current_conditions(spark, root):
    return weather.current_conditions(latest_daily(spark, root))


def weekend_comparison(spark, root):
    return weather.weekend_comparison(latest_daily(spark, root))


def weather_range_check(spark, root):
    return weather.weather_range_check(daily_mart(spark, root))


def forecast_key_check(spark, root):
    return weather.forecast_key_check(daily_mart(spark, root))


def weather_sales_correlation(spark, root):
    return weather.weather_sales_correlation(staged_orders(spark, root), latest_daily(spark, root))


# -- reference SQL (DuckDB) ----------------------------------------------------
# Independent statements of what the jobs return, over the raw tables registered as
# views under their own names. Several UNNESTs in one SELECT zip by position and pad
# shorter arrays with NULL, which is the flattening the jobs implement.

PRECIPITATION_CASE = ("CASE WHEN precipitation_mm > 10 THEN 'heavy_precipitation' "
                      "WHEN precipitation_mm > 2 THEN 'moderate_precipitation' "
                      "WHEN precipitation_mm > 0 THEN 'light_precipitation' ELSE 'dry' END")
TEMPERATURE_CASE = ("CASE WHEN temperature_max_c < 0 THEN 'freezing' WHEN temperature_max_c < 10 THEN 'cold' "
                    "WHEN temperature_max_c < 20 THEN 'mild' WHEN temperature_max_c < 30 THEN 'warm' ELSE 'hot' END")
WIND_CASE = ("CASE WHEN wind_speed_max_kmh < 5 THEN 'calm' WHEN wind_speed_max_kmh < 20 THEN 'light' "
             "WHEN wind_speed_max_kmh < 40 THEN 'moderate' WHEN wind_speed_max_kmh < 60 THEN 'strong' "
             "ELSE 'very_strong' END")

WEATHER_DAILY_CTES = f"""
flat AS (
    SELECT data.latitude AS latitude, data.longitude AS longitude, data.timezone AS timezone,
           data.elevation AS elevation_m, extracted_at,
           unnest(data.daily.time) AS t, unnest(data.daily.temperature_2m_max) AS temperature_max_c,
           unnest(data.daily.temperature_2m_min) AS temperature_min_c,
           unnest(data.daily.precipitation_sum) AS precipitation_mm,
           unnest(data.daily.wind_speed_10m_max) AS wind_speed_max_kmh
    FROM raw_weather_forecast),
stg_weather AS (
    SELECT {ISO_DATE_SQL.format(col='t')} AS forecast_date, latitude, longitude, timezone, elevation_m,
           temperature_max_c, temperature_min_c,
           round((temperature_max_c + temperature_min_c) / 2 * 10) / 10 AS temperature_avg_c,
           precipitation_mm, wind_speed_max_kmh,
           {PRECIPITATION_CASE} AS precipitation_category, {TEMPERATURE_CASE} AS temperature_category,
           extracted_at
    FROM flat),
weather_daily AS (
    SELECT forecast_date, latitude, longitude, timezone, elevation_m, temperature_max_c, temperature_min_c,
           temperature_avg_c, temperature_max_c - temperature_min_c AS temperature_range_c, temperature_category,
           precipitation_mm, precipitation_category, coalesce(precipitation_mm > 0, false) AS has_precipitation,
           wind_speed_max_kmh, {WIND_CASE} AS wind_category,
           year(forecast_date)::BIGINT AS year, month(forecast_date)::BIGINT AS month,
           day(forecast_date)::BIGINT AS day, dayofweek(forecast_date)::BIGINT AS day_of_week,
           coalesce(dayofweek(forecast_date) IN (0, 6), false) AS is_weekend,
           round((50 + temperature_avg_c * 1.5 - precipitation_mm * 5 - wind_speed_max_kmh * 0.3) * 10) / 10
               AS weather_comfort_score,
           extracted_at
    FROM stg_weather)"""

LATEST_DAILY_CTES = WEATHER_DAILY_CTES + """,
latest AS (
    SELECT latitude, longitude, forecast_date, extracted_at,
           (forecast_date - (extracted_at AT TIME ZONE 'UTC')::DATE)::BIGINT AS lead_days,
           timezone, temperature_max_c, temperature_min_c, temperature_avg_c, precipitation_mm,
           wind_speed_max_kmh, temperature_category, precipitation_category, wind_category, day_of_week,
           is_weekend, weather_comfort_score
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY latitude, longitude, forecast_date
                 ORDER BY extracted_at DESC, temperature_max_c DESC NULLS LAST, temperature_min_c DESC NULLS LAST,
                          precipitation_mm DESC NULLS LAST, wind_speed_max_kmh DESC NULLS LAST) AS rn
          FROM weather_daily WHERE forecast_date IS NOT NULL)
    WHERE rn = 1)"""

STAGE_WEATHER_HOURLY_SQL = """
SELECT latitude, longitude, timezone, TRY_CAST(t AS TIMESTAMP) AS forecast_time, temperature_c,
       precipitation_mm, wind_speed_kmh, relative_humidity_pct, extracted_at
FROM (SELECT data.latitude AS latitude, data.longitude AS longitude, data.timezone AS timezone, extracted_at,
             unnest(data.hourly.time) AS t, unnest(data.hourly.temperature_2m) AS temperature_c,
             unnest(data.hourly.precipitation) AS precipitation_mm,
             unnest(data.hourly.wind_speed_10m) AS wind_speed_kmh,
             unnest(data.hourly.relative_humidity_2m) AS relative_humidity_pct
      FROM raw_weather_forecast)"""

HOURLY_WEATHER_ROLLUP_SQL = f"""WITH hourly AS ({STAGE_WEATHER_HOURLY_SQL}),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY latitude, longitude, forecast_time
            ORDER BY extracted_at DESC, temperature_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
                     wind_speed_kmh DESC NULLS LAST, relative_humidity_pct DESC NULLS LAST) AS rn
        FROM hourly WHERE forecast_time IS NOT NULL)
    WHERE rn = 1)
SELECT latitude, longitude, forecast_time::DATE AS forecast_date, count(*) AS hours,
       min(temperature_c) AS temperature_min_c, max(temperature_c) AS temperature_max_c,
       sum(precipitation_mm) AS precipitation_mm, max(wind_speed_kmh) AS wind_speed_max_kmh,
       avg(relative_humidity_pct) AS relative_humidity_avg_pct
FROM latest GROUP BY 1, 2, 3"""

HOURLY_WEATHER_DAILY_CHECK_SQL = f"""WITH {WEATHER_DAILY_CTES}, hourly AS ({STAGE_WEATHER_HOURLY_SQL}),
d AS (
    SELECT latitude, longitude, extracted_at, forecast_date, max(temperature_max_c) AS daily_max_c,
           min(temperature_min_c) AS daily_min_c
    FROM stg_weather WHERE forecast_date IS NOT NULL GROUP BY ALL),
h AS (
    SELECT latitude, longitude, extracted_at, forecast_time::DATE AS forecast_date,
           max(temperature_c) AS hourly_max_c, min(temperature_c) AS hourly_min_c,
           count(DISTINCT forecast_time) AS hours
    FROM hourly WHERE forecast_time IS NOT NULL GROUP BY ALL)
SELECT d.latitude, d.longitude, d.extracted_at, d.forecast_date, daily_max_c, hourly_max_c, daily_min_c,
       hourly_min_c, hours, daily_max_c - hourly_max_c AS max_gap_c, daily_min_c - hourly_min_c AS min_gap_c
FROM d JOIN h ON d.latitude = h.latitude AND d.longitude = h.longitude AND d.extracted_at = h.extracted_at
             AND d.forecast_date = h.forecast_date"""

LATEST_FORECAST_DAILY_SQL = f"WITH {LATEST_DAILY_CTES}\nSELECT * FROM latest"

FORECAST_REVISIONS_SQL = f"""WITH {WEATHER_DAILY_CTES},
pe AS (
    SELECT latitude, longitude, forecast_date, extracted_at, max(temperature_max_c) AS tmax,
           max(precipitation_mm) AS precip
    FROM weather_daily WHERE forecast_date IS NOT NULL GROUP BY ALL),
d AS (
    SELECT latitude, longitude, forecast_date, count(*) AS extractions,
           min(extracted_at) AS e0, max(extracted_at) AS e1
    FROM pe GROUP BY ALL HAVING count(*) >= 2)
SELECT d.latitude, d.longitude, d.forecast_date, d.extractions,
       f.tmax AS first_max_c, l.tmax AS last_max_c, l.tmax - f.tmax AS max_change_c,
       f.precip AS first_precip_mm, l.precip AS last_precip_mm, l.precip - f.precip AS precip_change_mm
FROM d
JOIN pe f ON f.latitude = d.latitude AND f.longitude = d.longitude AND f.forecast_date = d.forecast_date
         AND f.extracted_at = d.e0
JOIN pe l ON l.latitude = d.latitude AND l.longitude = d.longitude AND l.forecast_date = d.forecast_date
         AND l.extracted_at = d.e1"""

COMFORT_ZONE_CASE = ("CASE WHEN weather_comfort_score >= 70 THEN 'Good' "
                     "WHEN weather_comfort_score >= 30 THEN 'Moderate' ELSE 'Poor' END")

FORECAST_TABLE_SQL = f"""WITH {LATEST_DAILY_CTES}
SELECT latitude, longitude, forecast_date AS date, day_of_week, is_weekend, temperature_min_c AS temp_min,
       temperature_avg_c AS temp_avg, temperature_max_c AS temp_max, temperature_category AS temp_category,
       precipitation_mm AS precipitation, precipitation_category AS precip_category, wind_speed_max_kmh AS wind,
       wind_category, weather_comfort_score AS comfort, {COMFORT_ZONE_CASE} AS comfort_zone,
       CASE WHEN precipitation_mm > 5 THEN 'heavy' WHEN precipitation_mm > 0 THEN 'light' ELSE 'none' END
           AS rain_band
FROM latest"""

FORECAST_OUTLOOK_SQL = f"""WITH {LATEST_DAILY_CTES}
SELECT * FROM (
    SELECT latitude, longitude,
           row_number() OVER (PARTITION BY latitude, longitude ORDER BY forecast_date) AS day_rank,
           forecast_date, temperature_avg_c, precipitation_mm, weather_comfort_score
    FROM latest) WHERE day_rank <= 7"""

CURRENT_CONDITIONS_SQL = f"""WITH {LATEST_DAILY_CTES}
SELECT latitude, longitude, forecast_date, temperature_max_c, temperature_min_c, temperature_avg_c,
       precipitation_mm, wind_speed_max_kmh, temperature_category, wind_category, weather_comfort_score,
       {COMFORT_ZONE_CASE} AS comfort_zone
FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY forecast_date) AS rn FROM latest)
WHERE rn = 1"""

WEEKEND_COMPARISON_SQL = f"""WITH {LATEST_DAILY_CTES}
SELECT is_weekend, count(*) AS days, avg(temperature_avg_c) AS avg_temperature_c,
       avg(precipitation_mm) AS avg_precipitation_mm, avg(wind_speed_max_kmh) AS avg_wind_kmh,
       avg(weather_comfort_score) AS avg_comfort
FROM latest GROUP BY is_weekend ORDER BY is_weekend"""

WEATHER_RANGE_CHECK_SQL = f"""WITH {WEATHER_DAILY_CTES}
SELECT 'temperature_max_c' AS rule, temperature_max_c AS value, latitude, longitude, forecast_date, extracted_at
FROM weather_daily WHERE temperature_max_c NOT BETWEEN -50 AND 50
UNION ALL
SELECT 'temperature_min_c', temperature_min_c, latitude, longitude, forecast_date, extracted_at
FROM weather_daily WHERE temperature_min_c NOT BETWEEN -50 AND 50
UNION ALL
SELECT 'precipitation_mm', precipitation_mm, latitude, longitude, forecast_date, extracted_at
FROM weather_daily WHERE precipitation_mm < 0"""

FORECAST_KEY_CHECK_SQL = f"""WITH {WEATHER_DAILY_CTES},
k AS (
    SELECT latitude, longitude, forecast_date, count(*) AS rows, count(DISTINCT extracted_at) AS extractions
    FROM weather_daily GROUP BY ALL HAVING count(*) >= 2),
dr AS (
    SELECT latitude, longitude, forecast_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM weather_daily) GROUP BY ALL)
SELECT k.latitude, k.longitude, k.forecast_date, k.rows, k.extractions, k.rows - dr.distinct_rows AS exact_repeats
FROM k JOIN dr ON k.latitude IS NOT DISTINCT FROM dr.latitude AND k.longitude IS NOT DISTINCT FROM dr.longitude
              AND k.forecast_date IS NOT DISTINCT FROM dr.forecast_date"""

WEATHER_SALES_CORRELATION_SQL = f"""WITH {STAGED_ORDERS_CTE}, {LATEST_DAILY_CTES},
rev AS (
    SELECT order_date AS day,
           coalesce({MONEY_SUM_SQL.format(x="CASE WHEN status = 'completed' THEN line_total END")}, 0.0) AS revenue
    FROM stg_orders WHERE order_date IS NOT NULL GROUP BY 1),
w AS (SELECT forecast_date AS day, avg(temperature_avg_c) AS t, avg(precipitation_mm) AS p FROM latest GROUP BY 1),
j AS (SELECT * FROM rev JOIN w USING (day) WHERE t IS NOT NULL AND p IS NOT NULL)
SELECT count(*) AS days,
       covar_samp(t, revenue) / NULLIF(stddev_samp(t) * stddev_samp(revenue), 0) AS corr_temperature,
       covar_samp(p, revenue) / NULLIF(stddev_samp(p) * stddev_samp(revenue), 0) AS corr_precipitation
FROM j"""

FORECAST_ACCURACY_BY_LEAD_SQL = f"""WITH {WEATHER_DAILY_CTES},
r AS (
    SELECT *, (forecast_date - (extracted_at AT TIME ZONE 'UTC')::DATE)::BIGINT AS lead_days
    FROM weather_daily WHERE forecast_date IS NOT NULL),
u AS (
    SELECT * FROM r QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude, forecast_date, lead_days
        ORDER BY extracted_at DESC, temperature_max_c DESC NULLS LAST, temperature_min_c DESC NULLS LAST,
                 precipitation_mm DESC NULLS LAST, wind_speed_max_kmh DESC NULLS LAST) = 1)
SELECT f.lead_days, count(*) AS forecasts,
       avg(abs(f.temperature_max_c - a.temperature_max_c)) AS temperature_max_error_c,
       avg(abs(f.temperature_min_c - a.temperature_min_c)) AS temperature_min_error_c,
       avg(abs(f.precipitation_mm - a.precipitation_mm)) AS precipitation_error_mm,
       avg(abs(f.wind_speed_max_kmh - a.wind_speed_max_kmh)) AS wind_error_kmh
FROM u f JOIN u a ON a.lead_days = 0 AND f.forecast_date = a.forecast_date
     AND f.latitude IS NOT DISTINCT FROM a.latitude AND f.longitude IS NOT DISTINCT FROM a.longitude
WHERE f.lead_days >= 1 GROUP BY f.lead_days"""
