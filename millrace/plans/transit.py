"""Transit jobs over the line-register and departure-board envelopes under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import transit, weather
from millrace.plans.marts import shared_mart
from millrace.plans.weather import LATEST_DAILY_CTES, STAGE_WEATHER_HOURLY_SQL, latest_daily, stage_weather_hourly
from millrace.session import write_table
from millrace.sources.tables import read_raw


def staged_departures(spark: SparkSession, root: str) -> DataFrame:
    return transit.stage_transit_departures(read_raw(spark, root, "raw_transit_departures"))


def departures_mart(spark: SparkSession, root: str) -> DataFrame:
    """The departures mart the reports read: built once per version of the board polls."""
    return shared_mart(spark, root, "transit_departures", ("raw_transit_departures",),
                       lambda: transit.transit_departures(staged_departures(spark, root)))


def stage_transit_lines(spark, root):
    return transit.stage_transit_lines(read_raw(spark, root, "raw_transit_lines"))


def stage_transit_departures(spark, root):
    return staged_departures(spark, root)


def build_transit_departures(spark, root):
    return write_table(departures_mart(spark, root), "transit_departures")


def departures_by_mode(spark, root):
    return transit.departures_by_mode(departures_mart(spark, root))


def delay_by_line(spark, root):
    return transit.delay_by_line(departures_mart(spark, root))


def delay_by_stop(spark, root):
    return transit.delay_by_stop(departures_mart(spark, root))


def stop_delay_trend(spark, root):
    return transit.stop_delay_trend(departures_mart(spark, root))


def line_disruptions(spark, root, min_journeys: int = 3):
    return transit.line_disruptions(departures_mart(spark, root), min_journeys)


def departures_with_forecast(spark, root):
    return transit.departures_with_forecast(departures_mart(spark, root), stage_weather_hourly(spark, root))


def line_frequency(spark, root):
    return transit.line_frequency(departures_mart(spark, root))


def next_departures(spark, root):
    return transit.next_departures(departures_mart(spark, root))


def transit_weather(spark, root):
    daily = weather.daily_weather_means(latest_daily(spark, root))
    return transit.transit_weather(departures_mart(spark, root), daily)


def approx_delay_percentiles(spark, root):
    return transit.approx_delay_percentiles(departures_mart(spark, root))


# -- reference SQL (DuckDB) ----------------------------------------------------
# Independent statements of what the jobs return, over the raw tables registered as
# views under their own names.

STAGED_DEPARTURES_CTE = """
stg_departures AS (
    SELECT extracted_at, d.journey.id AS journey_id, d.stop_point.id AS stop_point_id,
           d.stop_point.name AS stop_name, d.line.id AS line_id, d.line.designation AS line_designation,
           d.line.transport_mode AS transport_mode, d.destination AS destination,
           d.direction_code AS direction_code, d.state AS state, d.scheduled AS scheduled,
           d.expected AS expected,
           (epoch_us(d.expected) - epoch_us(d.scheduled)) / 60000000.0 AS delay_minutes
    FROM (SELECT extracted_at, unnest(data.departures) AS d FROM raw_transit_departures))"""

DEPARTURES_MART_CTES = STAGED_DEPARTURES_CTE + """,
mart AS (
    SELECT journey_id, stop_point_id, stop_name, line_id, line_designation, transport_mode, destination,
           state, scheduled, expected, delay_minutes, extracted_at AS observed_at,
           coalesce(delay_minutes > 2, false) AS is_delayed,
           CASE WHEN delay_minutes IS NULL THEN NULL WHEN delay_minutes <= 2 THEN 'on_time'
                WHEN delay_minutes <= 5 THEN 'slight_delay' ELSE 'significant_delay' END AS delay_category,
           CASE WHEN hour(scheduled) BETWEEN 6 AND 9 THEN 'morning_rush'
                WHEN hour(scheduled) BETWEEN 10 AND 15 THEN 'midday'
                WHEN hour(scheduled) BETWEEN 16 AND 18 THEN 'evening_rush' ELSE 'night' END AS time_of_day,
           coalesce(hour(scheduled) BETWEEN 6 AND 9 OR hour(scheduled) BETWEEN 16 AND 18, false) AS is_peak
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY journey_id, stop_point_id
                 ORDER BY extracted_at DESC, expected DESC NULLS LAST, stop_name DESC NULLS LAST,
                          line_id DESC NULLS LAST, line_designation DESC NULLS LAST,
                          transport_mode DESC NULLS LAST, destination DESC NULLS LAST, state DESC NULLS LAST,
                          scheduled DESC NULLS LAST, delay_minutes DESC NULLS LAST) AS rn
          FROM stg_departures WHERE journey_id IS NOT NULL AND stop_point_id IS NOT NULL)
    WHERE rn = 1)"""

STAGE_TRANSIT_LINES_SQL = """
WITH l AS (SELECT extracted_at, unnest(data) AS l FROM raw_transit_lines),
r AS (
    SELECT l.id AS line_id, l.designation AS designation, upper(trim(l.transport_mode)) AS transport_mode,
           l.group_of_lines AS group_of_lines, extracted_at,
           row_number() OVER (PARTITION BY l.id ORDER BY extracted_at DESC, l.designation DESC NULLS LAST,
                              upper(trim(l.transport_mode)) DESC NULLS LAST,
                              l.group_of_lines DESC NULLS LAST) AS rn
    FROM l WHERE l.id IS NOT NULL)
SELECT line_id, designation, transport_mode, group_of_lines, extracted_at AS last_seen,
       coalesce(extracted_at = (SELECT max(extracted_at) FROM raw_transit_lines), false) AS in_latest
FROM r WHERE rn = 1"""

STAGE_TRANSIT_DEPARTURES_SQL = f"WITH {STAGED_DEPARTURES_CTE}\nSELECT * FROM stg_departures"

BUILD_TRANSIT_DEPARTURES_SQL = f"WITH {DEPARTURES_MART_CTES}\nSELECT * FROM mart"

DEPARTURES_BY_MODE_SQL = f"""WITH {DEPARTURES_MART_CTES}
SELECT upper(trim(transport_mode)) AS transport_mode, count(*) AS departures,
       count(*) FILTER (WHERE is_delayed) AS delayed, count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled,
       avg(delay_minutes) AS avg_delay_minutes
FROM mart GROUP BY 1"""

DELAY_BY_LINE_SQL = f"""WITH {DEPARTURES_MART_CTES}
SELECT line_id, max(line_designation) AS line_designation, count(*) AS departures,
       count(delay_minutes) AS with_estimate, avg(delay_minutes) AS avg_delay_minutes,
       max(delay_minutes) AS max_delay_minutes, stddev_samp(delay_minutes) AS stddev_delay_minutes,
       (count(*) FILTER (WHERE is_delayed))::DOUBLE / count(*) AS share_delayed
FROM mart GROUP BY line_id"""

DELAY_BY_STOP_SQL = f"""WITH {DEPARTURES_MART_CTES}
SELECT stop_point_id, max(stop_name) AS stop_name, count(*) AS departures, count(delay_minutes) AS with_estimate,
       count(*) FILTER (WHERE is_delayed) AS delayed, count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled,
       avg(delay_minutes) AS avg_delay_minutes,
       (count(*) FILTER (WHERE is_delayed))::DOUBLE / count(*) AS share_delayed
FROM mart GROUP BY stop_point_id"""

LINE_FREQUENCY_SQL = f"""WITH {DEPARTURES_MART_CTES}
SELECT line_id, stop_point_id, scheduled::DATE AS service_date, count(*) AS departures,
       min(scheduled) AS first_departure, max(scheduled) AS last_departure,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(scheduled)) - epoch_us(min(scheduled))) / 60000000.0
                                   / (count(*) - 1) END AS mean_headway_minutes
FROM mart WHERE line_id IS NOT NULL AND stop_point_id IS NOT NULL AND scheduled IS NOT NULL
GROUP BY 1, 2, 3"""

NEXT_DEPARTURES_SQL = f"""WITH {DEPARTURES_MART_CTES},
up AS (
    SELECT *, coalesce(expected, scheduled) AS departure_time FROM mart
    WHERE state IS DISTINCT FROM 'CANCELLED' AND coalesce(expected, scheduled) >= TIMESTAMP '2024-06-01 08:00:00')
SELECT * FROM (
    SELECT stop_point_id,
           row_number() OVER (PARTITION BY stop_point_id ORDER BY departure_time, journey_id NULLS LAST) AS rank,
           journey_id, line_designation, destination, departure_time, delay_minutes
    FROM up) WHERE rank <= 3"""

APPROX_DELAY_PERCENTILES_EXACT_SQL = f"""WITH {DEPARTURES_MART_CTES}
SELECT upper(trim(transport_mode)) AS transport_mode, count(*) AS departures,
       quantile_disc(delay_minutes, 0.5) AS p50, quantile_disc(delay_minutes, 0.9) AS p90,
       quantile_disc(delay_minutes, 0.99) AS p99
FROM mart WHERE delay_minutes IS NOT NULL GROUP BY 1"""

TRANSIT_WEATHER_SQL = f"""WITH {DEPARTURES_MART_CTES}, {LATEST_DAILY_CTES},
d AS (
    SELECT scheduled::DATE AS service_date, count(*) AS departures,
           count(*) FILTER (WHERE is_delayed) AS delayed, avg(delay_minutes) AS avg_delay_minutes
    FROM mart GROUP BY 1),
w AS (SELECT forecast_date, avg(temperature_avg_c) AS t, avg(precipitation_mm) AS p FROM latest GROUP BY 1)
SELECT d.service_date, d.departures, d.delayed, d.avg_delay_minutes, w.t AS temperature_avg_c,
       w.p AS precipitation_mm, w.p > 0 AS has_rain
FROM d LEFT JOIN w ON d.service_date = w.forecast_date"""

STOP_DELAY_TREND_SQL = f"""WITH {DEPARTURES_MART_CTES},
d AS (
    SELECT stop_point_id, scheduled::DATE AS service_date, max(stop_name) AS stop_name, count(*) AS departures,
           count(delay_minutes) AS with_estimate, avg(is_delayed::INT) AS share_delayed,
           avg(delay_minutes) AS avg_delay_minutes
    FROM mart WHERE scheduled IS NOT NULL GROUP BY 1, 2)
SELECT d.*, p.share_delayed AS previous_share_delayed, p.avg_delay_minutes AS previous_avg_delay_minutes
FROM d LEFT JOIN d p ON p.stop_point_id = d.stop_point_id AND p.service_date = (
    SELECT max(q.service_date) FROM d q WHERE q.stop_point_id = d.stop_point_id AND q.service_date < d.service_date)"""

# A run of disrupted journeys has the same difference between the places among all journeys and among disrupted ones.
LINE_DISRUPTIONS_SQL = f"""WITH {DEPARTURES_MART_CTES},
j AS (
    SELECT line_id, journey_id, min(scheduled) AS start, min(scheduled)::DATE AS service_date,
           coalesce(bool_or(is_delayed OR state = 'CANCELLED'), false) AS disrupted,
           coalesce(bool_or(state = 'CANCELLED'), false) AS cancelled, max(delay_minutes) AS delay
    FROM mart WHERE line_id IS NOT NULL AND scheduled IS NOT NULL GROUP BY 1, 2),
k AS (
    SELECT *, row_number() OVER (PARTITION BY line_id, service_date ORDER BY start, journey_id)
              - row_number() OVER (PARTITION BY line_id, service_date, disrupted ORDER BY start, journey_id) AS run
    FROM j),
r AS (
    SELECT line_id, service_date, run, min(start) AS first_start, max(start) AS last_start, count(*) AS journeys,
           count(*) FILTER (WHERE cancelled) AS cancelled, max(delay) AS max_delay_minutes
    FROM k WHERE disrupted GROUP BY 1, 2, 3 HAVING count(*) >= 3)
SELECT line_id, service_date, row_number() OVER (PARTITION BY line_id, service_date ORDER BY run) AS disruption,
       first_start, last_start, journeys, cancelled, max_delay_minutes
FROM r"""

DEPARTURES_WITH_FORECAST_SQL = f"""WITH {DEPARTURES_MART_CTES},
h AS (SELECT * FROM ({STAGE_WEATHER_HOURLY_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
m AS (SELECT DISTINCT scheduled FROM mart WHERE scheduled IS NOT NULL),
l AS (
    SELECT m.scheduled, h.* FROM m JOIN h
    ON h.forecast_time = date_trunc('hour', m.scheduled) AND h.extracted_at <= m.scheduled AT TIME ZONE 'UTC'
    QUALIFY row_number() OVER (
        PARTITION BY m.scheduled, latitude, longitude
        ORDER BY extracted_at DESC, temperature_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
                 wind_speed_kmh DESC NULLS LAST) = 1),
w AS (
    SELECT scheduled, count(*) AS locations, max(extracted_at) AS forecast_issued_at, avg(temperature_c) AS temperature_c,
           avg(precipitation_mm) AS precipitation_mm, avg(wind_speed_kmh) AS wind_speed_kmh
    FROM l GROUP BY scheduled)
SELECT journey_id, stop_point_id, mart.scheduled, delay_minutes, coalesce(locations, 0) AS locations, forecast_issued_at,
       temperature_c, precipitation_mm, wind_speed_kmh
FROM mart LEFT JOIN w ON mart.scheduled = w.scheduled"""
