"""Public-transit line register and departure boards.

Boards are polled in bursts, so one departure (journey at a stop) is observed many
times. The departures mart keeps the latest observation of each, chosen with a
combining ``max(struct)`` aggregate: the struct's field order is the tie-break order,
and partial aggregation collapses repeated polls before the shuffle even at a
heavily polled stop.

The delay thresholds and time-of-day bands are parameters with documented defaults:
a departure is delayed past 2 minutes, slightly delayed up to 5, and the rush hours
are 6-9 and 16-18.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import delay_category, safe_ratio, time_of_day, to_micros
from millrace.functions.numeric import MONEY_SCALE
from millrace.operators.ranking import top_k_per_group

DELAYED_AFTER_MINUTES = 2.0


def normalise_mode(col: Column) -> Column:
    """Transport mode with blanks trimmed and upper-cased (METRO, BUS, TRAIN, TRAM, FERRY)."""
    return F.upper(F.trim(col))


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in minutes as a double, exact to the microsecond; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def stage_transit_lines(envelopes: DataFrame) -> DataFrame:
    """One current row per line id, from the newest envelope that lists it."""
    lines = (envelopes.select("extracted_at", F.explode("data").alias("l"))
             .where(F.col("l.id").isNotNull()))
    newest = lines.groupBy(F.col("l.id").alias("line_id")).agg(F.max(F.struct(
        F.col("extracted_at").alias("last_seen"),
        F.col("l.designation").alias("designation"),
        normalise_mode(F.col("l.transport_mode")).alias("transport_mode"),
        F.col("l.group_of_lines").alias("group_of_lines"))).alias("_r"))
    latest_envelope = envelopes.agg(F.max("extracted_at").alias("_latest"))  # one row
    return (newest.crossJoin(F.broadcast(latest_envelope))
            .select("line_id", "_r.designation", "_r.transport_mode", "_r.group_of_lines",
                    "_r.last_seen",
                    F.coalesce(F.col("_r.last_seen") == F.col("_latest"), F.lit(False)).alias("in_latest")))


# Departure fields used downstream: output name, path inside a departure element.
DEPARTURE_FIELDS = (
    ("journey_id", "journey.id"),
    ("stop_point_id", "stop_point.id"),
    ("stop_name", "stop_point.name"),
    ("line_id", "line.id"),
    ("line_designation", "line.designation"),
    ("transport_mode", "line.transport_mode"),
    ("destination", "destination"),
    ("direction_code", "direction_code"),
    ("state", "state"),
    ("scheduled", "scheduled"),
    ("expected", "expected"),
)


def stage_transit_departures(envelopes: DataFrame) -> DataFrame:
    """One row per departure element of every envelope, with its delay in minutes.

    Each used field is taken from the departures array as its own parallel array and
    the arrays are zipped back into rows, so Parquet reads only those nested fields.
    """
    arrays = envelopes.select(
        "extracted_at", *[F.col(f"data.departures.{path}").alias(name) for name, path in DEPARTURE_FIELDS])
    rows = arrays.select("extracted_at",
                         F.inline(F.arrays_zip(*[F.col(name) for name, _ in DEPARTURE_FIELDS])))
    return rows.select(
        "extracted_at", *[name for name, _ in DEPARTURE_FIELDS],
        minutes_between(F.col("scheduled"), F.col("expected")).alias("delay_minutes"))


OBSERVATION_COLUMNS = ("stop_name", "line_id", "line_designation", "transport_mode", "destination",
                       "state", "scheduled", "delay_minutes")


def latest_observations(stg: DataFrame, columns=OBSERVATION_COLUMNS) -> DataFrame:
    """Per (journey_id, stop_point_id) of non-NULL ids: the observation with the greatest
    extracted_at, ties by the greatest expected (NULL lowest)."""
    pick = F.max(F.struct(F.col("extracted_at").alias("observed_at"), "expected", *columns))
    return (stg.where(F.col("journey_id").isNotNull() & F.col("stop_point_id").isNotNull())
            .groupBy("journey_id", "stop_point_id").agg(pick.alias("_r"))
            .select("journey_id", "stop_point_id", "_r.*"))


def departure_flags(delay: Column, scheduled: Column, delayed_after: float = DELAYED_AFTER_MINUTES):
    band = time_of_day(scheduled)
    return [
        F.coalesce(delay > delayed_after, F.lit(False)).alias("is_delayed"),
        delay_category(delay, on_time_max=delayed_after).alias("delay_category"),
        band.alias("time_of_day"),
        band.isin("morning_rush", "evening_rush").alias("is_peak"),
    ]


def transit_departures(stg: DataFrame, delayed_after: float = DELAYED_AFTER_MINUTES) -> DataFrame:
    """The departures mart: latest observation per journey and stop, with delay flags."""
    latest = latest_observations(stg)
    return latest.select(
        "journey_id", "stop_point_id", "stop_name", "line_id", "line_designation", "transport_mode",
        "destination", "state", "scheduled", "expected", "delay_minutes", "observed_at",
        *departure_flags(F.col("delay_minutes"), F.col("scheduled"), delayed_after))


def departures_by_mode(mart: DataFrame) -> DataFrame:
    return (mart.groupBy(normalise_mode(F.col("transport_mode")).alias("transport_mode")).agg(
                F.count(F.lit(1)).alias("departures"),
                F.count_if(F.col("is_delayed")).alias("delayed"),
                F.count_if(F.col("state") == "CANCELLED").alias("cancelled"),
                F.avg("delay_minutes").alias("avg_delay_minutes"))
            .orderBy(F.asc_nulls_last("transport_mode")))


def delay_by_line(mart: DataFrame) -> DataFrame:
    return (mart.groupBy("line_id").agg(
                F.max("line_designation").alias("line_designation"),
                F.count(F.lit(1)).alias("departures"),
                F.count("delay_minutes").alias("with_estimate"),
                F.avg("delay_minutes").alias("avg_delay_minutes"),
                F.max("delay_minutes").alias("max_delay_minutes"),
                F.stddev_samp("delay_minutes").alias("stddev_delay_minutes"),
                F.count_if(F.col("is_delayed")).alias("_delayed"))
            .withColumn("share_delayed", safe_ratio(F.col("_delayed"), F.col("departures")))
            .drop("_delayed"))


def delay_by_stop(mart: DataFrame) -> DataFrame:
    """Punctuality per stop: departures, estimates, delayed and cancelled counts, mean delay."""
    return (mart.groupBy("stop_point_id").agg(
                F.max("stop_name").alias("stop_name"),
                F.count(F.lit(1)).alias("departures"),
                F.count("delay_minutes").alias("with_estimate"),
                F.count_if(F.col("is_delayed")).alias("delayed"),
                F.count_if(F.col("state") == "CANCELLED").alias("cancelled"),
                F.avg("delay_minutes").alias("avg_delay_minutes"))
            .withColumn("share_delayed", safe_ratio(F.col("delayed"), F.col("departures"))))


def stop_delay_trend(mart: DataFrame) -> DataFrame:
    """Punctuality per stop and service day, next to the stop's previous day with departures, however long ago."""
    daily = (mart.where(F.col("scheduled").isNotNull())
             .groupBy("stop_point_id", F.to_date("scheduled").alias("service_date")).agg(
                 F.max("stop_name").alias("stop_name"),
                 F.count(F.lit(1)).alias("departures"),
                 F.count("delay_minutes").alias("with_estimate"),
                 (F.count_if(F.col("is_delayed")) / F.count(F.lit(1))).alias("share_delayed"),
                 F.avg("delay_minutes").alias("avg_delay_minutes")))
    days = Window.partitionBy("stop_point_id").orderBy("service_date")  # a row per day
    return daily.select("*", *(F.lag(c).over(days).alias(f"previous_{c}") for c in ("share_delayed", "avg_delay_minutes")))


def line_disruptions(mart: DataFrame, min_journeys: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_journeys`` delayed or cancelled journeys of a line on one day.

    Journeys follow each other by their earliest scheduled departure, ties by id. Every
    journey that was on time ends a run, so counting those before a journey numbers its run.
    """
    cancelled = F.col("state") == "CANCELLED"
    journeys = (mart.where(F.col("line_id").isNotNull() & F.col("scheduled").isNotNull())
                .groupBy("line_id", "journey_id").agg(
                    F.min("scheduled").alias("start"),
                    (F.count_if(F.col("is_delayed") | cancelled) > 0).alias("disrupted"),
                    (F.count_if(cancelled) > 0).alias("cancelled"),
                    F.max("delay_minutes").alias("max_delay_minutes"))
                .withColumn("service_date", F.to_date("start")))
    day = Window.partitionBy("line_id", "service_date")
    run = F.count_if(~F.col("disrupted")).over(
        day.orderBy("start", "journey_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (journeys.withColumn("run", run).where("disrupted").groupBy("line_id", "service_date", "run").agg(
                F.min("start").alias("first_start"), F.max("start").alias("last_start"),
                F.count(F.lit(1)).alias("journeys"), F.count_if("cancelled").alias("cancelled"),
                F.max("max_delay_minutes").alias("max_delay_minutes"))
            .where(F.col("journeys") >= min_journeys))
    return runs.select("line_id", "service_date", F.row_number().over(day.orderBy("run")).cast("bigint").alias("disruption"),
                       "first_start", "last_start", "journeys", "cancelled", "max_delay_minutes")


FORECAST_MEASURES = ("temperature_c", "precipitation_mm", "wind_speed_kmh")


def departures_with_forecast(mart: DataFrame, hourly: DataFrame) -> DataFrame:
    """Every departure with the forecast for its hour, as last issued before it, averaged over locations.

    Matching each departure with every location's forecasts would multiply the two. Instead
    each new forecast of a location is a change of the sums over all locations, and a
    running total of an hour's changes gives the means at any moment. The sums are of whole
    micro-units, so adding and taking away leaves no rounding errors.
    """
    place = ("latitude", "longitude", "forecast_time")
    issued = (hourly.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("forecast_time").isNotNull())
              .groupBy(*place, "extracted_at").agg(F.max(F.struct(*FORECAST_MEASURES)).alias("now")))
    versions = Window.partitionBy(*place).orderBy("extracted_at")
    changed = issued.withColumn("before", F.lag("now").over(versions))

    def change(measure: str) -> list[Column]:
        now, before = F.col(f"now.{measure}"), F.col(f"before.{measure}")
        value = F.coalesce(to_micros(now), F.lit(0)) - F.coalesce(to_micros(before), F.lit(0))
        return [F.sum(value).alias(f"{measure}_sum"),
                F.sum(now.isNotNull().cast("int") - before.isNotNull().cast("int")).alias(f"{measure}_n")]

    totals = ["locations", *(f"{m}_{part}" for m in FORECAST_MEASURES for part in ("sum", "n"))]
    changes = changed.groupBy(F.col("forecast_time").alias("hour"), F.col("extracted_at").alias("at")).agg(
        F.count_if(F.col("before").isNull()).alias("locations"), *(c for m in FORECAST_MEASURES for c in change(m)))
    moments = (mart.where(F.col("scheduled").isNotNull()).select("scheduled").distinct()
               .select(F.date_trunc("hour", "scheduled").cast("timestamp_ntz").alias("hour"),
                       F.col("scheduled").cast("timestamp").alias("at"), "scheduled"))
    # The default frame takes in all rows of the same moment, so a forecast counts from its very instant.
    until = Window.partitionBy("hour").orderBy("at")
    running = (changes.withColumn("issued", F.col("at")).unionByName(moments, allowMissingColumns=True)
               .select("scheduled", F.max("issued").over(until).alias("forecast_issued_at"),
                       *(F.coalesce(F.sum(t).over(until), F.lit(0)).alias(t) for t in totals))
               .where(F.col("scheduled").isNotNull()))
    means = [F.try_divide(F.col(f"{m}_sum") / MONEY_SCALE, F.col(f"{m}_n")).alias(m) for m in FORECAST_MEASURES]
    weather = running.select("scheduled", "locations", "forecast_issued_at", *means)
    return mart.join(weather, "scheduled", "left").select(
        "journey_id", "stop_point_id", "scheduled", "delay_minutes",
        F.coalesce("locations", F.lit(0)).cast("bigint").alias("locations"), "forecast_issued_at", *FORECAST_MEASURES)


def line_frequency(mart: DataFrame) -> DataFrame:
    """Departures per line, stop and service day, with the mean scheduled headway."""
    rows = mart.where(F.col("line_id").isNotNull() & F.col("stop_point_id").isNotNull()
                      & F.col("scheduled").isNotNull())
    per_day = rows.groupBy("line_id", "stop_point_id", F.to_date("scheduled").alias("service_date")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.min("scheduled").alias("first_departure"),
        F.max("scheduled").alias("last_departure"))
    headway = F.when(F.col("departures") > 1,
                     minutes_between(F.col("first_departure"), F.col("last_departure"))
                     / (F.col("departures") - 1))
    return per_day.withColumn("mean_headway_minutes", headway)


DEFAULT_NOW = dt.datetime(2024, 6, 1, 8, 0)


def next_departures(mart: DataFrame, now: dt.datetime = DEFAULT_NOW, k: int = 3) -> DataFrame:
    """Per stop, the next ``k`` non-cancelled departures at or after ``now`` (local time)."""
    departure_time = F.coalesce(F.col("expected"), F.col("scheduled"))
    upcoming = (mart.where(~F.col("state").eqNullSafe("CANCELLED"))
                .withColumn("departure_time", departure_time)
                .where(F.col("departure_time") >= F.lit(now).cast("timestamp_ntz")))
    ranked = top_k_per_group(upcoming, ["stop_point_id"],
                             [F.asc("departure_time"), F.asc_nulls_last("journey_id")], k)
    return ranked.select("stop_point_id", "rank", "journey_id", "line_designation", "destination",
                         "departure_time", "delay_minutes")


def transit_weather(mart: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Departures per service day next to the day's mean weather over locations.

    ``daily_weather`` has one row per day (forecast_date, temperature_avg_c,
    precipitation_mm); both sides are day-grain, so the join is small.
    """
    per_day = mart.groupBy(F.to_date("scheduled").alias("service_date")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(F.col("is_delayed")).alias("delayed"),
        F.avg("delay_minutes").alias("avg_delay_minutes"))
    weather = daily_weather.select(F.col("forecast_date").alias("service_date"),
                                   "temperature_avg_c", "precipitation_mm")
    return (per_day.join(weather, "service_date", "left")
            .withColumn("has_rain", F.col("precipitation_mm") > 0)
            .orderBy(F.asc_nulls_last("service_date")))


def approx_delay_percentiles(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 delay per mode; rank error at most ``1/accuracy`` of the rows."""
    rows = mart.where(F.col("delay_minutes").isNotNull())
    pct = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(normalise_mode(F.col("transport_mode")).alias("transport_mode"))
            .agg(F.count(F.lit(1)).alias("departures"), pct.alias("_p"))
            .select("transport_mode", "departures",
                    F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")))
