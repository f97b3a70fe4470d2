"""Weather forecasts: flatten API envelopes into daily and hourly rows, build the daily
mart, and derive the weather page's tables.

An envelope holds parallel arrays aligned by position. Flattening zips them
(``arrays_zip`` pads short arrays with NULL) and explodes the zipped array in the same
projection, so no shuffle is needed and Parquet reads only the nested fields used.
A location is (latitude, longitude); forecasts of one location overlap from one
extraction to the next, so "latest" views keep the newest extraction per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import (
    comfort_zone,
    day_of_week,
    is_weekend,
    load_time,
    money_sum,
    parse_iso_date,
    precipitation_category,
    rain_band,
    round_half_away,
    safe_ratio,
    temperature_category,
    utc_date,
    wind_category,
)
from millrace.operators.ranking import top_k_per_group

LOCATION = ("latitude", "longitude")

# Daily series of an envelope: output name, array field, element type.
DAILY_SERIES = (
    ("_time", "time", "string"),
    ("temperature_max_c", "temperature_2m_max", "double"),
    ("temperature_min_c", "temperature_2m_min", "double"),
    ("precipitation_mm", "precipitation_sum", "double"),
    ("wind_speed_max_kmh", "wind_speed_10m_max", "double"),
)

# Hourly series of an envelope: output name, array field, element type.
HOURLY_SERIES = (
    ("_time", "time", "string"),
    ("temperature_c", "temperature_2m", "double"),
    ("precipitation_mm", "precipitation", "double"),
    ("wind_speed_kmh", "wind_speed_10m", "double"),
    ("relative_humidity_pct", "relative_humidity_2m", "bigint"),
)


def series_columns(parent: str, series) -> list[Column]:
    """The arrays of ``parent`` as top-level columns; a NULL array becomes empty.

    Selecting the nested arrays first (before any generator) lets Parquet read only
    these fields of the envelope.
    """
    return [F.coalesce(F.col(f"{parent}.{field}"), F.array().cast(f"array<{kind}>")).alias(name)
            for name, field, kind in series]


def zip_series(series) -> Column:
    """Zip the series columns by position: max(length) elements, shorter arrays padded with NULL."""
    return F.arrays_zip(*[F.col(name) for name, _, _ in series])


def stage_weather_forecast(envelopes: DataFrame, now=None) -> DataFrame:
    """One row per envelope and daily position, with average temperature and bands."""
    arrays = envelopes.select(
        F.col("data.latitude").alias("latitude"),
        F.col("data.longitude").alias("longitude"),
        F.col("data.timezone").alias("timezone"),
        F.col("data.elevation").alias("elevation_m"),
        "extracted_at",
        *series_columns("data.daily", DAILY_SERIES),
    )
    flat = arrays.select("latitude", "longitude", "timezone", "elevation_m", "extracted_at",
                         F.inline(zip_series(DAILY_SERIES)))
    tmax, tmin = F.col("temperature_max_c"), F.col("temperature_min_c")
    return flat.select(
        parse_iso_date(F.col("_time")).alias("forecast_date"),
        "latitude", "longitude", "timezone", "elevation_m",
        tmax.alias("temperature_max_c"),
        tmin.alias("temperature_min_c"),
        round_half_away((tmax + tmin) / 2.0, 1).alias("temperature_avg_c"),
        "precipitation_mm", "wind_speed_max_kmh",
        precipitation_category(F.col("precipitation_mm")).alias("precipitation_category"),
        temperature_category(tmax).alias("temperature_category"),
        "extracted_at",
        load_time(now).alias("loaded_at"),
    )


def comfort_score(avg_c: Column, mm: Column, kmh: Column) -> Column:
    """50 + 1.5 * avg - 5 * mm - 0.3 * kmh, to 1 place, on the already rounded average."""
    return round_half_away(F.lit(50.0) + avg_c * 1.5 - mm * 5.0 - kmh * 0.3, 1)


def weather_daily(stg: DataFrame, now=None) -> DataFrame:
    """Row-wise mart over staged daily rows: range, wind band, calendar and comfort."""
    d = F.col("forecast_date")
    return stg.select(
        "forecast_date", "latitude", "longitude", "timezone", "elevation_m",
        "temperature_max_c", "temperature_min_c", "temperature_avg_c",
        (F.col("temperature_max_c") - F.col("temperature_min_c")).alias("temperature_range_c"),
        "temperature_category",
        "precipitation_mm", "precipitation_category",
        F.coalesce(F.col("precipitation_mm") > 0, F.lit(False)).alias("has_precipitation"),
        "wind_speed_max_kmh",
        wind_category(F.col("wind_speed_max_kmh")).alias("wind_category"),
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        day_of_week(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        comfort_score(F.col("temperature_avg_c"), F.col("precipitation_mm"),
                      F.col("wind_speed_max_kmh")).alias("weather_comfort_score"),
        "extracted_at",
        load_time(now).alias("updated_at"),
    )


def stage_weather_hourly(envelopes: DataFrame) -> DataFrame:
    """One row per envelope and hourly position; times are local wall-clock (NTZ)."""
    arrays = envelopes.select(
        F.col("data.latitude").alias("latitude"),
        F.col("data.longitude").alias("longitude"),
        F.col("data.timezone").alias("timezone"),
        "extracted_at",
        *series_columns("data.hourly", HOURLY_SERIES),
    )
    flat = arrays.select("latitude", "longitude", "timezone", "extracted_at",
                         F.inline(zip_series(HOURLY_SERIES)))
    return flat.select(
        "latitude", "longitude", "timezone",
        F.col("_time").try_cast("timestamp_ntz").alias("forecast_time"),
        "temperature_c", "precipitation_mm", "wind_speed_kmh", "relative_humidity_pct",
        "extracted_at",
    )


def hourly_weather_rollup(hourly: DataFrame) -> DataFrame:
    """Per location and local day, from the hourly series: hours covered, temperature
    range, precipitation total, strongest wind and mean humidity.

    Each hour is taken from its most recent extraction (ties: the greatest values,
    NULL lowest), with a combining ``max(struct)``, before the day is aggregated.
    """
    latest = (hourly.where(F.col("forecast_time").isNotNull())
              .groupBy(*LOCATION, "forecast_time").agg(F.max(F.struct(
                  "extracted_at", "temperature_c", "precipitation_mm", "wind_speed_kmh",
                  "relative_humidity_pct")).alias("_r")))
    return (latest.groupBy(*LOCATION, F.to_date("forecast_time").alias("forecast_date")).agg(
                F.count(F.lit(1)).alias("hours"),
                F.min("_r.temperature_c").alias("temperature_min_c"),
                F.max("_r.temperature_c").alias("temperature_max_c"),
                F.sum("_r.precipitation_mm").alias("precipitation_mm"),
                F.max("_r.wind_speed_kmh").alias("wind_speed_max_kmh"),
                F.avg("_r.relative_humidity_pct").alias("relative_humidity_avg_pct")))


def hourly_daily_consistency(stg_daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Daily extremes of each envelope against the extremes of its own hourly series.

    Per (location, extraction, day) present in both series: the daily maximum and
    minimum, the hourly maximum and minimum of that local day, the hours covered, and
    the gaps daily - hourly. Both sides are reduced per key before the join, so a
    repeated envelope does not multiply rows.
    """
    key = (*LOCATION, "extracted_at", "forecast_date")
    daily = (stg_daily.where(F.col("forecast_date").isNotNull()).groupBy(*key).agg(
        F.max("temperature_max_c").alias("daily_max_c"), F.min("temperature_min_c").alias("daily_min_c")))
    hours = (hourly.where(F.col("forecast_time").isNotNull())
             .groupBy(*LOCATION, "extracted_at", F.to_date("forecast_time").alias("forecast_date")).agg(
                 F.max("temperature_c").alias("hourly_max_c"), F.min("temperature_c").alias("hourly_min_c"),
                 F.count_distinct("forecast_time").alias("hours")))
    return (daily.join(hours, list(key))
            .select(*key, "daily_max_c", "hourly_max_c", "daily_min_c", "hourly_min_c", "hours",
                    (F.col("daily_max_c") - F.col("hourly_max_c")).alias("max_gap_c"),
                    (F.col("daily_min_c") - F.col("hourly_min_c")).alias("min_gap_c")))


LATEST_COLUMNS = ("timezone", "temperature_max_c", "temperature_min_c", "temperature_avg_c",
                  "precipitation_mm", "wind_speed_max_kmh", "temperature_category",
                  "precipitation_category", "wind_category", "day_of_week", "is_weekend",
                  "weather_comfort_score")


def latest_forecast_daily(wd: DataFrame) -> DataFrame:
    """Per location and day, the mart row of the most recent extraction.

    Ties on the extraction go to the greatest max, min, precipitation and wind (NULL
    lowest) - exactly the ordering of a struct, so one ``max(struct)`` picks the row
    and the aggregate combines partially before the shuffle.
    """
    pick = F.max(F.struct(
        "extracted_at", "temperature_max_c", "temperature_min_c", "precipitation_mm",
        "wind_speed_max_kmh", *[c for c in LATEST_COLUMNS if c not in (
            "temperature_max_c", "temperature_min_c", "precipitation_mm", "wind_speed_max_kmh")]))
    latest = (wd.where(F.col("forecast_date").isNotNull())
              .groupBy(*LOCATION, "forecast_date").agg(pick.alias("_r")))
    return latest.select(
        *LOCATION, "forecast_date",
        F.col("_r.extracted_at").alias("extracted_at"),
        F.datediff("forecast_date", utc_date(F.col("_r.extracted_at"))).cast("bigint").alias("lead_days"),
        *[F.col(f"_r.{c}").alias(c) for c in LATEST_COLUMNS],
    )


def forecast_revisions(wd: DataFrame) -> DataFrame:
    """Change of the max temperature and precipitation between first and last extraction.

    Reduced in two combining aggregates: first per (location, day, extraction), then per
    (location, day), where ``min_by``/``max_by`` pick the first and last extraction.
    """
    per_extraction = (wd.where(F.col("forecast_date").isNotNull())
                      .groupBy(*LOCATION, "forecast_date", "extracted_at")
                      .agg(F.max("temperature_max_c").alias("tmax"),
                           F.max("precipitation_mm").alias("precip")))
    per_day = (per_extraction.groupBy(*LOCATION, "forecast_date").agg(
        F.count(F.lit(1)).alias("extractions"),
        F.min_by("tmax", "extracted_at").alias("first_max_c"),
        F.max_by("tmax", "extracted_at").alias("last_max_c"),
        F.min_by("precip", "extracted_at").alias("first_precip_mm"),
        F.max_by("precip", "extracted_at").alias("last_precip_mm"))
        .where(F.col("extractions") >= 2))
    return per_day.select(
        *LOCATION, "forecast_date", "extractions",
        "first_max_c", "last_max_c", (F.col("last_max_c") - F.col("first_max_c")).alias("max_change_c"),
        "first_precip_mm", "last_precip_mm",
        (F.col("last_precip_mm") - F.col("first_precip_mm")).alias("precip_change_mm"))


DAILY_MEASURES = ("temperature_max_c", "temperature_min_c", "precipitation_mm", "wind_speed_max_kmh")


def forecast_accuracy_by_lead(wd: DataFrame) -> DataFrame:
    """Mean absolute miss of the daily forecasts per number of days ahead.

    A forecast is judged by the one issued on the day itself for the same location. Of
    several extractions on one day the last counts, ties as in ``latest_forecast_daily``;
    then a location's day has a row per lead, which a window compares without a join.
    """
    lead = F.datediff("forecast_date", utc_date(F.col("extracted_at"))).cast("bigint")
    issued = (wd.where(F.col("forecast_date").isNotNull())
              .groupBy(*LOCATION, "forecast_date", lead.alias("lead_days"))
              .agg(F.max(F.struct("extracted_at", *DAILY_MEASURES)).alias("said")))
    same_day = F.max(F.when(F.col("lead_days") == 0, F.col("said"))).over(Window.partitionBy(*LOCATION, "forecast_date"))
    judged = issued.withColumn("came", same_day).where((F.col("lead_days") >= 1) & F.col("came").isNotNull())
    names = ("temperature_max_error_c", "temperature_min_error_c", "precipitation_error_mm", "wind_error_kmh")
    return judged.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"),
        *(F.avg(F.abs(F.col(f"said.{m}") - F.col(f"came.{m}"))).alias(name)
          for m, name in zip(DAILY_MEASURES, names, strict=True))).orderBy("lead_days")


def forecast_table(latest: DataFrame) -> DataFrame:
    """The weather page's table: one row per location and day with comfort zone and rain band."""
    return latest.select(
        *LOCATION,
        F.col("forecast_date").alias("date"),
        "day_of_week", "is_weekend",
        F.col("temperature_min_c").alias("temp_min"),
        F.col("temperature_avg_c").alias("temp_avg"),
        F.col("temperature_max_c").alias("temp_max"),
        F.col("temperature_category").alias("temp_category"),
        F.col("precipitation_mm").alias("precipitation"),
        F.col("precipitation_category").alias("precip_category"),
        F.col("wind_speed_max_kmh").alias("wind"),
        "wind_category",
        F.col("weather_comfort_score").alias("comfort"),
        comfort_zone(F.col("weather_comfort_score")).alias("comfort_zone"),
        rain_band(F.col("precipitation_mm")).alias("rain_band"),
    )


def forecast_series(latest: DataFrame) -> DataFrame:
    """All forecast days of every location in date order, for the page's series charts."""
    return latest.orderBy("forecast_date", "latitude", "longitude")


def forecast_outlook(latest: DataFrame, days: int = 7) -> DataFrame:
    """Per location, its earliest ``days`` forecast days."""
    ranked = top_k_per_group(latest, LOCATION, [F.asc("forecast_date")], days, "day_rank")
    return ranked.select(*LOCATION, "day_rank", "forecast_date", "temperature_avg_c",
                         "precipitation_mm", "weather_comfort_score")


CURRENT_COLUMNS = ("temperature_max_c", "temperature_min_c", "temperature_avg_c", "precipitation_mm",
                   "wind_speed_max_kmh", "temperature_category", "wind_category", "weather_comfort_score")


def current_conditions(latest: DataFrame) -> DataFrame:
    """Per location, its earliest forecast day (a combining ``min(struct)`` aggregate)."""
    first = latest.groupBy(*LOCATION).agg(F.min(F.struct("forecast_date", *CURRENT_COLUMNS)).alias("_r"))
    return first.select(
        *LOCATION, F.col("_r.forecast_date").alias("forecast_date"),
        *[F.col(f"_r.{c}").alias(c) for c in CURRENT_COLUMNS],
        comfort_zone(F.col("_r.weather_comfort_score")).alias("comfort_zone"))


def weekend_comparison(latest: DataFrame) -> DataFrame:
    return (latest.groupBy("is_weekend").agg(
                F.count(F.lit(1)).alias("days"),
                F.avg("temperature_avg_c").alias("avg_temperature_c"),
                F.avg("precipitation_mm").alias("avg_precipitation_mm"),
                F.avg("wind_speed_max_kmh").alias("avg_wind_kmh"),
                F.avg("weather_comfort_score").alias("avg_comfort"))
            .orderBy("is_weekend"))


# Plausible ranges of the daily mart: (rule, low, high); NULL passes.
RANGE_RULES = (
    ("temperature_max_c", -50.0, 50.0),
    ("temperature_min_c", -50.0, 50.0),
    ("precipitation_mm", 0.0, None),
)


def weather_range_check(wd: DataFrame, rules=RANGE_RULES) -> DataFrame:
    """One row per (mart row, broken range rule)."""
    def broken(col, lo, hi):
        c = F.col(col)
        cond = c < lo if hi is None else ~c.between(lo, hi)
        return F.when(cond, F.struct(F.lit(col).alias("rule"), c.cast("double").alias("value")))
    hits = F.filter(F.array(*[broken(*r) for r in rules]), lambda x: x.isNotNull())
    return (wd.select(F.explode(hits).alias("_h"), *LOCATION, "forecast_date", "extracted_at")
            .select("_h.rule", "_h.value", *LOCATION, "forecast_date", "extracted_at"))


def forecast_key_check(wd: DataFrame) -> DataFrame:
    """Location-days held more than once, with the extractions and exact repeats behind them.

    Three combining aggregates, each shrinking the data: distinct rows (all columns but
    ``updated_at``), then per extraction, then per location-day.
    """
    cols = [c for c in wd.columns if c != "updated_at"]
    distinct_rows = wd.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_extraction = distinct_rows.groupBy(*LOCATION, "forecast_date", "extracted_at").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    per_day = per_extraction.groupBy(*LOCATION, "forecast_date").agg(
        F.sum("_rows").alias("rows"),
        F.count("extracted_at").alias("extractions"),
        F.sum("_distinct").alias("_distinct"))
    return (per_day.where(F.col("rows") >= 2)
            .select(*LOCATION, "forecast_date", F.col("rows").cast("bigint").alias("rows"),
                    "extractions",
                    (F.col("rows") - F.col("_distinct")).cast("bigint").alias("exact_repeats")))


def daily_weather_means(latest: DataFrame) -> DataFrame:
    """Per forecast day, the mean over locations of average temperature and precipitation."""
    return latest.groupBy("forecast_date").agg(
        F.avg("temperature_avg_c").alias("temperature_avg_c"),
        F.avg("precipitation_mm").alias("precipitation_mm"))


def sample_corr(x: Column, y: Column) -> Column:
    """Pearson correlation; NULL with fewer than 2 points or a constant side."""
    return safe_ratio(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def weather_sales_correlation(stg_orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Correlate daily completed revenue with the day's mean weather over shared dates."""
    revenue = (stg_orders.where(F.col("order_date").isNotNull())
               .groupBy(F.col("order_date").alias("day"))
               .agg(F.coalesce(money_sum(F.when(F.col("status") == "completed", F.col("line_total"))),
                               F.lit(0.0)).alias("revenue")))
    weather = daily_weather_means(latest).withColumnRenamed("forecast_date", "day")
    days = (revenue.join(weather, "day")
            .where(F.col("temperature_avg_c").isNotNull() & F.col("precipitation_mm").isNotNull()))
    return days.agg(
        F.count(F.lit(1)).alias("days"),
        sample_corr(F.col("temperature_avg_c"), F.col("revenue")).alias("corr_temperature"),
        sample_corr(F.col("precipitation_mm"), F.col("revenue")).alias("corr_precipitation"))
