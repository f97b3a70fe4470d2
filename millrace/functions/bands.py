"""Labelled bands. Each is a first-match CASE chain whose last label also takes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def precipitation_category(mm: Column) -> Column:
    """Daily precipitation: > 10 heavy, > 2 moderate, > 0 light, else dry."""
    return (F.when(mm > 10, "heavy_precipitation")
            .when(mm > 2, "moderate_precipitation")
            .when(mm > 0, "light_precipitation")
            .otherwise("dry"))


def temperature_category(max_c: Column) -> Column:
    """On the daily maximum: < 0 freezing, < 10 cold, < 20 mild, < 30 warm, else hot."""
    return (F.when(max_c < 0, "freezing")
            .when(max_c < 10, "cold")
            .when(max_c < 20, "mild")
            .when(max_c < 30, "warm")
            .otherwise("hot"))


def wind_category(kmh: Column) -> Column:
    """Maximum wind: < 5 calm, < 20 light, < 40 moderate, < 60 strong, else very_strong."""
    return (F.when(kmh < 5, "calm")
            .when(kmh < 20, "light")
            .when(kmh < 40, "moderate")
            .when(kmh < 60, "strong")
            .otherwise("very_strong"))


def comfort_zone(score: Column) -> Column:
    """Comfort score: >= 70 Good, >= 30 Moderate, else Poor."""
    return F.when(score >= 70, "Good").when(score >= 30, "Moderate").otherwise("Poor")


def rain_band(mm: Column) -> Column:
    """Chart band of precipitation: > 5 heavy, > 0 light, else none."""
    return F.when(mm > 5, "heavy").when(mm > 0, "light").otherwise("none")


def customer_segment(total_orders: Column) -> Column:
    """Segment on the order count before zero-fill.

    NULL (no orders at all) is 'No Orders', 1 'New', 2 to 5 'Regular', anything else
    'VIP' - including 0, which a customer whose order ids are all NULL gets.
    """
    return (F.when(total_orders.isNull(), "No Orders")
            .when(total_orders == 1, "New")
            .when(total_orders.between(2, 5), "Regular")
            .otherwise("VIP"))


def delay_category(delay_minutes: Column, on_time_max: float = 2.0, slight_max: float = 5.0) -> Column:
    """NULL without an estimate; on_time up to 2 minutes, slight_delay up to 5, else significant."""
    return (F.when(delay_minutes.isNull(), F.lit(None).cast("string"))
            .when(delay_minutes <= on_time_max, "on_time")
            .when(delay_minutes <= slight_max, "slight_delay")
            .otherwise("significant_delay"))


def time_of_day(ts: Column) -> Column:
    """Hour band of a departure: 6-9 morning_rush, 10-15 midday, 16-18 evening_rush, else night."""
    hour = F.hour(ts)
    return (F.when(hour.between(6, 9), "morning_rush")
            .when(hour.between(10, 15), "midday")
            .when(hour.between(16, 18), "evening_rush")
            .otherwise("night"))
