"""Reports over hand-worked rows and, where the result is long, a plain Python version."""

from __future__ import annotations

import datetime as dt
import random
from statistics import fmean

import pytest

from millrace.operators import commerce, reports, transit, weather

ORDERS = ("order_id long, customer_id long, order_date string, product_name string, quantity long, unit_price double, "
          "status string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_cohorts_are_followed_over_later_months(spark):
    staged = commerce.stage_orders(spark.createDataFrame([
        (1, 1, "2023-12-31", "a", 1, 5.0, "pending"), (2, 1, "2024-01-01", "a", 2, 5.0, "completed"),
        (2, 1, "2024-01-01", "a", 2, 5.0, "completed"), (3, 2, "2023-12-01", "a", 1, None, "completed"),
        (4, 3, "2024-01-15", "a", 1, 3.0, "Completed"), (5, 2, "2024-12-05", "b", 1, 1.5, "completed"),
        (6, None, "2023-01-01", "a", 1, 9.0, "completed"), (7, 3, "bad", "a", 1, 9.0, "completed")], ORDERS))
    assert sorted(rows(reports.cohort_retention(staged))) == [
        (day("2023-12-01"), 0, 2, 2, 1.0, 0.0), (day("2023-12-01"), 1, 2, 1, 0.5, 20.0),
        (day("2023-12-01"), 12, 2, 1, 0.5, 1.5), (day("2024-01-01"), 0, 1, 1, 1.0, 0.0)]


@pytest.fixture(scope="module")
def shop(spark):
    orders = [(n, n % 3, f"2024-0{1 + n % 4}-10", "cd"[n % 2], n, 2.0, "completed") for n in range(1, 13)]
    orders += [(20, 9, "2024-01-10", "c", 100, 2.0, "completed"), (21, 1, None, "c", 1, None, "completed"),
               (22, 1, "2024-01-10", "e", None, 2.0, "completed"), (23, 1, "2024-01-10", "c", 50, 2.0, "pending")]
    mart = [(0, "VIP"), (1, "VIP"), (1, "VIP"), (2, "New")]
    products = [("P2", "c", 9.0), ("P1", "c", 0.5), ("P3", "e", 1.0), ("P4", "d", None)]
    return (commerce.stage_orders(spark.createDataFrame(orders, ORDERS)),
            spark.createDataFrame(mart, "customer_id long, customer_segment string"),
            spark.createDataFrame(products, "product_id string, product_name string, cost_price double"))


def test_product_sales_without_filters(shop):
    assert rows(reports.explore_product_sales(*shop)) == [
        (1, "c", 8, 4, 143, 284.0, 284.0 - 142 * 0.5), (2, "d", 6, 3, 36, 72.0, None), (3, "e", 1, 1, None, 0.0, 0.0)]
    assert rows(reports.explore_product_sales(*shop, k=1)) == [(1, "c", 8, 4, 143, 284.0, 213.0)]


def test_product_sales_filters_never_multiply_lines(spark, shop):
    # Customer 1 and product c are listed twice. Of customers 0 and 1, even order numbers bought c.
    names = spark.createDataFrame([("c",), ("c",), ("x",)], "product_name string")
    found = rows(reports.explore_product_sales(*shop, segment="VIP", products=names, start="2024-01-01", end="2024-03-10"))
    kept = [n for n in range(2, 13, 2) if n % 3 in (0, 1) and 1 + n % 4 <= 3]
    assert found == [(1, "c", len(kept), 2, sum(kept), 2.0 * sum(kept), 1.5 * sum(kept))]
    assert rows(reports.explore_product_sales(*shop, segment="unheard")) == []


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_monthly_report_counts_ids_apart(spark):
    # Several distinct counts in one aggregate hold every line in memory once for each of them.
    staged = commerce.stage_orders(spark.createDataFrame([
        (1, 1, "2024-01-05", "a", 1, 2.0, "completed"), (1, 1, "2024-01-05", "b", 1, 3.0, "pending"),
        (2, 1, "2024-01-09", "a", 1, 4.0, None), (None, 2, "2024-01-09", "a", 1, 5.0, "completed"),
        (1, None, "2024-02-01", "a", 1, 6.0, "pending"), (3, 3, "bad", "a", 1, 7.0, "completed")], ORDERS))
    report = reports.revenue_over_time(staged)
    assert rows(report) == [(day("2024-01-01"), 4, 2, 1, 7.0, 2), (day("2024-02-01"), 1, 1, 0, 0.0, 0)]
    assert "count(distinct" not in plan(report)


def test_sales_cube_counts_ids_apart(spark):
    staged = commerce.stage_orders(spark.createDataFrame([
        (1, 1, "2024-01-05", "a", 1, 2.0, "completed"), (1, 1, "2024-01-05", "b", 2, 3.0, "completed"),
        (1, 2, "2024-02-05", "a", 3, 1.0, "completed"), (None, None, None, "x", None, 1.0, "completed"),
        (9, 9, "2024-01-05", "a", 1, 2.0, "pending")], ORDERS))
    mart = spark.createDataFrame([(1, "VIP"), (2, "VIP")], "customer_id long, customer_segment string")
    products = spark.createDataFrame([("P1", "a", "Lamps"), ("P2", "b", "Bolts")], "product_id string, product_name string, category string")
    cube = reports.sales_cube(staged, mart, products)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert found[False, False, False, None, None, None] == (4, 1, 2, 6, 11.0)
    assert found[False, True, False, None, "VIP", None] == (3, 1, 2, 6, 11.0)
    assert found[False, True, False, None, None, None] == (1, 0, 0, None, 0.0)
    assert found[False, False, True, None, None, "Lamps"] == (2, 1, 2, 4, 5.0)
    assert found[True, False, False, day("2024-01-01"), None, None] == (2, 1, 1, 3, 8.0)
    assert len(found) == 1 + 3 + 2 + 3 + 3 + 4 + 3 + 4 and "count(distinct" not in plan(cube)


def test_forecasts_are_judged_by_the_day_itself(spark):
    def said(place, date, issued, high, rain=0.0):
        return place, 1.0, day(date), dt.datetime.fromisoformat(issued), high, 1.0, rain, None

    daily = spark.createDataFrame([
        said(1.0, "2024-06-05", "2024-06-05 00:30", 20.0, 2.0), said(1.0, "2024-06-05", "2024-06-05 09:00", 22.0, None),
        said(1.0, "2024-06-05", "2024-06-04 09:00", 19.0), said(1.0, "2024-06-05", "2024-06-04 09:00", 19.0),
        said(1.0, "2024-06-05", "2024-06-04 08:00", 99.0), said(1.0, "2024-06-05", "2024-06-01 09:00", 30.0),
        said(2.0, "2024-06-05", "2024-06-04 09:00", 50.0), said(2.0, "2024-06-06", "2024-06-06 09:00", 10.0),
        said(2.0, "2024-06-06", "2024-06-05 23:59", 11.0, 1.5), said(2.0, "2024-06-06", "2024-06-07 09:00", 77.0)],
        "latitude double, longitude double, forecast_date date, extracted_at timestamp, temperature_max_c double, "
        "temperature_min_c double, precipitation_mm double, wind_speed_max_kmh double")
    assert rows(weather.forecast_accuracy_by_lead(daily)) == [(1, 2, 2.0, 0.0, 1.5, None), (4, 1, 8.0, 0.0, None, None)]


MART = ("journey_id long, stop_point_id long, stop_name string, line_id long, state string, scheduled timestamp_ntz, "
        "delay_minutes double, is_delayed boolean")


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-06-{text}")


def departure(journey, stop, when, delay=None, line=1, state=None, name=None):
    return journey, stop, name, line, state, when and at(when), delay, delay is not None and delay > 2


def test_a_stop_is_compared_with_its_previous_day(spark):
    mart = spark.createDataFrame([
        departure(1, 7, "01 08:00", 4.0, name="A"), departure(2, 7, "01 23:59", 0.0, name="B"), departure(3, 7, "09 08:00"),
        departure(4, 7, "10 00:00", 3.0), departure(5, 8, "02 08:00", state="CANCELLED"), departure(6, 8, None, 9.0)], MART)
    assert sorted(rows(transit.stop_delay_trend(mart)), key=lambda r: r[:2]) == [
        (7, day("2024-06-01"), "B", 2, 2, 0.5, 2.0, None, None), (7, day("2024-06-09"), None, 1, 0, 0.0, None, 0.5, 2.0),
        (7, day("2024-06-10"), None, 1, 1, 1.0, 3.0, 0.0, None), (8, day("2024-06-02"), None, 1, 0, 0.0, None, None, None)]


def test_disruptions_are_unbroken_runs(spark):
    draw = random.Random(2)
    given = [departure(n, stop, f"0{draw.randint(1, 2)} {draw.randint(6, 9):02}:{draw.randint(0, 5)}0",
                       draw.choice([None, 0.0, 5.0, 9.0]), draw.choice([1, 2, None]), draw.choice([None, "ATSTOP", "CANCELLED"]))
             for n in range(150) for stop in (1, 2)]
    journeys = {}
    for n, _, _, line, state, when, delay, delayed in given:
        if line is not None:
            j = journeys.setdefault((line, n), [when, False, False, None])
            j[0] = min(j[0], when)
            j[1] |= delayed or state == "CANCELLED"
            j[2] |= state == "CANCELLED"
            j[3] = max((d for d in (j[3], delay) if d is not None), default=None)
    expected = []
    for line, date in {(line, j[0].date()) for (line, _), j in journeys.items()}:
        run, number = [], 0
        ordered = sorted((j[0], n, *j[1:]) for (of, n), j in journeys.items() if (of, j[0].date()) == (line, date))
        for start, _, disrupted, cancelled, delay in [*ordered, (None, None, False, False, None)]:
            if disrupted:
                run.append((start, cancelled, delay))
                continue
            if len(run) >= 3:
                number += 1
                expected.append((line, date, number, run[0][0], run[-1][0], len(run), sum(c for _, c, _ in run),
                                 max((d for *_, d in run if d is not None), default=None)))
            run = []
    assert len(expected) > 10
    assert sorted(rows(transit.line_disruptions(spark.createDataFrame(given, MART)))) == sorted(expected)


def test_departures_get_the_forecast_issued_last_before_them(spark):
    draw = random.Random(4)
    departures = [departure(n, 1, f"01 {draw.randint(0, 5):02}:{draw.randint(0, 11) * 5:02}") for n in range(80)]
    departures += [departure(100, 1, None, 1.0), departure(101, 1, "20 08:00")]
    hourly = [(draw.choice([1.0, 2.0, 3.0, None]), 5.0, at(f"01 {draw.randint(0, 5):02}:00"),
               draw.choice([None, 0.1, 0.2, -7.3]), draw.choice([None, 0.0, 1.7]), draw.choice([None, 12.3]),
               at(f"01 {draw.randint(0, 5):02}:{draw.randint(0, 3) * 15:02}")) for _ in range(400)]
    hourly += hourly[:50] + [(1.0, 5.0, None, 1.0, 1.0, 1.0, at("01 00:00"))]

    def order(row):  # the last issued, on a tie the greatest values, nulls lowest
        return row[6], [(v is not None, v or 0.0) for v in row[3:6]]

    expected = []
    for journey, stop, *_, when, delay, _ in departures:
        latest = {}
        for row in hourly:
            if when and row[0] and row[2] == when.replace(minute=0) and row[6] <= when:
                latest[row[0]] = max(latest.get(row[0], row), row, key=order)
        means = [fmean(found) if (found := [r[k] for r in latest.values() if r[k] is not None]) else None for k in (3, 4, 5)]
        expected.append((journey, stop, when, delay, len(latest), max((r[6] for r in latest.values()), default=None), *means))
    found = transit.departures_with_forecast(spark.createDataFrame(departures, MART), spark.createDataFrame(
        hourly, "latitude double, longitude double, forecast_time timestamp_ntz, temperature_c double, "
                "precipitation_mm double, wind_speed_kmh double, extracted_at timestamp"))
    for got, wanted in zip(sorted(rows(found)), sorted(expected), strict=True):
        assert got[:6] == wanted[:6] and got[6:] == pytest.approx(wanted[6:], abs=1e-12), wanted
