"""Column expressions shared by the operators. All run JVM-side inside codegen."""

from millrace.functions.bands import (
    comfort_zone,
    customer_segment,
    delay_category,
    precipitation_category,
    rain_band,
    temperature_category,
    time_of_day,
    wind_category,
)
from millrace.functions.dates import day_of_week, is_weekend, month_start, parse_iso_date, utc_date
from millrace.functions.numeric import (
    load_time,
    money_avg,
    money_sum,
    money_total,
    round_half_away,
    safe_ratio,
    to_micros,
)

__all__ = [
    "comfort_zone", "customer_segment", "day_of_week", "delay_category",
     "is_weekend", "load_time", "money_avg", "money_sum",
    "money_total", "month_start", "parse_iso_date", "precipitation_category", "rain_band",
     "round_half_away", "safe_ratio", "temperature_category",
    "time_of_day", "to_micros", "utc_date", "wind_category",
]
