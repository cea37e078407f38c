"""Column expressions built only from Spark's built-in functions."""

from ontime.functions.dates import days_in_month, flight_date
from ontime.functions.predicates import (
    arrived_on_time,
    departed_on_time,
    flown,
    fully_on_time,
    numeric_code,
    usable_code,
)
from ontime.functions.shares import percent, positive_flag, positive_part

__all__ = [
    "arrived_on_time",
    "days_in_month",
    "departed_on_time",
    "flight_date",
    "flown",
    "fully_on_time",
    "numeric_code",
    "percent",
    "positive_flag",
    "positive_part",
    "usable_code",
]
