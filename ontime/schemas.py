"""Fixed schemas of the inputs, the stored state and the mark.

Inputs are never schema-inferred: every scan binds these types by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 flight columns in source order, with the types they are read as.
FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("airline", T.StringType()),
    ("flight_number", T.StringType()),
    ("tail_number", T.StringType()),
    ("origin_airport", T.StringType()),
    ("destination_airport", T.StringType()),
    ("scheduled_airport", T.IntegerType()),
    ("departure_time", T.IntegerType()),
    ("departure_delay", T.IntegerType()),
    ("taxi_out", T.IntegerType()),
    ("wheels_off", T.IntegerType()),
    ("scheduled_time", T.StringType()),
    ("elapsed_air_time", T.StringType()),
    ("air_time", T.StringType()),
    ("air_distance", T.StringType()),
    ("wheels_on", T.IntegerType()),
    ("taxi_in", T.IntegerType()),
    ("scheduled_arrival", T.IntegerType()),
    ("arrival_time", T.IntegerType()),
    ("arrival_delay", T.IntegerType()),
    ("diverted", T.IntegerType()),
    ("cancelled", T.IntegerType()),
    ("cancellation_reason", T.StringType()),
    ("air_system_delay", T.IntegerType()),
    ("security_delay", T.IntegerType()),
    ("airline_delay", T.IntegerType()),
    ("late_aircraft_delay", T.IntegerType()),
    ("weather_delay", T.IntegerType()),
]

FLIGHT_COLUMN_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]

FLIGHTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_COLUMNS])

AIRLINES_SCHEMA = T.StructType(
    [
        T.StructField("iata_code", T.StringType(), True),
        T.StructField("airline", T.StringType(), True),
    ]
)

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType(), True)
        for n in ("iata_code", "airport", "city", "state", "country", "latitude", "longitude")
    ]
)

MARK_SCHEMA = T.StructType(
    [
        T.StructField("left_bound_date", T.DateType(), True),
        T.StructField("right_bound_date", T.DateType(), True),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("collected", T.StringType(), True),
        T.StructField("processed", T.DateType(), True),
    ]
)

# The five delay causes, in the order the source lists them.
DELAY_CAUSES: list[str] = [
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
]

DELAY_COUNT_COLUMNS: list[str] = [f"{c}_cnt" for c in DELAY_CAUSES]

# One-row delay totals: positive arrival minutes, positive minutes per cause,
# and the number of flights with positive minutes per cause.
DELAY_TOTAL_COLUMNS: list[str] = ["total_delay", *DELAY_CAUSES, *DELAY_COUNT_COLUMNS]

DELAY_TOTALS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType(), True) for c in DELAY_TOTAL_COLUMNS]
)


def keyed_count_schema(*keys: tuple[str, T.DataType]) -> T.StructType:
    """Schema of a keyed state table: the key columns and a 64-bit ``count``."""
    fields = [T.StructField(n, t, True) for n, t in keys]
    return T.StructType([*fields, T.StructField("count", T.LongType(), True)])
