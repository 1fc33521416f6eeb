"""Column lists and types of the observation tables and the layers built from them."""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
TS = T.TimestampType()

KEY = ["station_id", "observation_time"]

# The nine measurements, in table order.
MEASUREMENTS = [
    "temperature_c", "dewpoint_c", "relative_humidity", "wind_direction_deg",
    "wind_speed_kmh", "wind_gust_kmh", "barometric_pressure_pa", "visibility_m",
    "precipitation_last_3h_mm",
]

# The 18 landing columns, in table order.
OBSERVATION_COLUMNS = (
    ["station_id", "station_name", "observation_time"] + MEASUREMENTS
    + ["weather_description", "longitude", "latitude", "elevation_m", "payload", "ingested_at"]
)

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField("station_id", S, False),
     T.StructField("station_name", S, True),
     T.StructField("observation_time", TS, False)]
    + [T.StructField(m, D, True) for m in MEASUREMENTS]
    + [T.StructField("weather_description", S, True),
       T.StructField("longitude", D, True),
       T.StructField("latitude", D, True),
       T.StructField("elevation_m", D, True),
       T.StructField("payload", S, False),
       T.StructField("ingested_at", TS, True)]
)

# Every double column of the landing table.
DOUBLE_COLUMNS = MEASUREMENTS + ["longitude", "latitude", "elevation_m"]

# Change records: the landing columns plus the log position and the operation.
CHANGE_COLUMNS = ["_seq", "_op", "_commit_ts"] + OBSERVATION_COLUMNS

# The 19 silver columns, in table order.
SILVER_COLUMNS = (
    ["station_id", "station_name", "observation_time_utc", "observation_date"]
    + MEASUREMENTS
    + ["is_raining", "weather_description", "longitude", "latitude", "elevation_m", "ingested_at"]
)

STATION_DAY_COLUMNS = ["station_id", "station_name", "observation_date", "was_raining",
                       "total_precip_mm", "first_observation", "last_observation"]
STATION_MONTH_COLUMNS = ["station_id", "month", "monthly_precip_mm", "days_with_data", "rainy_days"]
REGION_DAY_COLUMNS = ["observation_date", "region_was_raining"]
REGION_MONTH_COLUMNS = ["month", "rainy_days_in_month", "total_days_observed"]

FEED_POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType(), False),
    T.StructField("station_id", S, False),
    T.StructField("polled_at", TS, False),
    T.StructField("status_code", T.IntegerType(), True),
    T.StructField("body", S, True),
])
