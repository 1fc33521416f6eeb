"""Decoding station feed documents with built-in JSON functions.

A feed document is a GeoJSON FeatureCollection; each feature holds
``geometry.coordinates`` ([longitude, latitude]) and ``properties``, where each
measurement is an object with a ``value``. Decoding uses explicit schemas and
``from_json`` only: no Python runs per row.

Parts are read as raw JSON text first, so that a missing member, a JSON null,
an empty object and an object without ``value`` stay distinguishable, and so
that ``payload`` keeps every member of ``properties``, including unknown ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.schemas import MEASUREMENTS as MEASUREMENT_COLUMNS

# Landing column -> member of `properties` holding an object with a `value`.
MEASUREMENT_MEMBERS = {
    "temperature_c": "temperature",
    "dewpoint_c": "dewpoint",
    "relative_humidity": "relativeHumidity",
    "wind_direction_deg": "windDirection",
    "wind_speed_kmh": "windSpeed",
    "wind_gust_kmh": "windGust",
    "barometric_pressure_pa": "barometricPressure",
    "visibility_m": "visibility",
    "precipitation_last_3h_mm": "precipitationLast3Hours",
    "elevation_m": "elevation",
}

# Landing column -> plain text member of `properties`.
TEXT_MEMBERS = {
    "station_id": "stationId",
    "station_name": "stationName",
    "weather_description": "textDescription",
}
TIMESTAMP_MEMBER = "timestamp"

DOCUMENT_SCHEMA = "struct<features: array<string>>"
FEATURE_SCHEMA = "struct<geometry: string, properties: string>"
GEOMETRY_SCHEMA = "struct<coordinates: array<string>>"
PROPERTIES_SCHEMA = "struct<" + ", ".join(
    [f"`{m}`: string" for m in list(TEXT_MEMBERS.values()) + [TIMESTAMP_MEMBER]]
    + [f"`{m}`: map<string, string>" for m in MEASUREMENT_MEMBERS.values()]) + ">"

# An ISO 8601 date-time that carries its UTC offset.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"

# Reasons a feature fails the landing rules, in the order they are tested.
REJECT_REASONS = ["no_properties", "no_geometry", "short_coordinates", "no_value",
                  "no_station_id", "no_timestamp", "bad_timestamp"]


def features_of(body: str | Column = "body") -> Column:
    """The ``features`` array of a document as raw JSON texts; null when absent or unreadable."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, DOCUMENT_SCHEMA)["features"]


def is_object(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))


def parse_timestamp(text: Column) -> Column:
    """Instant of an ISO date-time with offset; null when it is absent or impossible."""
    return F.when(text.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp"))


def decode_features(df: DataFrame, feature: str = "feature", keep: list[str] | None = None) -> DataFrame:
    """Decode the raw feature texts in column ``feature``.

    Returns ``keep`` columns, the landing columns (but ``ingested_at``) and
    ``reject_reason``, which is null for a valid feature. Each JSON text is
    parsed once, in its own projection, and the typed values read from it.
    """
    keep = list(keep or [])
    parts = F.from_json(F.col(feature), FEATURE_SCHEMA)
    staged = df.select(
        *keep,
        F.when(is_object(parts["properties"]), parts["properties"]).alias("_props_text"),
        F.when(is_object(parts["geometry"]), parts["geometry"]).alias("_geometry_text"))
    staged = staged.select(
        *keep, "_props_text", "_geometry_text",
        F.from_json("_props_text", PROPERTIES_SCHEMA).alias("_props"),
        F.from_json("_geometry_text", GEOMETRY_SCHEMA)["coordinates"].alias("_coords"))
    props, coords = F.col("_props"), F.col("_coords")
    ts_text = props[TIMESTAMP_MEMBER]
    staged = staged.withColumn("_observed", parse_timestamp(ts_text))
    observed = F.col("_observed")

    missing_value = F.lit(False)
    for member in MEASUREMENT_MEMBERS.values():
        m = props[member]
        missing_value = missing_value | F.coalesce(
            (F.size(m) > 0) & ~F.map_contains_key(m, "value"), F.lit(False))

    reason = (F.when(F.col("_props_text").isNull() | props.isNull(), F.lit("no_properties"))
              .when(F.col("_geometry_text").isNull(), F.lit("no_geometry"))
              .when(F.coalesce(F.size(coords) < 2, F.lit(True)), F.lit("short_coordinates"))
              .when(missing_value, F.lit("no_value"))
              .when(props[TEXT_MEMBERS["station_id"]].isNull(), F.lit("no_station_id"))
              .when(ts_text.isNull(), F.lit("no_timestamp"))
              .when(observed.isNull(), F.lit("bad_timestamp")))

    def value(member: str) -> Column:
        return props[member]["value"].try_cast("double")

    def coordinate(i: int) -> Column:
        return F.get(coords, i).try_cast("double")

    decoded = F.struct(
        props[TEXT_MEMBERS["station_id"]].alias("station_id"),
        props[TEXT_MEMBERS["station_name"]].alias("station_name"),
        observed.alias("observation_time"),
        *[value(MEASUREMENT_MEMBERS[c]).alias(c) for c in MEASUREMENT_COLUMNS],
        props[TEXT_MEMBERS["weather_description"]].alias("weather_description"),
        coordinate(0).alias("longitude"),
        coordinate(1).alias("latitude"),
        value(MEASUREMENT_MEMBERS["elevation_m"]).alias("elevation_m"),
        F.col("_props_text").alias("payload"),
        reason.alias("reject_reason"),
    )
    # Emitting the decoded row through a generator stops the optimizer from
    # pushing later filters below it, which would inline (and repeat) the JSON
    # parsing inside the filter; each text is parsed exactly once.
    return staged.select(*keep, F.inline(F.array(decoded)))
