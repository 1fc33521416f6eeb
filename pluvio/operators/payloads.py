"""Looking into the raw properties that are stored beside the observation columns.

``payload`` is JSON text. It is parsed into Spark's variant type, which keeps each member's own type: the
text ``"{}"`` and an empty object stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.feed import MEASUREMENT_MEMBERS, TEXT_MEMBERS, TIMESTAMP_MEMBER, parse_timestamp
from pluvio.operators import replication
from pluvio.schemas import KEY

# How a column and its payload member can differ, in the order of the codes below.
OUTCOMES = ["equal_rows", "different_rows", "only_column", "only_payload"]


def member_inventory(obs: DataFrame, long_chars: int = 1000) -> DataFrame:
    """Per top-level payload member: rows having it, empty objects, null values and long texts.

    A member's length is that of its compact JSON text.
    """
    members = (obs.select(F.explode(F.try_variant_get(F.try_parse_json("payload"), "$", "map<string, variant>")).alias("member", "value"))
               .select("member", F.schema_of_variant("value").alias("type"), F.length(F.to_json("value")).alias("length"),
                       F.is_variant_null(F.try_variant_get("value", "$.value", "variant")).alias("no_value")))
    return members.groupBy("member").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("type") == "OBJECT<>").alias("empty_object_rows"),
        F.count_if(F.col("type").startswith("OBJECT") & F.coalesce("no_value", F.lit(False))).alias("null_value_rows"),
        F.count_if(F.col("length") > long_chars).alias("long_rows"))


def _outcome(column: Column, member: Column) -> Column:
    return (F.when(column.eqNullSafe(member), 0).when(column.isNotNull() & member.isNotNull(), 1)
            .when(column.isNotNull(), 2).otherwise(3).cast("tinyint"))


def payload_audit(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Per column of the replica: how often it agrees with the member of ``payload`` that it came from.

    Updates may change a column and leave the payload as it was. Missing members, nulls, empty objects and
    unreadable times count as no value; rows whose payload is no JSON object are left out. Columns are
    compared where the rows lie, so that finding each key's newest version moves only the outcomes.
    """
    props = F.col("props")
    columns = [*TEXT_MEMBERS, "observation_time", *MEASUREMENT_MEMBERS]
    members = [*[F.try_variant_get(props, f"$.{m}", "string") for m in TEXT_MEMBERS.values()],
               parse_timestamp(F.try_variant_get(props, f"$.{TIMESTAMP_MEMBER}", "string")),
               *[F.try_variant_get(props, f"$.{m}.value", "double") for m in MEASUREMENT_MEMBERS.values()]]

    used = [*columns, "payload"]
    versions = replication.snapshot_versions(snapshot, used).unionByName(replication.change_versions(changes, used))
    parsed = versions.withColumn("props", F.try_parse_json("payload"))
    is_object = F.coalesce(F.schema_of_variant("props").startswith("OBJECT"), F.lit(False))
    compared = parsed.select(*KEY, "_seq", "_op", F.when(is_object, F.array(*[_outcome(F.col(c), m) for c, m in zip(columns, members)])).alias("outcomes"))
    bronze = replication.live(replication.latest_versions(compared)).where(F.col("outcomes").isNotNull())
    counts = bronze.agg(*[F.count_if(F.col("outcomes")[i] == code).alias(f"{column}_{code}")
                          for i, column in enumerate(columns) for code in range(len(OUTCOMES))])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(column).alias("column_name"), *[F.col(f"{column}_{code}").alias(name) for code, name in enumerate(OUTCOMES)])
        for column in columns])))


# The same audit for DuckDB.
_PAIRS = [*[(c, f"payload ->> '$.{m}'") for c, m in TEXT_MEMBERS.items()],
          ("observation_time", f"TRY_CAST(payload ->> '$.{TIMESTAMP_MEMBER}' AS TIMESTAMPTZ)"),
          *[(c, f"TRY_CAST(payload ->> '$.{m}.value' AS DOUBLE)") for c, m in MEASUREMENT_MEMBERS.items()]]
PAYLOAD_AUDIT_SQL = """
WITH versions AS (
  SELECT * EXCLUDE (_commit_ts) FROM obs_changes UNION ALL BY NAME SELECT *, 0 AS _seq, NULL AS _op FROM observations),
bronze AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY station_id, observation_time ORDER BY _seq DESC) = 1),
live AS (
  SELECT * FROM bronze WHERE coalesce(_op, '') <> 'D' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END)
""" + " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count_if({c} IS NOT DISTINCT FROM {m}), count_if({c} <> {m}),
       count_if({c} IS NOT NULL AND {m} IS NULL), count_if({c} IS NULL AND {m} IS NOT NULL) FROM live""" for c, m in _PAIRS)

MEMBER_INVENTORY_SQL = """
WITH members AS (
  SELECT key AS member, payload -> ('$."' || key || '"') AS value
  FROM (SELECT payload, unnest(json_keys(payload)) AS key FROM observations WHERE json_valid(payload)))
SELECT member, count(*) AS rows, count_if(json_type(value) = 'OBJECT' AND len(json_keys(value)) = 0) AS empty_object_rows,
       count_if(json_type(value) = 'OBJECT' AND json_type(value, '$.value') = 'NULL') AS null_value_rows,
       count_if(length(CAST(value AS VARCHAR)) > 1000) AS long_rows
FROM members GROUP BY member
"""
