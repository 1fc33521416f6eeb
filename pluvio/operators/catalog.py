"""Publishing layers by name, for sessions to come.

A published view or table belongs to the catalog, not to the session that made it. With a shared
metastore the names also outlive the application. Every run has a database of its own, so runs don't
replace each other's names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.schemas import OBSERVATION_COLUMNS

CATALOG_SCHEMA = "layer string, column_name string, kind string, data_type string, table_rows bigint, filled_rows bigint"


class PublishedLayers:
    """The names ``bronze`` and ``silver`` in a database whose own data lie in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.database = os.path.basename(folder.rstrip("/")).replace("-", "_")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{folder.rstrip('/')}'")

    def name(self, layer: str) -> str:
        return f"`{self.database}`.{layer}"

    def publish_bronze(self, replica_path: str) -> None:
        """A view of the replica's live rows; it stores none and always shows the replica as it is."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name('bronze')} AS SELECT {', '.join(OBSERVATION_COLUMNS)} "
                       f"FROM parquet.`{replica_path}` WHERE _op IS NULL OR _op <> 'D'")

    def write_silver(self, silver: DataFrame) -> None:
        """Replace the silver table."""
        silver.write.mode("overwrite").saveAsTable(self.name("silver"))

    def columns(self) -> DataFrame:
        """What a new session finds: each layer's columns, with the rows that fill them."""
        later, found = self.spark.newSession(), []
        for layer in ("bronze", "silver"):
            rows = later.table(self.name(layer))
            kind = "view" if later.catalog.getTable(self.name(layer)).tableType == "VIEW" else "table"
            total, *filled = rows.agg(F.count(F.lit(1)), *[F.count(c) for c in rows.columns]).first()
            found += [(layer, column, kind, data_type, total, n) for (column, data_type), n in zip(rows.dtypes, filled)]
        return self.spark.createDataFrame(found, CATALOG_SCHEMA)
