"""Load the zone lookup table, treating ``NA``, ``N/A`` and empty strings as values rather than nulls."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from farelake.sinks import catalog
from farelake.sources.tables import ZONE_SCHEMA

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, quoted fields may span lines, and whitespace is significant.
ZONE_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def load_zones(
    spark: SparkSession, csv_path: str, parquet_path: str, table: str
) -> int:
    """Convert the zone CSV file to Parquet, replace the zone table with it, and return the row count.

    The load fails if the header does not match the schema or any record is malformed.
    """
    reader = spark.read.schema(ZONE_SCHEMA).options(
        **ZONE_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    reader.csv(csv_path).fillna("").write.parquet(parquet_path, mode="overwrite")
    catalog.replace_table(spark.read.schema(ZONE_SCHEMA).parquet(parquet_path), table)
    zone_count = spark.table(table).count()
    log.info("%s holds %d zones", table, zone_count)
    return zone_count
