"""Repair schema drift by rewriting affected lake months to the feed's declared schema."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

from farelake.feeds import FEEDS, FILE_MONTH_COLUMNS, Feed, Month
from farelake.functions.parsing import parse_exported
from farelake.functions.times import EPOCH
from farelake.operators.frames import local_rows, union_all
from farelake.plans.lake.ingest import PARTITION_COLUMNS
from farelake.session import run_concurrently
from farelake.sinks.folders import SafeRewrite
from farelake.sources.lake import FILE_MONTH_SQL, Lake
from farelake.tasks import Batches, map_batches, open_file

_FINDINGS_SCHEMA = """source_taxi string, source_year int, source_month int,
    rewritten boolean, missing_columns int, retyped_columns int"""


def repair_lake(
    spark: SparkSession,
    lake_root: str,
    feeds: Sequence[Feed] = FEEDS,
    tagged: bool = False,
) -> DataFrame:
    """Rewrite months in which a file lacks a declared column or stores it with a different case, position or type.

    Drift is detected from Parquet footers alone, and other months are left untouched. Missing columns and
    unparseable values become null; no rows are dropped. Extra columns, such as tags, do not count as drift, but
    a rewritten month keeps only the declared columns. If a run is interrupted, the next one recovers the missing
    data. Returns the drift findings and post-repair summary statistics for each non-empty month.
    """
    lake = Lake(spark, lake_root, tagged)
    findings = [
        row
        for rows in run_concurrently(
            spark, lambda feed: _repair_feed(lake, feed), feeds
        )
        for row in rows
    ]
    monthly_stats = (
        lake.read_united(feeds)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.avg("passenger_count").alias("avg_passenger_count"),
            F.sum("congestion_surcharge").alias("congestion_surcharge"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    return local_rows(spark, findings, _FINDINGS_SCHEMA).join(
        monthly_stats, PARTITION_COLUMNS
    )


def _repair_feed(lake: Lake, feed: Feed) -> list[tuple]:
    rewrite = SafeRewrite(
        lake.spark,
        lake.folder(feed),
        FILE_MONTH_COLUMNS,
        partial(lake.replace_months, feed),
    )
    rewrite.recover(lambda: lake.read(feed))
    declared_types = feed.types()
    findings = []
    paths_to_rewrite = defaultdict(list)
    for month, paths_by_schema in _group_files_by_schema(lake, feed).items():
        matched_fields = [
            _match_declared_fields(schema_json, feed) for schema_json in paths_by_schema
        ]
        missing = {
            name
            for fields in matched_fields
            for name in declared_types
            if name not in fields
        }
        retyped = {
            name
            for fields in matched_fields
            for name, field in fields.items()
            if _field_type_name(field) != declared_types[name]
        }
        has_drift = bool(retyped) or any(
            [field.name for field in fields.values()] != list(declared_types)
            for fields in matched_fields
        )
        findings.append((feed.name, *month, has_drift, len(missing), len(retyped)))
        for schema_json, paths in paths_by_schema.items() if has_drift else ():
            paths_to_rewrite[schema_json] += paths
    if paths_to_rewrite:
        rewrite.run(
            union_all(
                _read_conformed(lake.spark, feed, schema_json, paths)
                for schema_json, paths in paths_to_rewrite.items()
            )
        )
    return findings


def _group_files_by_schema(lake: Lake, feed: Feed) -> dict[Month, dict[str, list[str]]]:
    """Group paths by month and schema JSON: the month's directory, or individual files if it has mixed schemas."""

    def read_footers(batches: Batches) -> Batches:
        for batch in batches:
            schemas = []
            for path in batch["path"].to_pylist():
                with open_file(path) as file:
                    schemas.append(
                        from_arrow_schema(
                            pq.read_schema(file), prefer_timestamp_ntz=True
                        ).json()
                    )
            yield batch.append_column("layout", pa.array(schemas, pa.string()))

    listing = lake.files(feed).select(*FILE_MONTH_COLUMNS, "path")
    file_schemas = map_batches(
        listing, read_footers, f"{listing.schema.toDDL()}, layout string"
    )
    has_mixed_schemas = F.count("*").over(Window.partitionBy(*FILE_MONTH_COLUMNS)) > 1
    grouped_df = file_schemas.groupBy(*FILE_MONTH_COLUMNS, "layout").agg(
        F.collect_list("path").alias("paths")
    )
    schemas_by_month = defaultdict(dict)
    for year, month, schema_json, paths in grouped_df.withColumn(
        "paths", F.when(has_mixed_schemas, F.col("paths"))
    ).collect():
        schemas_by_month[Month(year, month)][schema_json] = paths or [
            lake.folder(feed, Month(year, month))
        ]
    return schemas_by_month


def _match_declared_fields(schema_json: str, feed: Feed) -> dict[str, StructField]:
    """Map declared column names to stored fields, matching case-insensitively and preserving stored order."""
    fields = StructType.fromJson(json.loads(schema_json))
    return {
        field.name.lower(): field
        for field in fields
        if field.name.lower() in feed.columns
    }


def _field_type_name(field: StructField) -> str:
    return field.dataType.simpleString()


def _read_conformed(
    spark: SparkSession, feed: Feed, schema_json: str, paths: Sequence[str]
) -> DataFrame:
    """Read files that share a schema and conform them to the feed's declared schema."""
    fields = {
        name: field
        for name, field in _match_declared_fields(schema_json, feed).items()
        if _field_type_name(field) != "void"
    }

    def conform_column(name: str, data_type: str) -> Column:
        if name not in fields:
            return F.lit(None).cast(data_type)
        value = F.col(fields[name].name)
        stored_type = _field_type_name(fields[name])
        if stored_type == "timestamp":
            value = F.timestamp_add("MICROSECOND", F.unix_micros(value), F.expr(EPOCH))
            stored_type = "timestamp_ntz"
        return (
            value
            if stored_type == data_type
            else parse_exported(value.cast("string"), data_type)
        )

    columns = (
        conform_column(name, data_type).alias(name)
        for name, data_type in feed.types().items()
    )
    stored_df = spark.read.schema(StructType(list(fields.values()))).parquet(*paths)
    return stored_df.select(*columns, *map(F.expr, FILE_MONTH_SQL))
