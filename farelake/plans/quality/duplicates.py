"""Audits of duplicate records in the raw feeds and their effect on keys and totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, FILE_MONTH_COLUMNS, YELLOW, Feed
from farelake.functions.hashing import joined_text
from farelake.functions.times import calendar_micros, month_start, time_text
from farelake.operators.dedup import count_by_key, find_duplicate_keys
from farelake.operators.frames import union_all
from farelake.operators.lookup import enable_skew_join
from farelake.operators.proximity import cluster_nearby
from farelake.operators.sizing import summarize
from farelake.operators.skew import hot_key_condition
from farelake.plans.warehouse.staging import TRIP_KEY, rename, get_staged_column_names
from farelake.sources.tables import read_raw_trips, read_table

RESEND_TOLERANCE_SECONDS = 30

_TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
_LOCATION_COLUMNS = ("pulocationid", "dolocationid")

CANDIDATE_KEYS = {
    "start": ("vendorid", "pickup_datetime", "pulocationid"),
    "start_end": ("vendorid", *_TIME_COLUMNS, *_LOCATION_COLUMNS),
    "surrogate": (
        "vendorid",
        *_TIME_COLUMNS,
        *_LOCATION_COLUMNS,
        "fare_amount",
        "passenger_count",
        "trip_distance",
    ),
    "joined_text": ("joined_text",),
}


def duplicate_trip_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return key values that should identify a single trip but are duplicated in a raw feed."""
    keys = [
        "service_type",
        "vendorid",
        *_TIME_COLUMNS,
        *_LOCATION_COLUMNS,
        "store_and_fwd_flag",
        "ratecodeid",
    ]
    return find_duplicate_keys(read_raw_trips(spark, tables), keys, "row_count")


def distinct_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Drop exact duplicates from the yellow feed, keeping each distinct version with its row count."""
    return count_by_key(read_table(spark, tables, YELLOW.table), YELLOW.columns)


def _hash_second_of_year(time: str) -> Column:
    """Hash a timestamp, ignoring its fractional seconds and year.

    The ``joined_text`` key drops fractional seconds and has no separator between the vendor ID and the year.
    """
    return F.hash(
        *(extract(time) for extract in (F.month, F.day, F.hour, F.minute, F.second))
    )


def _flag_unique_records(df: DataFrame) -> DataFrame:
    """Deduplicate rows and set ``is_lone`` on those known to be unique on every candidate key.

    Records with both timestamps can only collide within the same pickup second, so one shuffle on that second
    covers both deduplication and the uniqueness check. Hot keys bypass that shuffle and are never flagged.
    """
    pickup_hash, dropoff_hash = map(_hash_second_of_year, _TIME_COLUMNS)
    is_hot_key = hot_key_condition(df, pickup_hash)
    hot_key_df = df.filter(is_hot_key).distinct().withColumn("is_lone", F.lit(False))

    def window_by(*key: Column | str) -> WindowSpec:
        return Window.partitionBy("pickup_second", "service_type", *key)

    # Put the ``start`` key columns first so that deduplication and the count by that key share one sort.
    start_key = CANDIDATE_KEYS["start"]
    dedup_window = window_by(
        *start_key, *df.drop("service_type", *start_key).columns
    ).orderBy("pickup_second")
    partitioned_df = (
        df.filter(~is_hot_key)
        .repartition(pickup_hash)
        .withColumn("pickup_second", pickup_hash)
    )
    deduped_df = partitioned_df.withColumn(
        "copy", F.row_number().over(dedup_window)
    ).filter(F.col("copy") == 1)

    # All other keys include ``start``, except ``joined_text``, which ends with the dropoff second and locations.
    text_suffix_key = (
        dropoff_hash,
        joined_text([F.col(name).cast("string") for name in _LOCATION_COLUMNS]),
    )
    is_start_unique, is_text_unique = (
        F.count("*").over(window_by(*key)) == 1 for key in (start_key, text_suffix_key)
    )
    has_timestamps = (
        F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
    )
    return deduped_df.select(
        *df.columns,
        (has_timestamps & is_start_unique & is_text_unique).alias("is_lone"),
    ).unionByName(hot_key_df)


def _count_by_candidate_keys(
    records: DataFrame, keys: Mapping[str, Sequence[str]], within: Sequence[str]
) -> DataFrame:
    """Count rows (``copies``) per value of each key and ``within`` group in one pass, labeled by ``key_name``."""
    columns = list(dict.fromkeys(column for key in keys.values() for column in key))

    def grouping_id(key: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in key
        )

    key_name_cases = (
        F.when(F.grouping_id() == grouping_id(key), name) for name, key in keys.items()
    )
    grouping_sets = [[*within, *key] for key in keys.values()]
    return records.groupingSets(grouping_sets, *within, *columns).agg(
        F.coalesce(*key_name_cases).alias("key_name"), F.count("*").alias("copies")
    )


def trip_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count key collisions (distinct records that would be wrongly merged) per feed and candidate key."""
    vendor, *locations = (
        F.col(name).cast("string") for name in ("vendorid", *_LOCATION_COLUMNS)
    )
    records = _flag_unique_records(
        read_raw_trips(spark, tables).drop(*FILE_MONTH_COLUMNS)
    )
    # Unique records only need a count. Null their keys so partial aggregation collapses them before the next shuffle.
    is_unique = F.col("is_lone")
    records = records.withColumns(
        {name: F.when(~is_unique, F.col(name)) for name in CANDIDATE_KEYS["surrogate"]}
    )
    records = records.withColumn(
        "joined_text", joined_text([vendor, *map(time_text, _TIME_COLUMNS), *locations])
    )
    key_counts = _count_by_candidate_keys(
        records, CANDIDATE_KEYS, ["service_type", "is_lone"]
    )
    group_size = F.when(is_unique, 1).otherwise(F.col("copies"))
    audit = key_counts.groupBy("service_type", "key_name").agg(
        F.sum("copies").alias("records"),
        F.sum(F.when(is_unique, F.col("copies")).otherwise(1)).alias("distinct_keys"),
        F.count_if(group_size > 1).alias("shared_keys"),
        F.max(group_size).alias("largest_group"),
    )
    return summarize(audit, "key_audit")


def _summarize_trip_versions(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the row count, distinct version count, raw revenue and staged revenue for each trip key."""
    columns = get_staged_column_names(feed)
    staged_version = F.max(
        F.struct(*(name for name in columns if name not in TRIP_KEY))
    )
    return (
        count_by_key(rename(raw_df, feed), columns)
        .groupBy(*TRIP_KEY)
        .agg(
            F.lit(feed.service_type).alias("service_type"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.sum(F.col("total_amount") * F.col("copies")).alias("raw_revenue"),
            staged_version["total_amount"].alias("staged_revenue"),
        )
    )


def layer_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile raw and staged rows by month, splitting the difference into exact duplicates and other versions."""
    trips = union_all(
        _summarize_trip_versions(read_table(spark, tables, feed.table), feed)
        for feed in FEEDS
    )
    return trips.groupBy(
        "service_type", month_start("pickup_datetime").alias("revenue_month")
    ).agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.col("copies") - F.col("versions")).alias("exact_copies"),
        F.sum(F.col("versions") - 1).alias("other_versions"),
        F.count("*").alias("staged_rows"),
        F.sum("raw_revenue").alias("raw_revenue"),
        F.sum("staged_revenue").alias("staged_revenue"),
    )


def cluster_resent_trips(
    trips: DataFrame, seconds: int = RESEND_TOLERANCE_SECONDS
) -> DataFrame:
    """Cluster records with the same vendor and route whose pickups and dropoffs are each at most ``seconds`` apart.

    Clustering is transitive, so two members of a cluster may be further apart. Returns each record in a cluster
    of two or more, with the timestamps of the cluster's earliest record and the cluster size.
    """
    route_key = ["service_type", "vendorid", *_LOCATION_COLUMNS]
    records = trips.select(*route_key, *_TIME_COLUMNS).dropna().distinct()
    points = records.withColumns(
        {axis: calendar_micros(time) for axis, time in zip("xy", _TIME_COLUMNS)}
    )
    members = cluster_nearby(points, route_key, "x", "y", seconds * 1_000_000)
    clusters = members.groupBy("cluster").agg(
        F.min(F.struct(*_TIME_COLUMNS)).alias("first"),
        F.count("*").alias("cluster_size"),
    )
    return members.join(
        enable_skew_join(clusters.filter(F.col("cluster_size") > 1)), "cluster"
    ).select(
        *records.columns,
        F.col("first.pickup_datetime").alias("cluster_pickup"),
        F.col("first.dropoff_datetime").alias("cluster_dropoff"),
        "cluster_size",
    )


def resent_trip_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Find near-duplicate trips resent with slightly different timestamps, which deduplication by key misses."""
    return cluster_resent_trips(read_raw_trips(spark, tables))
