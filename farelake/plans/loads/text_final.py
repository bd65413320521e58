"""Bulk load through a string-typed staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import Feed
from farelake.functions.hashing import row_hash
from farelake.functions.parsing import parse_columns
from farelake.operators.merge import find_new_rows
from farelake.plans.loads.staging import ROW_ID, route_columns, stamped
from farelake.sinks import catalog
from farelake.sources.csv_files import open_delivery
from farelake.sources.landing import Delivery


def load_through_text(
    spark: SparkSession,
    source: str,
    schema: str,
    feed: Feed,
    year: int | None = None,
    month: int | None = None,
    skip_loaded: bool = False,
    quoted: bool = False,
) -> DataFrame:
    """Stage CSV files as strings, append them to a typed table, and return the typed table.

    No rows are rejected: unparseable values become null, and their raw text remains in staging.
    The row hash is computed from the raw text. Rerunning appends duplicates unless ``skip_loaded`` is set.
    With ``quoted``, fields may be double-quoted.
    """
    catalog.create_schema(spark, schema)
    staging_table = f"{schema}.{feed.table}_text"
    final_table = f"{schema}.{feed.table}_final"
    records = open_delivery(
        spark, Delivery.of(source, feed, year, month), quoted
    ).records(feed.columns)
    catalog.replace_table(records.drop("line_text"), staging_table)

    column_types = feed.types(code="string", integer="int", money="decimal(18,2)")
    typed_cols = parse_columns(column_types, plain=F.col("is_plain"))
    typed_df = stamped(
        spark.table(staging_table),
        row_hash(route_columns(feed), separator="|", form="HEX"),
        typed_cols,
    )
    catalog.create_table(typed_df, final_table)
    catalog.insert_into(
        (
            find_new_rows(spark.table(final_table), typed_df, [ROW_ID])
            if skip_loaded
            else typed_df
        ),
        final_table,
    )
    return spark.table(final_table)
