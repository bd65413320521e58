"""Helpers for managing tables, views and schemas in the Spark catalog.

Identifiers are interpolated into SQL without escaping, so they must come from trusted configuration.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import Literal, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.storage import Storage, unique_name

log = logging.getLogger(__name__)


class Relation(NamedTuple):
    schema: str
    name: str
    kind: Literal["table", "view"]

    @property
    def full_name(self) -> str:
        return f"`{self.schema}`.`{self.name}`"


def to_sql_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal, or as NULL if it is ``None``."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    location_clause = f" LOCATION {to_sql_literal(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{location_clause}")


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Create or replace a table from ``df``. An existing table stays readable until its replacement is written."""
    spark = df.sparkSession
    existing_table = (
        spark.catalog.getTable(table) if spark.catalog.tableExists(table) else None
    )
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    is_managed = existing_table is not None and existing_table.tableType == "MANAGED"
    if not is_managed and (fallback_location := _get_fallback_location(spark, table)):
        writer = writer.option("path", fallback_location)
    new_table = unique_name(table) if existing_table else table
    writer.saveAsTable(new_table, format="parquet", partitionBy=list(partition_by))
    if existing_table:
        spark.sql(f"DROP TABLE {table}")
        spark.sql(f"ALTER TABLE {new_table} RENAME TO {table}")
        if partition_by:
            # Spark's in-memory catalog moves the files on rename, but does not update the partition locations.
            spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def _get_fallback_location(spark: SparkSession, table: str) -> str | None:
    """Return a unique location for a new table if its default location holds files unknown to the catalog.

    A killed job can leave such orphaned files. They may belong to someone else, so they are logged, not deleted.
    """
    schema, _, name = table.lower().rpartition(".")
    schema_location = spark.catalog.getDatabase(
        schema or spark.catalog.currentDatabase()
    ).locationUri
    default_location = f"{unquote(schema_location)}/{name}"
    if not any(Storage(spark).glob(f"{default_location}/*")):
        return None
    log.warning(
        "%s holds files of no table, so %s is stored beside it", default_location, table
    )
    return unique_name(default_location)


def create_table(
    template_df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    comments: Mapping[str, str] | None = None,
) -> None:
    """Create an empty Parquet table with the schema of ``template_df`` if it does not already exist."""
    schema = StructType()
    for field in template_df.schema:
        comment = (comments or {}).get(field.name)
        schema.add(
            field.name,
            field.dataType,
            metadata={"comment": comment} if comment else None,
        )
    template_df.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') {_partition_clause(partition_by)}"
    )


def insert_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append to a table, matching columns by name.

    For tables created by this module, ``overwrite`` replaces only the partitions in ``df`` (dynamic overwrite).
    """
    df.select(*df.sparkSession.table(table).columns).write.insertInto(
        table, overwrite=overwrite
    )


def create_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Drop and recreate an external table over existing files, without copying or deleting any of them."""
    options_sql = ", ".join(
        f"{to_sql_literal(key)} {to_sql_literal(value)}"
        for key, value in (options or {}).items()
    )
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({schema}) USING {file_format} {f'OPTIONS ({options_sql})' if options_sql else ''} "
        f"{_partition_clause(partition_by)} LOCATION {to_sql_literal(Storage(spark).qualify(location))}"
    )


def add_partitions(
    spark: SparkSession,
    table: str,
    columns: Sequence[str],
    locations: Mapping[tuple, str],
) -> None:
    """Register partitions in the catalog. ``locations`` maps each tuple of partition values to its directory."""
    clauses = []
    for values, location in locations.items():
        spec = ", ".join(
            f"{column} = {to_sql_literal(value)}"
            for column, value in zip(columns, values)
        )
        clauses.append(f"PARTITION ({spec}) LOCATION {to_sql_literal(location)}")
    if clauses:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")


def create_view(
    spark: SparkSession, view: str, query: str, replace: bool = True
) -> None:
    """Create a persistent view. If ``replace`` is false, an existing view is left unchanged."""
    spark.sql(
        f"CREATE {'OR REPLACE VIEW' if replace else 'VIEW IF NOT EXISTS'} {view} AS {query}"
    )


def list_relations(spark: SparkSession, schemas: Iterable[str]) -> list[Relation]:
    """List the tables and views in ``schemas``, skipping schemas that do not exist."""
    relations = []
    for schema in filter(spark.catalog.databaseExists, schemas):
        views = _list_persistent_names(spark, f"SHOW VIEWS IN {schema}")
        for name in _list_persistent_names(spark, f"SHOW TABLES IN {schema}"):
            relations.append(
                Relation(schema, name, "view" if name in views else "table")
            )
    return relations


def _list_persistent_names(spark: SparkSession, show_statement: str) -> list[str]:
    """Return the names listed by a SHOW statement, excluding the session's temporary views, which have no schema."""
    return [name for schema, name, _ in spark.sql(show_statement).collect() if schema]


def drop_relations(spark: SparkSession, schemas: Iterable[str]) -> list[Relation]:
    """Drop all views and then all tables in ``schemas``, and return the dropped relations."""
    relations = sorted(
        list_relations(spark, schemas), key=lambda relation: relation.kind == "table"
    )
    for relation in relations:
        spark.sql(f"DROP {relation.kind.upper()} IF EXISTS {relation.full_name}")
    return relations


def _partition_clause(columns: Sequence[str]) -> str:
    return f"PARTITIONED BY ({', '.join(columns)})" if columns else ""
