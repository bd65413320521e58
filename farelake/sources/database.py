"""JDBC access to a relational database. Executors transfer the data; the driver only issues SQL statements."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from farelake.storage import unique_name

log = logging.getLogger(__name__)

MAX_WRITE_ATTEMPTS = 3


class Database:
    """A JDBC database client.

    ``properties`` are Spark JDBC options such as ``user``; ``connections`` limits concurrent connections.
    Table names are interpolated into SQL without escaping, so they must come from trusted configuration.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **(properties or {}),
        }
        self.connections = connections
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                url, "unused", spark._jvm.PythonUtils.toScalaMap(self.properties)
            )
        )

    @contextmanager
    def _connect(self) -> Iterator:
        connection = self._dialect.createConnectionFactory(self._options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def quote(self, column: str) -> str:
        """Quote a column name the way Spark does when it creates a table."""
        return self._dialect.quoteIdentifier(column)

    def execute(self, *statements: str) -> int:
        """Execute statements in a single transaction and return the number of affected rows."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                affected_rows = sum(
                    connection.createStatement().executeLargeUpdate(sql)
                    for sql in statements
                )
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
            return affected_rows

    def count(self, table: str) -> int:
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result_set.next()
            return result_set.getLong(1)

    def has_table(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            schema, _, name = _normalize_identifier(metadata, table).rpartition(".")
            schema = schema or connection.getSchema()
            return _metadata_contains(
                metadata.getTables(None, schema, name, None),
                TABLE_SCHEM=schema,
                TABLE_NAME=name,
            )

    def create_schema(self, schema: str) -> None:
        """Create the schema if it does not exist."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            exists = _metadata_contains(
                metadata.getSchemas(),
                TABLE_SCHEM=_normalize_identifier(metadata, schema),
            )
        if not exists:
            self.execute(f"CREATE SCHEMA {schema}")

    def create_table(
        self,
        table: str,
        template_df: DataFrame,
        column_types: str = "",
        indexes: Sequence[str] = (),
    ) -> None:
        """Create an empty table, if absent, with the schema of ``template_df`` and an index per column in ``indexes``."""
        if not self.has_table(table):
            self._writer(template_df.limit(0), table, column_types).save()
            self._index(table, indexes)

    def read(self, table: str, predicates: Sequence[str] = ()) -> DataFrame:
        """Read the table, issuing one query per predicate in ``predicates``."""
        df = self.spark.read.jdbc(
            self.url,
            table,
            predicates=list(predicates) or None,
            properties=self.properties,
        )
        return df.coalesce(self.connections)

    def time_slices(
        self, table: str, time_column: str, num_partitions: int | None = None
    ) -> list[str]:
        """Return predicates that split a time column into ranges of similar row counts, plus one for nulls.

        Each predicate can use an index on the column. Bounds are derived from daily row counts computed in the
        database, so outlier timestamps do not skew the partitions.
        """
        num_partitions = min(num_partitions or self.connections, self.connections)
        if num_partitions < 2:
            return []
        column = self.quote(time_column)
        daily_stats_df = self.read(
            f"(SELECT MIN({column}) AS earliest, MAX({column}) AS latest, COUNT(*) AS total FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY CAST({column} AS DATE)) per_day"
        )
        bounds = [
            f"{{ts '{bound.isoformat(' ', 'seconds')}'}}"
            for bound in _compute_partition_bounds(
                sorted(daily_stats_df.collect()), num_partitions
            )
        ]
        if not bounds:
            return []
        range_predicates = [
            f"{column} >= {lower} AND {column} < {upper}"
            for lower, upper in zip(bounds, bounds[1:])
        ]
        return [
            f"{column} < {bounds[0]}",
            *range_predicates,
            f"{column} >= {bounds[-1]}",
            f"{column} IS NULL",
        ]

    def replace(
        self,
        df: DataFrame,
        table: str,
        *,
        batch_size: int = 10_000,
        column_types: str = "",
        indexes: Sequence[str] = (),
    ) -> int:
        """Overwrite the table with ``df`` and return the row count.

        Rows are loaded into a staging table, which is then swapped with the target in a single transaction.
        Readers never see a partial load, and a failed load leaves the existing table unchanged.
        """
        schema, separator, _ = table.rpartition(".")
        staging_table = f"{schema}{separator}{unique_name('load')}"
        self.create_table(staging_table, df, column_types)
        try:
            row_count = self.refill(df, staging_table, batch_size)
            self._index(staging_table, indexes)
            self.execute(
                *[f"DROP TABLE {table}"] * self.has_table(table),
                self._renaming(staging_table, table),
            )
        except BaseException:
            self.execute(f"DROP TABLE {staging_table}")
            raise
        return row_count

    def refill(
        self, df: DataFrame, staging_table: str, batch_size: int = 10_000
    ) -> int:
        """Truncate a staging table, load ``df`` into it and return the row count.

        Each task commits in its own transaction, so a task that fails just after committing writes duplicates
        when retried. The row count is therefore validated, and the load is retried on a mismatch.
        ``df`` should be materialized or cached, because it is counted before the write.
        """
        expected_count = df.count()
        for _ in range(MAX_WRITE_ATTEMPTS):
            self.execute(f"TRUNCATE TABLE {staging_table}")
            self._writer(df, staging_table).option("batchsize", batch_size).mode(
                "append"
            ).save()
            if (actual_count := self.count(staging_table)) == expected_count:
                return actual_count
            log.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                actual_count,
                expected_count,
            )
        raise OSError(
            f"{staging_table} did not end up with {expected_count} rows in {MAX_WRITE_ATTEMPTS} attempts"
        )

    def insert_unseen(
        self, target_table: str, staging_table: str, key: str, columns: Sequence[str]
    ) -> int:
        """Run an insert-only merge in a single database transaction and return the number of inserted rows."""
        column_list = ", ".join(map(self.quote, columns))
        key = self.quote(key)
        return self.execute(
            f"INSERT INTO {target_table} ({column_list}) SELECT {column_list} FROM {staging_table} incoming "
            f"WHERE NOT EXISTS (SELECT 1 FROM {target_table} kept WHERE kept.{key} = incoming.{key})"
        )

    def upsert(
        self,
        target_table: str,
        staging_table: str,
        keys: Sequence[str],
        columns: Sequence[str],
    ) -> int:
        """Update matched rows and insert unmatched rows with a single SQL MERGE in the database."""
        quoted_columns = [self.quote(column) for column in columns]
        quoted_keys = [self.quote(key) for key in keys]
        merge_condition = " AND ".join(
            f"kept.{name} = incoming.{name}" for name in quoted_keys
        )
        set_clause = ", ".join(
            f"{name} = incoming.{name}"
            for name in quoted_columns
            if name not in quoted_keys
        )
        insert_values = ", ".join(f"incoming.{name}" for name in quoted_columns)
        return self.execute(
            f"MERGE INTO {target_table} kept USING {staging_table} incoming ON {merge_condition} "
            f"WHEN MATCHED THEN UPDATE SET {set_clause} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_columns)}) VALUES ({insert_values})"
        )

    def _index(self, table: str, columns: Sequence[str]) -> None:
        for column in columns:
            self.execute(
                f"CREATE INDEX {unique_name(f'by_{column}')} ON {table} ({self.quote(column)})"
            )

    def _renaming(self, old_name: str, new_name: str) -> str:
        """Build the dialect-specific statement that renames a table within its schema."""
        jvm = self.spark._jvm
        with self._connect() as connection:
            name_parts = [
                _normalize_identifier(connection.getMetaData(), name).rpartition(".")
                for name in (old_name, new_name)
            ]
            namespace = self.spark.sparkContext._gateway.new_array(
                jvm.java.lang.String, 1
            )
            namespace[0] = (
                name_parts[0][0] or connection.getSchema() or connection.getCatalog()
            )
        identifier_class = jvm.org.apache.spark.sql.connector.catalog.Identifier
        return self._dialect.renameTable(
            *(identifier_class.of(namespace, name) for _, _, name in name_parts)
        )

    def _writer(
        self, df: DataFrame, table: str, column_types: str = ""
    ) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(
            **self.properties,
            url=self.url,
            dbtable=table,
            numPartitions=self.connections,
        )
        return (
            writer.option("createTableColumnTypes", column_types)
            if column_types
            else writer
        )


def _compute_partition_bounds(
    daily_stats: Sequence[tuple[datetime, datetime, int]], num_partitions: int
) -> list[datetime]:
    """Return timestamps that split the rows into equal partitions, assuming a uniform distribution within each day."""
    rows_per_partition = (
        sum(int(row_count) for *_, row_count in daily_stats) / num_partitions
    )
    bounds = []
    cumulative_count = 0
    for earliest, latest, row_count in daily_stats:
        while (
            len(bounds) < num_partitions - 1
            and (
                row_offset := rows_per_partition * (len(bounds) + 1) - cumulative_count
            )
            < row_count
        ):
            bounds.append(
                earliest + (latest - earliest) * (row_offset / int(row_count))
            )
        cumulative_count += int(row_count)
    return bounds


def _normalize_identifier(metadata, name: str) -> str:
    """Convert an unquoted identifier to the case in which the database stores it."""
    if metadata.storesUpperCaseIdentifiers():
        return name.upper()
    return name.lower() if metadata.storesLowerCaseIdentifiers() else name


def _metadata_contains(result_set, **expected_values: str | None) -> bool:
    """Check a JDBC metadata result set for an exact match, because JDBC's own filters use wildcards."""
    while result_set.next():
        if all(
            result_set.getString(column) == value
            for column, value in expected_values.items()
        ):
            return True
    return False
