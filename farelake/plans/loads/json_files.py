"""Convert trip CSV files to JSON array files and upsert them into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, Feed
from farelake.functions import strict_json
from farelake.functions.hashing import row_hash
from farelake.functions.parsing import parse_columns
from farelake.operators.dedup import deduplicate_by_key
from farelake.operators.frames import with_pushdown_barrier
from farelake.operators.lookup import broadcast_if_small
from farelake.plans.loads.staging import (
    ID_MONTH,
    ROW_ID,
    id_month,
    identity_columns,
    stage,
    stamped,
)
from farelake.session import run_concurrently
from farelake.sinks.named_files import write_named_files
from farelake.sinks.versioned import VersionedTable
from farelake.sources.csv_files import ALL_CSV_FILES, CsvFiles, split_fields
from farelake.sources.landing import Delivery
from farelake.sources.text import Documents, read_numbered
from farelake.storage import materialize

_MAX_LINE_NUMBER = 2**63 - 1
_RECORD_TYPE = "map<string,string>"


def convert_to_json_arrays(
    spark: SparkSession, source: str, destination: str, pattern: str = ALL_CSV_FILES
) -> None:
    """Write each CSV file as a JSON array of objects that map header names to untrimmed string values.

    Missing fields become null and extra fields are dropped. Objects are written one per line, so neither
    writing nor reading needs the whole array in memory. Existing JSON files are overwritten.
    """
    files = CsvFiles.read(spark, source, pattern, exact=False)
    first_line_numbers = files.lines.groupBy("file_name").agg(
        F.min("line_no").alias("first_no")
    )
    file_layouts = (
        files.headers.withColumn("names", split_fields("header"))
        .join(first_line_numbers, "file_name")
        .selectExpr(
            "file_name",
            "first_no",
            "array_distinct(names) AS keys",
            "transform(array_distinct(names), name -> int(array_position(names, name)) - 1) AS positions",
        )
    )
    record_json = F.to_json(
        F.map_from_arrays(
            "keys", F.transform("positions", lambda index: F.get("fields", index))
        )
    )
    separator = F.when(F.col("line_no") > F.col("first_no"), ",").otherwise("")
    object_lines = (
        with_pushdown_barrier(files.lines, fields=split_fields("line_text"))
        .join(
            broadcast_if_small(materialize(file_layouts, "json_layouts")), "file_name"
        )
        .select(
            "file_name", "line_no", F.concat(separator, record_json).alias("line_text")
        )
    )
    bracket_lines = files.headers.selectExpr(
        "file_name", f"stack(2, 1L, '[', {_MAX_LINE_NUMBER}L, ']')"
    )
    output_lines = object_lines.union(bracket_lines).withColumn(
        "file_name", F.regexp_replace("file_name", "csv$", "json")
    )
    write_named_files(output_lines, destination)


def read_json_arrays(spark: SparkSession, directory: str) -> DataFrame:
    """Read the output of ``convert_to_json_arrays`` as ``json_file``, ``position`` (1-based) and ``record``."""
    lines = read_numbered(spark, directory, "*.json").lines.filter(
        ~F.col("line_text").isin("[", "]")
    )
    return lines.selectExpr(
        "file_name AS json_file",
        "line_no - 1 AS position",
        f"from_json(trim(LEADING ',' FROM line_text), '{_RECORD_TYPE}') AS record",
    )


def _first_value_sql(columns: Sequence[str]) -> str:
    """Build a SQL expression for the record's first non-null value among ``columns``."""
    value_exprs = (
        f"get(texts, int(array_position(names, '{column}')) - 1)" for column in columns
    )
    return f"coalesce({', '.join(value_exprs)})"


def _with_keys_and_values(df: DataFrame) -> DataFrame:
    """Split the ``record`` map into arrays of lowercased keys and values, reversed so the last duplicate key wins."""
    keys = F.transform(F.map_keys("record"), F.lower)
    return with_pushdown_barrier(
        df, names=F.reverse(keys), texts=F.reverse(F.map_values("record"))
    )


def summarize_records(records: DataFrame) -> DataFrame:
    """Return each record's key count, null count and three sample fields, for spot-checking a conversion."""
    return _with_keys_and_values(records).selectExpr(
        "json_file",
        "position",
        "size(names) AS key_count",
        "size(texts) - size(array_compact(texts)) AS null_count",
        f"{_first_value_sql(['vendorid'])} AS vendorid",
        f"{_first_value_sql([feed.pickup for feed in FEEDS])} AS pickup_datetime",
        f"{_first_value_sql(['total_amount'])} AS total_amount",
    )


def explode_array_records(
    documents: DataFrame, columns: Sequence[str], every_file: bool = False
) -> DataFrame:
    """Explode each file's JSON array into one row per object, with its ``position`` and ``columns`` as strings.

    A file that is not a single complete array yields one row with its content in ``unreadable_text``.
    With ``every_file``, arrays that contain no objects are also included, as rows with a null ``position``.
    """
    json_text = F.col("json_text")
    records = (
        with_pushdown_barrier(
            documents, records=strict_json.parse_object_array(json_text, _RECORD_TYPE)
        )
        .select(
            "file_name",
            F.when(F.col("records").isNull(), json_text).alias("unreadable_text"),
            "records",
        )
        .select(
            "file_name",
            "unreadable_text",
            F.posexplode_outer("records").alias("position", "record"),
        )
        .withColumn("position", F.when(F.col("record").isNotNull(), F.col("position")))
        .filter(
            F.lit(every_file)
            | F.col("position").isNotNull()
            | F.col("unreadable_text").isNotNull()
        )
    )
    value_exprs = (f"{_first_value_sql([column])} AS {column}" for column in columns)
    return _with_keys_and_values(records).selectExpr(
        "file_name", "unreadable_text", "position", *value_exprs
    )


def upsert_json_files(
    spark: SparkSession,
    source: str,
    target: str,
    feed: Feed,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Upsert trips from JSON array files into a versioned table by row hash, and return the table.

    Original files are applied before corrections, and a match replaces the whole row. Within a batch, the last
    record of the last file wins. ``trips``, ``staging`` and ``quarantine`` are stored under ``target``.
    """
    table = VersionedTable(spark, f"{target}/trips", [ID_MONTH])
    column_types = feed.types(
        code="string", integer="int", distance="decimal(18,3)", money="decimal(18,2)"
    )
    typed_cols = parse_columns(
        {
            name: "string" if name == "trip_type" else dtype
            for name, dtype in column_types.items()
        }
    )
    key_cols = identity_columns(feed)

    def prepare_batch(batch: Delivery) -> DataFrame:
        documents = Documents(spark, source, batch.pattern("json"))
        parsed_df = explode_array_records(
            documents.filled(), feed.columns, every_file=True
        )
        staged_df = stage(parsed_df, f"{target}/staging/{batch.kind}")
        malformed_df = staged_df.filter(F.col("unreadable_text").isNotNull())
        quarantine_df = malformed_df.selectExpr(
            "file_name", "unreadable_text AS json_text"
        ).union(documents.empty(staged_df))
        quarantine_df.write.parquet(
            f"{target}/quarantine/batch={batch.label}", mode="overwrite"
        )
        valid_df = staged_df.filter(F.col("position").isNotNull())
        hashed_df = stamped(
            valid_df, row_hash(key_cols), [*typed_cols, id_month(key_cols), "position"]
        )
        return deduplicate_by_key(hashed_df, [ROW_ID], ["filename", "position"]).drop(
            "position"
        )

    for deduplicated_df in run_concurrently(
        spark, prepare_batch, Delivery.of(source, feed, year, month).batches()
    ):
        table.upsert(deduplicated_df, [ROW_ID])
    return table.read().drop(ID_MONTH)
