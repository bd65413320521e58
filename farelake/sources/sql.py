"""DuckDB SQL for reading the raw tables. Shared by the other ``sql`` modules and executed only in tests."""

from farelake.feeds import FEEDS

RAW_TRIPS = " UNION ALL BY NAME ".join(f"""SELECT '{feed.service_type}' AS service_type,
               {feed.pickup} AS pickup_datetime,
               {feed.dropoff} AS dropoff_datetime,
               * EXCLUDE ({feed.pickup}, {feed.dropoff})
        FROM {feed.table}""" for feed in FEEDS)

CSV_HEADERS = r"""
    SELECT file_name,
           regexp_extract(file_name, '^[a-z]+') AS source_taxi,
           regexp_extract(file_name, '(\d{4})-', 1)::INT AS source_year,
           regexp_extract(file_name, '-(\d\d)', 1)::INT AS source_month,
           ends_with(file_name, '_fix.csv') AS is_fix,
           string_split(lower(line_text), ',') AS names
    FROM trip_csv_lines WHERE line_no = 1
"""

CSV_LINES = f"""
    SELECT *, string_split(line_text, ',') AS fields
    FROM trip_csv_lines JOIN ({CSV_HEADERS}) USING (file_name)
    WHERE line_no > 1 AND line_text <> ''
"""

PICKUP_MONTH = "date_trunc('month', pickup_datetime)::DATE"


def field(name: str) -> str:
    """Build SQL that extracts a column's string value from a ``CSV_LINES`` row, or null if missing or empty."""
    if name in ("pickup_datetime", "dropoff_datetime"):
        return f"coalesce({field('tpep_' + name)}, {field('lpep_' + name)})"
    return f"nullif(fields[list_position(names, '{name}')], '')"


def try_cast_sql(expr: str, data_type: str, lenient: bool = False) -> str:
    """Build SQL that casts a string expression to the given Spark type, or to null if the cast fails."""
    if data_type == "string":
        return expr
    if data_type == "timestamp_ntz":
        pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)"
    if data_type in ("int", "bigint"):
        pattern = r"[+-]?(\d+\.?0*|\.0+)" if lenient else r"[+-]?\d+"
    trimmed_expr = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed_expr}, '{pattern}') THEN try_cast({trimmed_expr} AS {data_type}) END"
