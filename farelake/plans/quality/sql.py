"""Independent DuckDB SQL reference queries for the data tests and audits, used to verify results in tests."""

from farelake.feeds import FEEDS, GREEN, YELLOW
from farelake.plans.quality.amounts import CHARGE_COLUMNS
from farelake.plans.quality.feeds import CODE_LOOKUPS, MEASURE_COLUMNS
from farelake.plans.quality.monitors import BIN_EDGES, FEE_COLUMNS
from farelake.plans.warehouse.sql import MONTHLY_ZONE_REVENUE, STAGED_TRIPS, TRIP_FACTS
from farelake.sources.sql import CSV_HEADERS, CSV_LINES, PICKUP_MONTH, RAW_TRIPS, field

_REQUIRED_COLUMNS = (
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
)
_ACCEPTED_VALUE_CONDITIONS = {
    "vendor_id": "vendor_id IN (1, 2) OR (vendor_id = 4 AND service_type = 'Yellow')",
    "ratecode_id": "ratecode_id BETWEEN 1 AND 6 OR ratecode_id = 99",
    "payment_type": "payment_type BETWEEN 1 AND 6",
    "store_and_forward_flag": "store_and_forward_flag IN ('Y', 'N')",
    "trip_type": "trip_type IN (1, 2)",
}
_STAGED_CTE = f"""
    WITH staged AS (SELECT 'stg_' || lower(service_type) || '_tripdata' AS model, * FROM ({STAGED_TRIPS}))
"""


def _union_all(selects) -> str:
    return "\nUNION ALL\n".join(selects)


def _test_results_sql(*selects: str) -> str:
    columns = "model, test_name, column_name, failures"
    return f"SELECT *, failures = 0 AS passed FROM ({_union_all(selects)}) results({columns})"


STAGING_TEST_RESULTS = _STAGED_CTE + _test_results_sql(
    *(
        f"SELECT model, 'not_null', '{name}', count(*) - count({name}) FROM staged GROUP BY 1"
        for name in _REQUIRED_COLUMNS
    ),
    *(
        f"""SELECT model, 'accepted_values', '{name}', count(DISTINCT {name}) FILTER (NOT ({condition}))
            FROM staged WHERE '{name}' <> 'trip_type' OR service_type = 'Green' GROUP BY 1"""
        for name, condition in _ACCEPTED_VALUE_CONDITIONS.items()
    ),
)

_MART_NAME = "fct_monthly_zone_revenue"
_MART_KEY = "pickup_zone,revenue_month,service_type"
_MART_REQUIRED_COLUMNS = {
    "fct_trips": ("trip_id", "service_type", *_REQUIRED_COLUMNS),
    _MART_NAME: (
        *_MART_KEY.split(","),
        "revenue_monthly_total_amount",
        "total_monthly_trips",
    ),
}

DUPLICATE_TRIP_IDS = f"""
    SELECT service_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
           dropoff_location_id, fare_amount, passenger_count, trip_distance, count(*) AS trips
    FROM ({STAGED_TRIPS}) GROUP BY ALL HAVING count(*) > 1
"""

MART_TEST_RESULTS = (
    f"WITH fct_trips AS ({TRIP_FACTS}), {_MART_NAME} AS ({MONTHLY_ZONE_REVENUE}) "
    + _test_results_sql(
        f"SELECT 'fct_trips', 'unique', 'trip_id', count(*) FROM ({DUPLICATE_TRIP_IDS})",
        f"""SELECT '{_MART_NAME}', 'unique_combination', '{_MART_KEY}', count(*)
        FROM (SELECT 1 FROM {_MART_NAME} GROUP BY {_MART_KEY} HAVING count(*) > 1)""",
        *(
            f"SELECT '{model}', 'not_null', '{name}', count(*) - count({name}) FROM {model}"
            for model, columns in _MART_REQUIRED_COLUMNS.items()
            for name in columns
        ),
        *(
            f"""SELECT '{model}', 'accepted_values', 'service_type', count(DISTINCT service_type)
            FROM {model} WHERE service_type NOT IN ('Green', 'Yellow')"""
            for model in _MART_REQUIRED_COLUMNS
        ),
    )
)

TRIPS_WITH_NULLS = _STAGED_CTE + _union_all(
    f"""SELECT model, '{name}' AS column_name, vendor_id, ratecode_id, pickup_datetime, dropoff_datetime,
               pickup_location_id, dropoff_location_id
        FROM staged WHERE {name} IS NULL"""
    for name in _REQUIRED_COLUMNS
)

UNEXPECTED_VALUES = _STAGED_CTE + _union_all(
    f"""SELECT model, '{name}' AS column_name, {name}::TEXT AS bad_value, count(*) AS trips
        FROM staged WHERE NOT ({condition}) GROUP BY ALL"""
    for name, condition in _ACCEPTED_VALUE_CONDITIONS.items()
)

DUPLICATE_TRIP_GROUPS = f"""
    SELECT service_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
           store_and_fwd_flag, ratecodeid, count(*) AS row_count
    FROM ({RAW_TRIPS}) GROUP BY ALL HAVING count(*) > 1
"""

DISTINCT_TRIPS = """
    SELECT * EXCLUDE (source_year, source_month), count(*) AS copies FROM yellow_tripdata GROUP BY ALL
"""

_TRIP_ENDPOINT_KEY = (
    "vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid"
)
_KEY_GROUPS = _union_all(
    f"SELECT service_type, '{name}' AS key_name, count(*) AS size FROM records GROUP BY service_type, {key}"
    for name, key in {
        "start": "vendorid, pickup_datetime, pulocationid",
        "start_end": _TRIP_ENDPOINT_KEY,
        "surrogate": f"{_TRIP_ENDPOINT_KEY}, fare_amount, passenger_count, trip_distance",
        "joined_text": """concat(vendorid, strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                                 strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
                                 pulocationid, dolocationid)""",
    }.items()
)

TRIP_KEY_AUDIT = f"""
    WITH records AS (SELECT DISTINCT * EXCLUDE (source_year, source_month) FROM ({RAW_TRIPS}))
    SELECT service_type, key_name, sum(size)::BIGINT AS records, count(*) AS distinct_keys,
           count(*) FILTER (size > 1) AS shared_keys, max(size) AS largest_group
    FROM ({_KEY_GROUPS}) GROUP BY ALL
"""

LAYER_RECONCILIATION = f"""
    WITH trips AS (SELECT * EXCLUDE (source_year, source_month) FROM ({RAW_TRIPS})),
    layers AS (
        SELECT 'raw' AS layer, service_type, pickup_datetime, total_amount FROM trips
        UNION ALL SELECT 'distinct', service_type, pickup_datetime, NULL FROM (SELECT DISTINCT * FROM trips)
        UNION ALL SELECT 'staged', service_type, pickup_datetime, total_amount FROM ({STAGED_TRIPS}))
    SELECT service_type, {PICKUP_MONTH} AS revenue_month,
           count(*) FILTER (layer = 'raw') AS raw_rows,
           count(*) FILTER (layer = 'raw') - count(*) FILTER (layer = 'distinct') AS exact_copies,
           count(*) FILTER (layer = 'distinct') - count(*) FILTER (layer = 'staged') AS other_versions,
           count(*) FILTER (layer = 'staged') AS staged_rows,
           sum(total_amount) FILTER (layer = 'raw') AS raw_revenue,
           sum(total_amount) FILTER (layer = 'staged') AS staged_revenue
    FROM layers GROUP BY ALL
"""

RESENT_TRIP_CLUSTERS = f"""
    WITH RECURSIVE records AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime) AS id
        FROM (SELECT DISTINCT service_type, vendorid, pulocationid, dolocationid,
                              pickup_datetime, dropoff_datetime FROM ({RAW_TRIPS}))
        WHERE COLUMNS(*) IS NOT NULL),
    links AS MATERIALIZED (
        SELECT a.id AS one, b.id AS other
        FROM records a JOIN records b USING (service_type, vendorid, pulocationid, dolocationid)
        WHERE abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 30000000
          AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 30000000),
    reached(id, member) AS (
        FROM links UNION SELECT id, other FROM reached JOIN links ON member = one),
    clusters AS (SELECT id, min(member) AS first_id, count(*) AS cluster_size FROM reached GROUP BY id)
    SELECT records.* EXCLUDE (id), head.pickup_datetime AS cluster_pickup,
           head.dropoff_datetime AS cluster_dropoff, cluster_size
    FROM records JOIN clusters USING (id) JOIN records head ON head.id = first_id
    WHERE cluster_size > 1
"""

UNKNOWN_CODES = f"WITH trips AS ({RAW_TRIPS}) " + _union_all(
    f"""SELECT service_type, '{name}' AS column_name, {name} AS code, count(*) AS row_count,
               min(make_date(source_year, source_month, 1)) AS first_file_month,
               max(make_date(source_year, source_month, 1)) AS last_file_month
        FROM trips WHERE {name} IS NOT NULL AND {name} NOT IN (SELECT {code_column} FROM {table}) GROUP BY ALL"""
    for name, (table, code_column) in CODE_LOOKUPS.items()
)

FILE_PERIOD_AUDIT = f"""
    WITH trips AS (SELECT *, make_date(source_year, source_month, 1) AS due FROM ({RAW_TRIPS})),
    files AS (SELECT service_type, due, max(pickup_datetime) AS latest FROM trips GROUP BY ALL),
    marks AS (
        SELECT service_type, due,
               (SELECT max(latest) FROM files earlier
                WHERE earlier.service_type = files.service_type AND earlier.due < files.due) AS high_water
        FROM files)
    SELECT service_type, source_year, source_month, count(*) AS row_count,
           count(*) - count(pickup_datetime) AS undated,
           count(*) FILTER ({PICKUP_MONTH} < due) AS before_month,
           count(*) FILTER ({PICKUP_MONTH} = due) AS in_month,
           count(*) FILTER ({PICKUP_MONTH} > due) AS after_month,
           high_water, count(*) FILTER (pickup_datetime <= high_water) AS behind_mark
    FROM trips JOIN marks USING (service_type, due) GROUP BY ALL
"""

TRIP_COLUMN_PROFILE = f"WITH trips AS ({RAW_TRIPS}) " + _union_all(
    f"""SELECT service_type, source_year, source_month, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(*) FILTER ({name} = 0) AS zero_count,
               count(*) FILTER ({name} < 0) AS negative_count, count(DISTINCT {name}) AS distinct_count,
               min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value, avg({name}) AS mean_value
        FROM trips GROUP BY ALL"""
    for name in MEASURE_COLUMNS
)

CSV_HEADER_DRIFT = f"""
    WITH files AS (
        SELECT *, if(source_taxi = 'green', {list(GREEN.columns)}, {list(YELLOW.columns)}) AS declared
        FROM ({CSV_HEADERS})),
    widths AS (SELECT file_name, len(fields) AS width FROM ({CSV_LINES}))
    SELECT file_name, source_taxi,
           [name FOR name IN declared IF name NOT IN names] AS missing_columns,
           [name FOR name IN names IF name NOT IN declared] AS extra_columns,
           [name FOR name IN names IF name IN declared] <> [name FOR name IN declared IF name IN names]
               AS reordered,
           data_lines, short_lines, long_lines
    FROM (SELECT files.*, count(width) AS data_lines, count(*) FILTER (width < len(names)) AS short_lines,
                 count(*) FILTER (width > len(names)) AS long_lines
          FROM files LEFT JOIN widths USING (file_name) GROUP BY ALL)
"""

_NUMERIC_CSV_FIELDS = _union_all(
    f"""SELECT source_taxi, '{name}' AS column_name, {data_type == "bigint"} AS is_integer,
               trim(coalesce({field(name)}, ''), ' ') AS text
        FROM lines WHERE source_taxi = '{feed.name}'"""
    for feed in FEEDS
    for name, data_type in feed.types().items()
    if data_type in ("bigint", "double")
)

CSV_CAST_FAILURES = rf"""
    WITH lines AS ({CSV_LINES}),
    classified AS (
        SELECT *, CASE WHEN text = '' THEN 'blank'
                       WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)') THEN 'invalid'
                       WHEN NOT is_integer OR NOT contains(text, '.') THEN 'valid'
                       WHEN regexp_matches(text, '\.0*$') THEN 'lenient' ELSE 'invalid' END AS outcome
        FROM ({_NUMERIC_CSV_FIELDS}))
    SELECT source_taxi, column_name, count(*) FILTER (outcome = 'blank') AS blank,
           count(*) FILTER (outcome = 'valid') AS valid,
           count(*) FILTER (outcome = 'lenient') AS lenient_only,
           count(*) FILTER (outcome = 'invalid') AS invalid
    FROM classified GROUP BY ALL
"""

CORRECTION_DIFF = f"""
    WITH lines AS (
        SELECT *, [source_taxi, source_year::TEXT, source_month::TEXT,
                   {", ".join(map(field, _TRIP_ENDPOINT_KEY.split(", ")))}] AS trip
        FROM ({CSV_LINES}))
    SELECT fix.file_name, fix.line_no,
           CASE WHEN count(earlier.line_no) = 0 THEN 'new'
                WHEN bool_or(earlier.line_text = fix.line_text) THEN 'unchanged' ELSE 'changed' END AS status,
           count(earlier.line_no) AS earlier_lines
    FROM (FROM lines WHERE is_fix) fix
    LEFT JOIN (FROM lines WHERE NOT is_fix) earlier ON earlier.trip IS NOT DISTINCT FROM fix.trip
    GROUP BY 1, 2
"""

JSON_FILE_CHECK = """
    SELECT file_name, strlen(json_text) AS size_bytes,
           coalesce(json_type(try_cast(json_text AS JSON)) = 'ARRAY', false) AS is_array,
           CASE WHEN is_array THEN json_array_length(try_cast(json_text AS JSON))::BIGINT END AS record_count
    FROM trip_json_files
"""

DELIVERY_DELAYS = f"""
    SELECT service_type, months_late, count(*) AS row_count, max(reached) AS share_delivered
    FROM (SELECT service_type,
                 date_diff('month', {PICKUP_MONTH}, make_date(source_year, source_month, 1))::INT
                     AS months_late,
                 cume_dist() OVER (PARTITION BY service_type ORDER BY months_late) AS reached
          FROM ({RAW_TRIPS}) WHERE pickup_datetime IS NOT NULL)
    GROUP BY ALL
"""

_CHARGES_SUM = " + ".join(
    f"coalesce({name}, 0)::DECIMAL(18, 6)" for name in CHARGE_COLUMNS
)

UNBALANCED_TOTALS = f"""
    SELECT service_type, vendor_id, {PICKUP_MONTH} AS revenue_month, count(*) AS trips,
           count(*) FILTER (gap <> 0) AS unbalanced_trips,
           coalesce(sum(gap) FILTER (gap > 0), 0)::DECIMAL(18, 2) AS above_charges,
           coalesce(-sum(gap) FILTER (gap < 0), 0)::DECIMAL(18, 2) AS below_charges
    FROM (SELECT *, round(total_amount::DECIMAL(18, 6) - ({_CHARGES_SUM}), 2) AS gap FROM ({STAGED_TRIPS}))
    WHERE total_amount IS NOT NULL GROUP BY ALL
"""

REVERSED_TRIPS = f"""
    WITH totals AS (
        SELECT DISTINCT service_type, {PICKUP_MONTH} AS revenue_month, total_amount::DECIMAL(18, 6) AS total,
                        (service_type, ratecodeid, {_TRIP_ENDPOINT_KEY})::TEXT AS trip
        FROM ({RAW_TRIPS}))
    SELECT refund.service_type, refund.revenue_month, count(*) AS reversals,
           count(charge.total) AS matched_reversals,
           (-sum(refund.total))::DECIMAL(18, 2) AS reversed_amount,
           coalesce(sum(charge.total), 0)::DECIMAL(18, 2) AS matched_amount
    FROM totals refund LEFT JOIN totals charge ON charge.trip = refund.trip AND charge.total = -refund.total
    WHERE refund.total < 0 GROUP BY ALL
"""

FARE_OUTLIERS = f"""
    WITH trips AS (
        SELECT service_type, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
               vendor_id, ratecode_id, trip_distance, fare_amount AS fare,
               if(trip_distance > 0, floor(2 * log2(trip_distance))::BIGINT, NULL) AS band,
               row_number() OVER () AS trip
        FROM ({STAGED_TRIPS}) WHERE fare_amount IS NOT NULL),
    circles AS (
        SELECT *, unnest([1, 2, 3, 4]) AS circle,
               unnest(['route', 'tariff and distance', 'distance', 'all trips']) AS peers,
               unnest([[ratecode_id, pickup_location_id, dropoff_location_id], [ratecode_id, band], [band], []])
                   AS shared
        FROM trips),
    compared AS (
        SELECT *, count(*) OVER alike AS peer_trips, quantile_disc(fare, [0.25, 0.5, 0.75]) OVER alike AS q
        FROM circles WINDOW alike AS (PARTITION BY circle, shared))
    SELECT * EXCLUDE (band, trip, circle, shared, q), q[2] AS median_fare
    FROM (FROM compared WHERE peer_trips >= 20 OR circle = 4 QUALIFY circle = min(circle) OVER (PARTITION BY trip))
    WHERE greatest(q[1] - fare, fare - q[3]) > 3 * greatest(q[3] - q[1], 1) + 0.005
"""

DAILY_VOLUME_ANOMALIES = f"""
    WITH spans AS (
        SELECT service_type, min(make_date(source_year, source_month, 1)) AS since,
               last_day(max(make_date(source_year, source_month, 1))) AS until
        FROM ({RAW_TRIPS}) GROUP BY 1),
    days AS (
        SELECT service_type, pickup_date, count(pickup_datetime) AS trips
        FROM (SELECT service_type, since + unnest(range(until - since + 1))::INT AS pickup_date FROM spans)
        NATURAL LEFT JOIN (SELECT *, pickup_datetime::DATE AS pickup_date FROM ({STAGED_TRIPS}))
        GROUP BY ALL),
    compared AS (
        SELECT today.*, median(earlier.trips) AS usual_trips
        FROM days today LEFT JOIN days earlier ON earlier.service_type = today.service_type
         AND today.pickup_date - earlier.pickup_date IN (7, 14, 21, 28, 35, 42, 49, 56)
        GROUP BY ALL)
    SELECT *, (trips - usual_trips) / sqrt(1 + usual_trips + (usual_trips / 10) ** 2) AS deviation,
           (abs(deviation) > 4) IS TRUE AS unusual
    FROM compared
"""

_FIXED_BIN_EXPR = f"if(value < 0, -1, if(value >= 0, len([edge FOR edge IN {list(BIN_EDGES)} IF edge < value]), NULL))"
_MEASURE_BINS = _union_all(
    f"""SELECT service_type, source_year, source_month, '{name}' AS column_name, {name} AS value,
               {"round_even(value * 100, 0)" if name in FEE_COLUMNS else _FIXED_BIN_EXPR} AS band FROM raw"""
    for name in MEASURE_COLUMNS
)

MEASURE_DRIFT = f"""
    WITH raw AS ({RAW_TRIPS}),
    banded AS (
        SELECT *, dense_rank() OVER (PARTITION BY service_type ORDER BY source_year, source_month) AS file
        FROM ({_MEASURE_BINS})),
    counts AS (
        SELECT service_type, column_name, file + age AS file, band,
               count(*) FILTER (age = 0) + 0.5::DOUBLE AS now, count(*) FILTER (age = 1) + 0.5::DOUBLE AS was
        FROM (SELECT *, unnest([0, 1]) AS age FROM banded) GROUP BY 1, 2, 3, 4),
    indexes AS (
        SELECT service_type, column_name, file, sum((now - was) * ln(now / was)) AS stability_index
        FROM (SELECT * REPLACE (now / sum(now) OVER pair AS now, was / sum(was) OVER pair AS was) FROM counts
              WHERE file > 1 WINDOW pair AS (PARTITION BY service_type, column_name, file))
        GROUP BY ALL)
    SELECT service_type, source_year, source_month, column_name, count(*) AS row_count, stability_index,
           (stability_index > 0.25) IS TRUE AS drifted
    FROM banded NATURAL LEFT JOIN indexes GROUP BY ALL
"""
