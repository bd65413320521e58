"""Independent DuckDB SQL reference queries that tests compare with the topic jobs' results."""

from farelake.sources.sql import CSV_LINES, try_cast_sql, field

VALIDATED_MESSAGES = """
    SELECT *,
           CASE WHEN coalesce(payload, '') = '' THEN 'empty'
                WHEN json_type(ride) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN list_count(texts) < 5 THEN 'missing_field'
                WHEN NOT (kinds[1:3] <@ ['BIGINT', 'UBIGINT'] AND kinds <@ ['BIGINT', 'UBIGINT', 'DOUBLE'])
                  OR list_count([try_cast(text AS BIGINT) FOR text IN texts[1:3]]) < 3 THEN 'wrong_type'
           END AS reason
    FROM (
        SELECT *, try_cast(payload AS JSON) AS ride,
               ['pickup_location_id', 'dropoff_location_id', 'pickup_datetime', 'trip_distance',
                'total_amount'] AS keys,
               [json_extract_string(ride, key) FOR key IN keys] AS texts,
               [json_type(ride, key) FOR key IN keys] AS kinds
        FROM ride_json_messages)
"""

JSON_RIDES = f"""
    SELECT message_id, shard, produced_at,
           try_cast(texts[1] AS BIGINT) AS pickup_location_id,
           try_cast(texts[2] AS BIGINT) AS dropoff_location_id,
           try_cast(texts[3] AS BIGINT) AS pickup_ms,
           try_cast(texts[4] AS DOUBLE) AS trip_distance,
           try_cast(texts[5] AS DOUBLE) AS total_amount,
           epoch_ms(pickup_ms) AS pickup_datetime,
           time_bucket(INTERVAL 10 MINUTE, pickup_datetime) AS window_start
    FROM ({VALIDATED_MESSAGES}) WHERE reason IS NULL
"""

WINDOW_AGGREGATES = """
    window_start, pickup_location_id AS pulocationid, count(*) AS num_trips,
    avg(trip_distance) AS avg_distance, sum(total_amount) AS total_revenue
"""

CLOSED_WINDOWS = f"""
    WITH rides AS ({JSON_RIDES})
    SELECT {WINDOW_AGGREGATES} FROM rides
    WHERE window_start + INTERVAL 10 MINUTE <= (SELECT max(pickup_datetime) FROM rides) - INTERVAL 5 SECOND
    GROUP BY ALL
"""

WINDOW_SUMMARY = f"""
    SELECT window_start, count(DISTINCT pickup_location_id) AS locations, count(*) AS total_trips,
           round(sum(total_amount::DECIMAL(28, 6)), 2)::DECIMAL(18, 2) AS revenue
    FROM ({JSON_RIDES}) GROUP BY 1 ORDER BY 1
"""

RIDE_WARNINGS = f"""
    SELECT message_id, trip_distance, total_amount, total_amount < 0 AS negative_amount,
           trip_distance < 0 AS negative_distance, trip_distance > 1000 AS huge_distance
    FROM ({JSON_RIDES})
"""

LATENESS_BY_DELAY = f"""
    WITH ordered AS (
        SELECT *, max(pickup_ms) OVER (PARTITION BY shard ORDER BY produced_at, message_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
        FROM ({JSON_RIDES})),
    delayed AS (
        SELECT *, latest - 1000 * delay_seconds AS mark, epoch_ms(window_start) + 600000 <= mark AS lost
        FROM (SELECT *, unnest([5, 60, 600, 3600]) AS delay_seconds FROM ordered))
    SELECT shard, delay_seconds, count(*) AS messages, count(*) FILTER (pickup_ms < mark) AS behind_watermark,
           count(*) FILTER (lost) AS dropped, coalesce(sum(total_amount) FILTER (lost), 0) AS dropped_revenue
    FROM delayed GROUP BY ALL
"""

FRAME_SUMMARY = """
    WITH frames AS (
        SELECT *, CASE WHEN payload IS NULL THEN 'null' WHEN octet_length(payload) < 5 THEN 'short'
                       WHEN hex(payload)[1:2] <> '00' THEN 'bad_magic' END AS fault,
               CASE WHEN fault IS NULL THEN ('0x' || hex(payload)[3:10])::BIGINT END AS schema_id
        FROM ride_avro_messages)
    SELECT coalesce(fault, if(schema_id IN (1, 2), 'framed', 'unknown_schema')) AS status, schema_id,
           count(*) AS messages,
           (sum(octet_length(payload) - 5) FILTER (fault IS NULL))::BIGINT AS body_bytes,
           min(produced_at) AS first_seen, max(produced_at) AS last_seen
    FROM frames GROUP BY ALL
"""

REPLAY_ORDER = f"""
    SELECT file_name, line_no,
           (row_number() OVER (PARTITION BY file_name ORDER BY pickup_datetime NULLS LAST, line_no))::INT
               AS replay_order,
           pickup_datetime, line_text
    FROM (SELECT *, {try_cast_sql(field("pickup_datetime"), "timestamp_ntz")} AS pickup_datetime
          FROM ({CSV_LINES}) QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 100)
"""

DELAYS_BY_HOUR = f"""
    SELECT arrival_hour, len(seconds) AS messages, seconds[(messages + 1) // 2] AS p50_seconds,
           seconds[(95 * messages + 99) // 100] AS p95_seconds,
           seconds[(99 * messages + 99) // 100] AS p99_seconds
    FROM (SELECT date_trunc('hour', produced_at) AS arrival_hour,
                 list_sort(list(floor(epoch(produced_at - pickup_datetime))::BIGINT)) AS seconds
          FROM ({JSON_RIDES}) GROUP BY 1)
"""
