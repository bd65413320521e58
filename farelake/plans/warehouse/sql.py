"""Independent DuckDB SQL implementations of the warehouse models, used as reference queries in tests."""

from farelake.feeds import GREEN, YELLOW, Feed
from farelake.plans.warehouse.marts import FACT_COLUMNS
from farelake.plans.warehouse.staging import STAGED_COLUMNS, TRIP_KEY
from farelake.sources.sql import PICKUP_MONTH
from farelake.sources.tables import LOOKUPS


def staged_trips_sql(
    feed: Feed, predicate: str = "true", per_file: bool = False
) -> str:
    """Return SQL that stages the feed's raw rows matching ``predicate``, deduplicating globally or per source file."""
    is_green = feed == GREEN
    file_columns = ", source_year, source_month" if per_file else ""
    return f"""
        SELECT vendorid AS vendor_id, ratecodeid AS ratecode_id,
               pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
               '{feed.service_type}' AS service_type, payment_type,
               {"trip_type" if is_green else "1::BIGINT"} AS trip_type,
               {feed.pickup} AS pickup_datetime, {feed.dropoff} AS dropoff_datetime,
               passenger_count, trip_distance, store_and_fwd_flag AS store_and_forward_flag,
               fare_amount, extra, mta_tax, tip_amount, tolls_amount,
               {"ehail_fee" if is_green else "NULL::DOUBLE"} AS ehail_fee,
               improvement_surcharge, congestion_surcharge, total_amount {file_columns}
        FROM {feed.table} WHERE {predicate}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY vendorid, ratecodeid, {feed.pickup}, {feed.dropoff},
                         pulocationid, dolocationid {file_columns}
            ORDER BY {", ".join(column + " DESC NULLS LAST" for column in feed.columns)})
    """


STAGED_GREEN_TRIPS = staged_trips_sql(GREEN)
STAGED_YELLOW_TRIPS = staged_trips_sql(YELLOW)
STAGED_TRIPS = f"({STAGED_GREEN_TRIPS}) UNION ALL ({STAGED_YELLOW_TRIPS})"

ENRICHED_TRIPS = f"""
    SELECT md5(array_to_string(
               [coalesce(part, '~') FOR part IN [
                   service_type, vendor_id::TEXT, pickup_datetime::TEXT, dropoff_datetime::TEXT,
                   pickup_location_id::TEXT, dropoff_location_id::TEXT,
                   if(fare_amount = 0, '0.0', fare_amount::TEXT), passenger_count::TEXT,
                   if(trip_distance = 0, '0.0', trip_distance::TEXT)]], '|')) AS trip_id,
           trips.*,
           date_diff('minute', pickup_datetime, dropoff_datetime) AS trip_duration_minutes,
           coalesce(description, 'Unknown') AS payment_type_description
    FROM ({STAGED_TRIPS}) trips LEFT JOIN payment_type_lookup USING (payment_type)
"""

ZONE_DIMENSION = (
    "SELECT locationid AS location_id, borough, zone, service_zone FROM taxi_zones"
)

TRIP_FACTS = f"""
    SELECT {", ".join(FACT_COLUMNS)}
    FROM ({ENRICHED_TRIPS})
    LEFT JOIN taxi_zones origin(pickup_location_id, pickup_borough, pickup_zone) USING (pickup_location_id)
    LEFT JOIN taxi_zones goal(dropoff_location_id, dropoff_borough, dropoff_zone) USING (dropoff_location_id)
"""

MONTHLY_ZONE_REVENUE = f"""
    SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
           {PICKUP_MONTH} AS revenue_month,
           service_type,
           sum(fare_amount) AS revenue_monthly_fare,
           sum(COLUMNS('^(extra|mta_tax|(tip|tolls|total)_amount|ehail_fee|improvement_surcharge)$'))
               AS "revenue_monthly_\\1",
           count(*) AS total_monthly_trips,
           avg(COLUMNS('^(passenger_count|trip_distance)$')) AS "avg_monthly_\\1"
    FROM ({TRIP_FACTS}) GROUP BY 1, 2, 3
"""

LOOKUP_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS lookup_name, #1 AS code, #2 AS label FROM {name}"
    for name in LOOKUPS
)

WAREHOUSE_INVENTORY = " UNION ALL ".join(
    f"""SELECT '{name}' AS relation_name, '{layer}' AS layer, '{kind}' AS kind, count(*) AS row_count
        FROM ({query})"""
    for name, layer, kind, query in [
        *((name, "lookup", "table", f"FROM {name}") for name in LOOKUPS),
        ("stg_green_tripdata", "staging", "table", STAGED_GREEN_TRIPS),
        ("stg_yellow_tripdata", "staging", "table", STAGED_YELLOW_TRIPS),
        ("stg_taxi_zones", "staging", "view", ZONE_DIMENSION),
        ("int_trips_unioned", "intermediate", "view", STAGED_TRIPS),
        ("int_trips_clean_and_enrich", "intermediate", "view", STAGED_TRIPS),
        ("dim_zones", "marts", "table", ZONE_DIMENSION),
        ("fct_trips", "marts", "table", STAGED_TRIPS),
        ("fct_monthly_zone_revenue", "marts", "table", MONTHLY_ZONE_REVENUE),
    ]
)

_STAGED_PER_FILE = " UNION ALL ".join(
    f"({staged_trips_sql(feed, per_file=True)})" for feed in (GREEN, YELLOW)
)
_VERSION_WINDOW = f"WINDOW in_order AS (PARTITION BY service_type, {', '.join(TRIP_KEY)} ORDER BY valid_from)"
_CHANGE_CONDITION = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER in_order" for name in STAGED_COLUMNS
)

TRIP_HISTORY = f"""
    WITH delivered AS (SELECT *, make_date(source_year, source_month, 1) AS valid_from FROM ({_STAGED_PER_FILE}))
    SELECT {", ".join(STAGED_COLUMNS)}, (row_number() OVER in_order)::INT AS version_no,
           valid_from, lead(valid_from) OVER in_order AS valid_to
    FROM (FROM delivered {_VERSION_WINDOW} QUALIFY {_CHANGE_CONDITION}) {_VERSION_WINDOW}
"""
