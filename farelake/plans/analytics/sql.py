"""Independent DuckDB SQL implementations of the analyses, used as reference queries in tests."""

from farelake.plans.warehouse.sql import STAGED_TRIPS, TRIP_FACTS
from farelake.sources.sql import PICKUP_MONTH, RAW_TRIPS

_DURATION_SECONDS_SQL = (
    "(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000"
)

_MONTHLY_ZONE_TOTALS_SQL = f"""
    SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, service_type,
           {PICKUP_MONTH} AS revenue_month, count(*) AS trips,
           round(sum(coalesce(total_amount, 0)::DECIMAL(28, 6)), 2)::DECIMAL(18, 2) AS revenue
    FROM ({TRIP_FACTS}) WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

_SAME_SERIES_SQL = "FROM months other WHERE pickup_zone = this.pickup_zone AND service_type = this.service_type"

ZONE_REVENUE_TREND = f"""
    WITH months AS ({_MONTHLY_ZONE_TOTALS_SQL})
    SELECT * EXCLUDE (year_to_date),
           revenue::DOUBLE / nullif(previous_month_revenue, 0) AS month_ratio,
           revenue::DOUBLE / nullif(previous_year_revenue, 0) AS year_ratio,
           year_to_date::DECIMAL(18, 2) AS year_to_date
    FROM (
        SELECT pickup_zone, service_type, revenue_month, revenue,
               (SELECT revenue {_SAME_SERIES_SQL} AND revenue_month = this.revenue_month - INTERVAL 1 MONTH)
                   AS previous_month_revenue,
               (SELECT revenue {_SAME_SERIES_SQL} AND revenue_month = this.revenue_month - INTERVAL 1 YEAR)
                   AS previous_year_revenue,
               (SELECT sum(revenue) {_SAME_SERIES_SQL} AND revenue_month <= this.revenue_month
                   AND year(revenue_month) = year(this.revenue_month)) AS year_to_date
        FROM months this)
"""

TOP_ZONES_BY_MONTH = f"""
    SELECT service_type, revenue_month,
           (row_number() OVER (month ORDER BY revenue DESC, pickup_zone))::INT AS zone_rank,
           pickup_zone, trips, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER month, 0) AS revenue_share
    FROM ({_MONTHLY_ZONE_TOTALS_SQL})
    WINDOW month AS (PARTITION BY service_type, revenue_month)
    QUALIFY zone_rank <= 5
"""

REVENUE_ROLLUP = f"""
    SELECT CASE grouping(service_type, pickup_borough, pickup_zone)
               WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'service' ELSE 'all' END AS rollup_level,
           service_type, pickup_borough, pickup_zone, count(*) AS trips, sum(total_amount) AS revenue,
           sum(tip_amount) AS tips, avg(trip_distance) AS avg_distance
    FROM ({TRIP_FACTS}) GROUP BY ROLLUP (service_type, pickup_borough, pickup_zone) HAVING count(*) > 0
"""

BOROUGH_FLOWS = f"""
    SELECT service_type, pickup_borough, dropoff_borough, count(*) AS trips, sum(total_amount) AS revenue,
           avg(trip_duration_minutes) AS avg_minutes,
           count(*) / sum(count(*)) OVER (PARTITION BY service_type, pickup_borough) AS origin_share
    FROM ({TRIP_FACTS}) GROUP BY 1, 2, 3
"""

PAYMENT_MIX = f"""
    SELECT service_type, revenue_month, payment_type_description, count(*) AS trips,
           count(*) / sum(count(*)) OVER (PARTITION BY service_type, revenue_month) AS trip_share,
           sum(total_amount) AS revenue,
           sum(tip_amount) FILTER (fare_amount > 0)
               / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL) AS tip_rate
    FROM (SELECT *, {PICKUP_MONTH} AS revenue_month FROM ({TRIP_FACTS})) GROUP BY 1, 2, 3
"""

VENDOR_RATE_SUMMARY = f"""
    SELECT service_type, vendor_id, ratecode_id, trip_type,
           coalesce(vendor_name, 'Unknown') AS vendor_name,
           coalesce(ratecode_description, 'Unknown') AS ratecode_description,
           coalesce(trip_type_description, 'Unknown') AS trip_type_description,
           count(*) AS trips, count(*) FILTER (store_and_forward_flag = 'Y') AS forwarded_trips,
           sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
    FROM ({STAGED_TRIPS})
    LEFT JOIN vendor_lookup USING (vendor_id)
    LEFT JOIN ratecode_lookup USING (ratecode_id)
    LEFT JOIN trip_type_lookup USING (trip_type)
    GROUP BY ALL
"""

ZONE_HOURLY_DEMAND = f"""
    WITH week AS (SELECT locationid AS location_id, unnest(range(168))::INT AS slot FROM taxi_zones)
    SELECT location_id, slot // 24 + 1 AS pickup_weekday, slot % 24 AS pickup_hour,
           count(pickup_datetime) AS trips,
           trips / nullif(sum(trips) OVER (PARTITION BY location_id), 0) AS zone_share
    FROM week LEFT JOIN ({STAGED_TRIPS})
      ON pickup_location_id = location_id
     AND (isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime) = slot
    GROUP BY location_id, slot
"""

ROUTE_DURATION_PERCENTILES = f"""
    SELECT pickup_location_id, dropoff_location_id, len(seconds) AS trips,
           seconds[(trips + 1) // 2] AS p50_seconds, seconds[(9 * trips + 9) // 10] AS p90_seconds
    FROM (SELECT pickup_location_id, dropoff_location_id, list_sort(list({_DURATION_SECONDS_SQL})) AS seconds
          FROM ({STAGED_TRIPS}) WHERE dropoff_datetime > pickup_datetime GROUP BY ALL)
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
"""

BUSY_ROUTES = f"""
    SELECT pulocationid, dolocationid, count(*) AS est_trips, (sum(count(*)) OVER ())::BIGINT AS all_trips
    FROM ({RAW_TRIPS}) WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY 1, 2 QUALIFY est_trips >= 0.0015 * all_trips
"""

PEAK_OCCUPIED_CABS = f"""
    WITH spans AS (
        SELECT service_type, date_trunc('second', pickup_datetime) AS since,
               greatest(date_trunc('second', dropoff_datetime), since + INTERVAL 1 SECOND) AS until,
               unnest(generate_series(since::DATE, until::DATE, INTERVAL 1 DAY))::DATE AS service_date
        FROM ({STAGED_TRIPS}) WHERE dropoff_datetime > pickup_datetime),
    moments AS (
        SELECT DISTINCT service_type, service_date, greatest(since, service_date) AS moment FROM spans)
    SELECT service_type, service_date, count(*) AS peak_cabs, moment AS peak_at
    FROM moments JOIN spans USING (service_type, service_date) WHERE since <= moment AND moment < until
    GROUP BY service_type, service_date, moment
    QUALIFY row_number() OVER (PARTITION BY service_type, service_date ORDER BY peak_cabs DESC, moment) = 1
"""
