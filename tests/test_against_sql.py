"""Compare each query's result with an independent reference implementation in DuckDB SQL."""

import pytest

from farelake.plans.analytics import estimates, revenue, routes
from farelake.plans.analytics import sql as analytics_sql
from farelake.plans.quality import (
    amounts,
    duplicates,
    feeds,
    files,
    model_tests,
    monitors,
)
from farelake.plans.quality import sql as quality_sql
from farelake.plans.reports import products
from farelake.plans.reports import sql as report_sql
from farelake.plans.warehouse import history
from farelake.plans.warehouse import queries as warehouse
from farelake.plans.warehouse import sql as warehouse_sql
from farelake.streaming import audits, publish, windows
from farelake.streaming import sql as topic_sql
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    warehouse.stg_green_trips: warehouse_sql.STAGED_GREEN_TRIPS,
    warehouse.stg_yellow_trips: warehouse_sql.STAGED_YELLOW_TRIPS,
    warehouse.trips_unioned: warehouse_sql.STAGED_TRIPS,
    warehouse.trips_enriched: warehouse_sql.ENRICHED_TRIPS,
    warehouse.dim_zones: warehouse_sql.ZONE_DIMENSION,
    warehouse.fct_trips: warehouse_sql.TRIP_FACTS,
    warehouse.fct_monthly_zone_revenue: warehouse_sql.MONTHLY_ZONE_REVENUE,
    warehouse.lookups_load: warehouse_sql.LOOKUP_ROWS,
    warehouse.warehouse_build: warehouse_sql.WAREHOUSE_INVENTORY,
    history.trip_history: warehouse_sql.TRIP_HISTORY,
    products.product_avg_price: report_sql.AVERAGE_PRICE_BY_BRAND,
    model_tests.staging_tests: quality_sql.STAGING_TEST_RESULTS,
    model_tests.mart_tests: quality_sql.MART_TEST_RESULTS,
    model_tests.not_null_failures: quality_sql.TRIPS_WITH_NULLS,
    model_tests.accepted_values_failures: quality_sql.UNEXPECTED_VALUES,
    model_tests.unique_trip_id_failures: quality_sql.DUPLICATE_TRIP_IDS,
    duplicates.duplicate_trip_groups: quality_sql.DUPLICATE_TRIP_GROUPS,
    duplicates.distinct_trips: quality_sql.DISTINCT_TRIPS,
    duplicates.trip_key_audit: quality_sql.TRIP_KEY_AUDIT,
    duplicates.layer_reconciliation: quality_sql.LAYER_RECONCILIATION,
    duplicates.resent_trip_clusters: quality_sql.RESENT_TRIP_CLUSTERS,
    feeds.unknown_codes: quality_sql.UNKNOWN_CODES,
    feeds.file_period_audit: quality_sql.FILE_PERIOD_AUDIT,
    feeds.trip_column_profile: quality_sql.TRIP_COLUMN_PROFILE,
    feeds.delivery_delays: quality_sql.DELIVERY_DELAYS,
    amounts.unbalanced_totals: quality_sql.UNBALANCED_TOTALS,
    amounts.reversed_trips: quality_sql.REVERSED_TRIPS,
    amounts.fare_outliers: quality_sql.FARE_OUTLIERS,
    monitors.daily_volume_anomalies: quality_sql.DAILY_VOLUME_ANOMALIES,
    monitors.measure_drift: quality_sql.MEASURE_DRIFT,
    files.csv_header_drift: quality_sql.CSV_HEADER_DRIFT,
    files.csv_cast_failures: quality_sql.CSV_CAST_FAILURES,
    files.correction_diff: quality_sql.CORRECTION_DIFF,
    files.json_file_check: quality_sql.JSON_FILE_CHECK,
    revenue.zone_revenue_trend: analytics_sql.ZONE_REVENUE_TREND,
    revenue.top_zones_by_month: analytics_sql.TOP_ZONES_BY_MONTH,
    revenue.revenue_rollup: analytics_sql.REVENUE_ROLLUP,
    revenue.borough_flows: analytics_sql.BOROUGH_FLOWS,
    revenue.payment_mix: analytics_sql.PAYMENT_MIX,
    revenue.vendor_rate_summary: analytics_sql.VENDOR_RATE_SUMMARY,
    routes.zone_hourly_demand: analytics_sql.ZONE_HOURLY_DEMAND,
    routes.route_duration_percentiles: analytics_sql.ROUTE_DURATION_PERCENTILES,
    routes.peak_occupied_cabs: analytics_sql.PEAK_OCCUPIED_CABS,
    estimates.approx_busy_routes: analytics_sql.BUSY_ROUTES,
    publish.file_head_sorted: topic_sql.REPLAY_ORDER,
    audits.ride_quality_warnings: topic_sql.RIDE_WARNINGS,
    audits.avro_frame_census: topic_sql.FRAME_SUMMARY,
    audits.late_message_audit: topic_sql.LATENESS_BY_DELAY,
    audits.message_delay_percentiles: topic_sql.DELAYS_BY_HOUR,
    windows.window_summary: topic_sql.WINDOW_SUMMARY,
    windows.stream_closed_windows: topic_sql.CLOSED_WINDOWS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, EXPECTED_SQL[query])
