"""Registry that maps CLI command names to jobs."""

from farelake.plans.analytics import estimates, revenue, routes
from farelake.plans.lake import backfill, expose, ingest, publish, repair, zones
from farelake.plans.loads import (
    insert_only,
    json_files,
    monthly_tables,
    schedule,
    text_final,
)
from farelake.plans.predictions import demand, trip_models
from farelake.plans.quality import (
    amounts,
    duplicates,
    feeds,
    files,
    model_tests,
    monitors,
)
from farelake.plans.reports import products
from farelake.plans.reports import revenue as revenue_reports
from farelake.plans.retrieval import passages
from farelake.plans.warehouse import history, operations, queries
from farelake.sinks import upkeep
from farelake.streaming import audits, compaction, launch, windows
from farelake.streaming import publish as topics

JOBS = {
    "lake-ingest": ingest.ingest_with_metrics,
    "lake-backfill": backfill.backfill,
    "lake-inventory": backfill.lake_inventory,
    "lake-publish": publish.publish,
    "lake-repair": repair.repair_lake,
    "lake-to-warehouse": expose.load_raw_tables,
    "lake-external-tables": expose.declare_external_tables,
    "lake-views": expose.create_analytics_views,
    "load-zones": zones.load_zones,
    "load-monthly-tables": monthly_tables.load_monthly_tables,
    "load-through-text": text_final.load_through_text,
    "merge-into-folder": insert_only.merge_into_folder,
    "merge-into-database": insert_only.merge_into_database,
    "merge-by-day": insert_only.merge_by_day,
    "merge-scheduled": schedule.merge_scheduled,
    "csv-to-json": json_files.convert_to_json_arrays,
    "upsert-json": json_files.upsert_json_files,
    "check-delivery": files.check_delivery,
    "report-to-parquet": revenue_reports.write_yearly_report,
    "report-to-warehouse": revenue_reports.deliver_yearly_report,
    "report-restate": revenue_reports.restate_yearly_report,
    "report-in-database": revenue_reports.report_in_database,
    "report-from-csv": revenue_reports.report_from_csv,
    "warehouse-bind": operations.bind,
    "warehouse-build": operations.build,
    "warehouse-refresh": operations.refresh,
    "warehouse-test": operations.run_tests,
    "warehouse-preview": operations.preview,
    "warehouse-teardown": operations.teardown,
    "publish-rides": launch.publish_rides,
    "consume-rides": launch.consume_rides,
    "account-for-messages": launch.account_for_messages,
    "archive-by-schemas": launch.archive_by_schemas,
    "stream-into-warehouse": launch.stream_into_warehouse,
    "match-topics": launch.match_topics,
    "watch-lake": launch.watch_lake,
    "compact-archive": compaction.compact_archive,
    "table-read": upkeep.read_versioned_table,
    "table-compact": upkeep.compact_versioned_table,
    "table-unused-folders": upkeep.list_unused_folders,
}

# Queries whose only inputs are the raw tables.
QUERIES = (
    queries.stg_green_trips,
    queries.stg_yellow_trips,
    queries.trips_unioned,
    queries.trips_enriched,
    queries.dim_zones,
    queries.fct_trips,
    queries.fct_monthly_zone_revenue,
    history.trip_history,
    products.product_avg_price,
    model_tests.staging_tests,
    model_tests.mart_tests,
    model_tests.not_null_failures,
    model_tests.accepted_values_failures,
    model_tests.unique_trip_id_failures,
    duplicates.duplicate_trip_groups,
    duplicates.distinct_trips,
    duplicates.trip_key_audit,
    duplicates.layer_reconciliation,
    duplicates.resent_trip_clusters,
    feeds.unknown_codes,
    feeds.file_period_audit,
    feeds.trip_column_profile,
    feeds.delivery_delays,
    amounts.unbalanced_totals,
    amounts.reversed_trips,
    amounts.fare_outliers,
    monitors.daily_volume_anomalies,
    monitors.measure_drift,
    files.csv_header_drift,
    files.csv_cast_failures,
    files.correction_diff,
    files.json_file_check,
    revenue.zone_revenue_trend,
    revenue.top_zones_by_month,
    revenue.revenue_rollup,
    revenue.borough_flows,
    revenue.payment_mix,
    revenue.vendor_rate_summary,
    routes.zone_hourly_demand,
    routes.route_duration_percentiles,
    routes.peak_occupied_cabs,
    routes.zone_flow_rank,
    routes.zone_travel_times,
    estimates.approx_fare_quantiles,
    estimates.approx_distinct_trips,
    estimates.approx_busy_routes,
    trip_models.fare_model,
    trip_models.trip_duration_model,
    trip_models.generous_tip_model,
    demand.zone_demand_clusters,
    demand.demand_forecast,
    passages.document_question_answering,
    topics.file_head_sorted,
    audits.avro_frame_census,
    audits.late_message_audit,
    audits.message_delay_percentiles,
    windows.window_summary,
)

COMMANDS = JOBS | {query.__name__.replace("_", "-"): query for query in QUERIES}
