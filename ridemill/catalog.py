"""Registry of all jobs, used by the CLI, schedulers and tests."""

from ridemill.plans.demand import by_calendar, by_zone, timing
from ridemill.plans.estimates import sampling, sketches
from ridemill.plans.models import (
    anomalies,
    duration,
    forecast,
    profiles,
    rate_codes,
    tariff,
    tipping,
)
from ridemill.plans.network import routes, speeds, zone_graph
from ridemill.plans.quality import (
    columns,
    delivered,
    duplicates,
    files,
    locations,
    monitoring,
    rejects,
)
from ridemill.plans.questions import ad_hoc, sheets
from ridemill.plans.revenue import charges, takings
from ridemill.plans.warehouse import (
    alignment,
    bucket,
    publishing,
    refresh,
    resends,
    restart,
    service_tables,
    update,
    zone_table,
    zone_totals,
)
from ridemill.streaming import lateness, loading, reversals, totals

# Jobs that load a data directory into tables.
LOADS = (
    service_tables.load_yellow_trips,
    service_tables.load_green_trips,
    service_tables.load_fhv_trips,
    zone_table.load_zone_csv,
    refresh.build_combined_trips,
    refresh.refresh_warehouse,
    restart.resume_interrupted_load,
    alignment.align_mixed_type_files,
    resends.replace_resent_files,
    zone_totals.maintain_zone_totals,
    zone_table.merge_zone_edition,
    update.update_warehouse,
)
# Jobs that read raw records and therefore require a data directory.
AUDITS = (
    files.preview_raw_files,
    files.audit_load_by_file,
    files.audit_trip_times,
    files.reconcile_bucket_listing,
    files.late_rows_by_file,
    files.rate_code_fill_report,
    resends.diff_resent_files,
    rejects.quarantine_rejected_trips,
    rejects.strict_cleaning_funnel,
    duplicates.dedupe_across_files,
    columns.profile_raw_columns,
    monitoring.measure_file_drift,
    locations.fhv_base_reporting,
    charges.reconcile_fare_totals,
    charges.paid_net_of_reversals,
    sketches.approx_distinct_counts,
    sketches.approx_fare_quantiles,
    sketches.approx_heavy_routes,
    sampling.sample_trips_by_stratum,
    tariff.fit_fare_tariff,
    rate_codes.impute_rate_code,
)
# Jobs that run on either a warehouse or a data directory.
REPORTS = (
    sheets.answer_stored_label_sheet,
    sheets.answer_calendar_sheet,
    sheets.answer_questions_as_asked,
    sheets.rides_by_stored_label,
    publishing.publish_monthly_folders,
    locations.unmatched_locations,
    duplicates.group_near_duplicate_trips,
    monitoring.find_volume_outages,
    by_calendar.rides_by_season_label,
    by_calendar.rides_by_period_pair,
    by_calendar.rides_by_canonical_period,
    by_calendar.rides_by_weekday_hour,
    by_calendar.demand_cube,
    by_calendar.daily_ride_trend,
    by_zone.pickups_by_zone,
    by_zone.top_zones_by_season_period,
    by_zone.monthly_zone_growth,
    by_zone.zone_daily_balance,
    timing.peak_concurrent_trips,
    timing.zone_pickup_gaps,
    timing.wait_for_next_pickup,
    timing.busiest_hour_by_zone,
    takings.paid_by_zone,
    takings.paid_rollup_by_borough,
    takings.tips_by_payment_type,
    charges.route_fare_outliers,
    routes.route_statistics,
    routes.borough_flows,
    routes.poolable_trips,
    routes.estimate_fhv_flows,
    speeds.clip_speed_outliers,
    zone_graph.zone_flow_rank,
    zone_graph.zone_fastest_paths,
    zone_graph.zone_catchments,
    duration.predict_trip_duration,
    tipping.predict_card_tipping,
    forecast.forecast_zone_demand,
    profiles.cluster_zone_profiles,
    anomalies.detect_anomalous_trips,
)
# Streaming jobs that process files as they arrive in a data directory.
STREAMS = (
    loading.stream_load_yellow_files,
    loading.stream_dedupe_fhv,
    totals.stream_combined_label_counts,
    totals.stream_hourly_zone_pickups,
    totals.stream_sliding_borough_paid,
    totals.stream_zone_leaderboard,
    totals.stream_zone_sessions,
    reversals.stream_match_reversals,
    lateness.stream_split_late_trips,
)
# All jobs that can be called as job(spark, data_dir).
JOBS = (*LOADS, *AUDITS, *REPORTS, *STREAMS)
# Jobs with other signatures.
TOOLS = (
    delivered.check_delivered_schemas,
    refresh.load_bucket,
    bucket.load_new_bucket_files,
    update.apply_changes,
    service_tables.load_service_files,
    zone_table.load_zone_file,
    refresh.combine_service_tables,
    restart.load_unfinished_files,
    ad_hoc.query_warehouse,
)
