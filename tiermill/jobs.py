"""Registry of jobs that can be run from the command line."""

from tiermill.plans.accidents import ingest as accident_ingest
from tiermill.plans.accidents import layers as accident_layers
from tiermill.plans.accidents import links, severity
from tiermill.plans.accidents import reports as accident_reports
from tiermill.plans.diagnostics import cluster
from tiermill.plans.property_sales import ingest as property_ingest
from tiermill.plans.property_sales import prices
from tiermill.plans.property_sales import quality as property_quality
from tiermill.plans.published import importing
from tiermill.plans.ratings import exports, recommendations
from tiermill.plans.ratings import layers as rating_layers
from tiermill.plans.ratings import reports as rating_reports
from tiermill.plans.stations import status, usage
from tiermill.plans.taxi import (
    files,
    payments,
    rides,
    sequences,
    sql_reports,
    streams,
    tips,
    trends,
    zones,
)
from tiermill.plans.taxi import layers as trip_layers
from tiermill.plans.taxi import quality as trip_quality
from tiermill.plans.text import words

JOBS = {
    job.__name__: job
    for job in (
        importing.published_files_import,
        importing.mapped_files_import,
        trip_layers.trip_layers_end_to_end,
        files.trip_monthly_files_merge,
        files.trip_file_intake,
        files.trip_incremental_load,
        files.trip_partition_read,
        files.trip_format_conversion,
        files.trip_write_modes,
        files.trip_files_rebalance_compact,
        files.trips_sorted_export,
        trip_quality.valid_trip_overview,
        trip_quality.trip_column_profile,
        trip_quality.trip_quartile_summary,
        trip_quality.trip_rule_set_report,
        trip_quality.trip_rejects,
        trip_quality.trip_delivery_audit,
        trip_quality.trip_dedupe_and_fill,
        trip_quality.trip_sample,
        trip_quality.fare_anomalies,
        rides.trip_measures,
        rides.trip_length_categories,
        rides.cleaned_trip_metrics,
        rides.passenger_histogram,
        rides.longest_trip,
        payments.payment_type_summary,
        payments.refund_reconciliation,
        zones.zone_revenue_top10,
        zones.best_tipping_zones,
        zones.zone_activity_report,
        zones.borough_revenue,
        zones.unmatched_pickup_zones,
        zones.borough_trip_totals,
        zones.zone_coverage,
        zones.zone_distinct_counts,
        zones.top_routes,
        zones.borough_flows,
        zones.trips_with_zone_names,
        sequences.top_trips_per_zone,
        sequences.top_trips_zone_share,
        sequences.trip_ranks_in_zone,
        sequences.zone_next_pickup_gap,
        sequences.zone_running_revenue,
        trends.daily_revenue_moving_average,
        trends.daily_revenue_trend,
        trends.zone_calendar_moving_average,
        trends.borough_year_over_year,
        trends.revenue_by_hour,
        trends.duration_by_weekday,
        sql_reports.sql_card_trips,
        sql_reports.sql_zone_fares,
        sql_reports.sql_named_zone_totals,
        sql_reports.sql_hourly_card_tips,
        tips.tip_training_split,
        tips.tip_regression,
        tips.tip_scoring_newest_month,
        streams.stream_borough_revenue,
        streams.stream_zone_updates,
        streams.stream_enrich_append,
        streams.stream_hourly_revenue,
        property_ingest.property_ingest_by_department,
        property_ingest.property_ingest_by_month,
        property_ingest.property_csv_quarantine,
        property_quality.property_type_audit,
        property_quality.property_cleaning_report,
        property_quality.property_one_line_per_sale,
        property_quality.street_names_upper_case,
        prices.property_price_by_kind,
        prices.department_price_trend,
        prices.commune_price_by_year,
        prices.department_market_by_year,
        accident_layers.accident_layers_end_to_end,
        accident_ingest.accident_csv_ingest,
        accident_ingest.persons_database_read,
        accident_ingest.accident_upsert,
        accident_ingest.accident_refresh_reconcile,
        links.accident_link_audit,
        links.accident_person_join,
        links.accident_crosstab,
        accident_reports.severity_by_weather,
        accident_reports.accidents_by_hour_weekday,
        accident_reports.accidents_yearly_trend,
        accident_reports.department_accident_ranking,
        accident_reports.accident_grid_map,
        accident_reports.road_user_profiles,
        severity.accident_severity_model,
        rating_layers.rating_layers_end_to_end,
        rating_reports.top_rated_movies,
        rating_reports.genre_ranking,
        rating_reports.genre_popularity,
        rating_reports.release_year_ratings,
        rating_reports.movie_catalogue_votes,
        rating_reports.user_rating_stats,
        exports.ratings_orc_roundtrip,
        exports.ratings_codec_comparison,
        recommendations.movie_recommendations,
        recommendations.rating_holdout_predictions,
        status.station_status_flatten,
        status.station_bike_types,
        status.station_availability,
        status.stream_station_status,
        status.stream_station_history,
        usage.station_hourly_profile,
        usage.station_turnover,
        words.document_tokens,
        words.word_count_top5,
        words.word_counts_to_text,
        cluster.key_skew_report,
        cluster.even_squares,
    )
}
