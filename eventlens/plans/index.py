"""Registry of the jobs and queries exposed by the CLI."""

import inspect
from importlib import import_module

from eventlens.plans import Query
from eventlens.plans.audience import active_users, journeys, view_counts
from eventlens.plans.cards import fraud
from eventlens.plans.orders import backfill, peaks, prices, tables
from eventlens.plans.rides import (
    durations,
    earnings,
    exports,
    fares,
    geography,
    lifecycle,
    routes,
)
from eventlens.plans.sensors import arrivals, channels, outliers, windows
from eventlens.plans.shapes import patterns
from eventlens.plans.text import lines, words
from eventlens.plans.ticks import counts, delivery
from eventlens.plans.topics import audit, messages

JOBS = (
    active_users.track_active_users,
    active_users.report_active_users,
    active_users.estimate_daily_users,
    active_users.backfill_daily_users,
    view_counts.count_hourly_views,
    view_counts.maintain_view_counts,
    view_counts.log_view_count_changes,
    view_counts.number_views,
    view_counts.maintain_view_histogram,
    view_counts.correct_hourly_views,
    journeys.summarise_sessions,
    journeys.attribute_orders,
    journeys.measure_disorder,
    journeys.count_late_views_by_delay,
    fraud.detect_fraud,
    fraud.audit_fraud_alerts,
    prices.maintain_revenue,
    prices.log_revenue_changes,
    prices.average_prices,
    prices.log_average_price_changes,
    prices.rank_prices,
    prices.log_top_price_changes,
    prices.fold_price_points,
    tables.load_cost_table,
    tables.export_order_costs,
    tables.profile_order_table,
    tables.list_buyers,
    tables.publish_order_view,
    tables.abbreviate_regions,
    tables.split_region_words,
    peaks.query_orders,
    backfill.trace_order_progress,
    geography.cleanse_rides,
    geography.locate_rides,
    geography.count_cell_traffic,
    geography.map_stops,
    geography.find_rides_near,
    geography.count_headings,
    geography.find_pickup_zones,
    geography.track_popular_cells,
    lifecycle.order_ride_events,
    lifecycle.report_quiet_drivers,
    lifecycle.find_shifts,
    lifecycle.alert_unfinished_rides,
    lifecycle.maintain_ride_states,
    fares.join_rides_to_fares,
    fares.reconcile_rides_with_fares,
    fares.name_drivers,
    fares.rank_drivers_by_tips,
    fares.find_median_fares,
    earnings.maintain_driver_earnings,
    routes.report_routes,
    exports.export_fares,
    exports.export_rides,
    durations.train_duration_model,
    durations.predict_durations,
    arrivals.track_totals,
    arrivals.track_minimum,
    arrivals.track_minimum_row,
    arrivals.average_count_windows,
    arrivals.average_pairs,
    arrivals.report_quiet_sensors,
    windows.sum_windows,
    windows.find_window_minima,
    outliers.find_outliers,
    windows.capture_late_readings,
    windows.divert_negative_readings,
    channels.pair_in_windows,
    channels.pair_in_intervals,
    channels.pair_in_sessions,
    patterns.match_fixed_rules,
    patterns.match_changing_rules,
    words.count_words,
    words.total_words,
    words.measure_word_spread,
    lines.total_line_lengths,
    lines.parse_numbers,
    lines.copy_and_count,
    counts.count_by_event_time,
    counts.count_by_processing_time,
    counts.total_by_both_clocks,
    delivery.split_to_text,
    delivery.split_to_parquet,
    delivery.archive_hourly,
    delivery.insert_into_csv_table,
    delivery.log_ticks,
    delivery.store_guarded,
    messages.consume_text,
    messages.ingest_ticks,
    messages.route_by_parity,
    messages.land_in_buckets,
    messages.publish_ticks,
    messages.follow_order_topic,
    messages.insert_orders,
    audit.audit_delivery,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each job package's ``queries`` module, keyed by name."""
    packages = dict.fromkeys(job.__module__.rpartition(".")[0] for job in JOBS)
    modules = [import_module(f"{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
