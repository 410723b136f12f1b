"""Registry of jobs that run on a landing folder. Each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

Jobs that persist tables or models also take ``warehouse_dir``. If it is omitted, they write to a new folder on
scratch storage, which allows a safe dry run.
"""

from claimdesk.cleaning import borrowed_weather, standard_records, station_codes
from claimdesk.ingest import csv_lines, discovery, headers, json_files
from claimdesk.maintenance import (
    daily_losses,
    dashboard,
    found_updates,
    new_instants,
    reconciliation,
    refresh,
    station_editions,
    temperatures,
)
from claimdesk.matching import candidates, funnel, linking, neighbourhoods
from claimdesk.models import (
    desks,
    forecast,
    guidance,
    recovery_outlook,
    scoring,
    segments,
    station_effects,
)
from claimdesk.plans import (
    audit,
    downloads,
    facts,
    numbering,
    star_versions,
    stations,
    time_dimension,
    weather,
)
from claimdesk.profiling import feed_health, joins, raw_sources, records
from claimdesk.reports import (
    desk_policy,
    headline,
    loss_timing,
    places,
    recovery,
    temperature_effects,
)
from claimdesk.streaming import alerts, losses, recoveries

JOBS = (
    stations.build_stations_dim,
    time_dimension.build_time_dim,
    facts.build_loss_fact,
    facts.build_found_fact,
    weather.repair_temperature_range,
    numbering.number_found_objects,
    numbering.number_loss_exports,
    downloads.load_raw_downloads,
    star_versions.publish_star_version,
    audit.quality_check_report,
    audit.verify_stored_star,
    csv_lines.ingest_loss_csv,
    csv_lines.ingest_found_csv,
    csv_lines.ingest_temperature_csv,
    csv_lines.quarantine_bad_lines,
    json_files.ingest_station_json,
    headers.audit_export_headers,
    discovery.infer_export_column_types,
    discovery.parse_wall_clock_times,
    discovery.discover_station_json_fields,
    raw_sources.profile_sources,
    raw_sources.profile_null_counts,
    raw_sources.approx_distinct_profile,
    raw_sources.preview_found_objects,
    records.found_key_collisions,
    records.reversed_recoveries,
    records.property_catalog,
    joins.unknown_station_audit,
    joins.temperature_coverage,
    joins.check_temperature_keys,
    feed_health.audit_resent_losses,
    feed_health.desk_outages,
    feed_health.property_mix_drift,
    station_codes.resolve_station_codes,
    standard_records.standardize_records,
    borrowed_weather.borrow_county_temperatures,
    refresh.refresh_star_schema,
    daily_losses.append_loss_exports,
    found_updates.merge_found_updates,
    found_updates.recovery_history,
    new_instants.extend_time_dim,
    temperatures.upsert_temperatures,
    temperatures.backfill_fact_temperatures,
    reconciliation.reconcile_loss_fact,
    station_editions.gate_station_editions,
    station_editions.upsert_station_editions,
    station_editions.station_history,
    station_editions.diff_station_editions,
    dashboard.refresh_daily_dashboard,
    headline.top_stations_by_losses,
    headline.top_years_by_losses,
    headline.station_recovery_rate,
    loss_timing.losses_by_weekday_hour,
    loss_timing.monthly_loss_trend,
    loss_timing.loss_spike_days,
    loss_timing.nowcast_daily_losses,
    places.loss_rollup_by_place,
    places.top_natures_per_station,
    places.frequent_station_natures,
    places.losses_by_category_as_of,
    places.lost_versus_found,
    places.station_category_scorecard,
    temperature_effects.losses_by_temperature_band,
    temperature_effects.temperature_loss_correlation,
    temperature_effects.heat_spell_losses,
    temperature_effects.fill_temperature_gaps,
    recovery.recovery_by_property,
    recovery.recovery_delay_percentiles,
    recovery.approx_delay_quantiles,
    recovery.recovery_cohorts,
    recovery.recovery_survival_curve,
    recovery.unclaimed_backlog_daily,
    desk_policy.holding_period_tradeoff,
    desk_policy.held_object_outlook,
    desk_policy.recovery_rate_intervals,
    candidates.loss_match_candidates,
    linking.link_losses_to_found,
    funnel.loss_outcome_funnel,
    neighbourhoods.nearest_active_stations,
    neighbourhoods.station_catchment_clusters,
    losses.stream_loss_fact,
    losses.stream_distinct_losses,
    losses.stream_hourly_station_counts,
    losses.stream_export_monitor,
    recoveries.stream_recovery_state,
    alerts.stream_match_alerts,
    station_effects.mix_adjusted_recovery,
    recovery_outlook.predict_recovery,
    recovery_outlook.predict_recovery_delay,
    scoring.score_found_updates,
    forecast.forecast_station_losses,
    segments.segment_stations,
    desks.rank_search_desks,
    guidance.guide_owner_search,
)
