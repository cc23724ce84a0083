"""Registry of jobs that can be run by name from the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from firmlake.analytics import (
    activities,
    addresses,
    companies,
    dashboards,
    estimates,
    geography,
    lifecycle,
    partners,
)
from firmlake.changes import history, mart_refresh, movements, restatement, upsert
from firmlake.matching import company_names, people
from firmlake.models import (
    activity_from_name,
    capital,
    early_closure,
    forecast,
    segments,
    shell_scores,
)
from firmlake.network import groups, ownership, succession
from firmlake.plans import (
    bronze,
    directories,
    exports,
    full_run,
    gold,
    silver,
    star,
    steps,
)
from firmlake.quality import (
    contradictions,
    deliveries,
    drift,
    integrity,
    profiles,
    quarantine,
    reconciliation,
    repairs,
    salvage,
)
from firmlake.streaming import (
    arriving_files,
    clean_updates,
    daily_counts,
    live_counts,
    quick_closures,
    sessions,
)
from firmlake.streaming.job import StreamJob

Job = Callable[..., DataFrame]

# Each job takes a SparkSession and an input directory. Jobs that write tables also take the lake's ``root``.
JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Batch flow": (
        bronze.ingest_files_to_bronze,
        silver.silver_establishments,
        silver.silver_companies,
        silver.silver_activities,
        silver.silver_municipalities,
        silver.silver_reasons,
        silver.silver_countries,
        silver.silver_qualifications,
        silver.silver_partners,
        silver.latest_row_per_establishment,
        silver.layer_row_counts,
        gold.gold_status_by_municipality,
        gold.gold_openings_by_month,
        gold.gold_activities_by_municipality,
        gold.gold_count_by_state,
        gold.gold_count_by_municipality,
        gold.gold_publish_all_marts,
        full_run.files_to_gold_full_run,
        exports.state_partitioned_write,
        exports.sorted_mart_export,
        star.star_schema_export,
        directories.company_contact_directory,
        directories.company_documents_export,
    ),
    "Single cleaning steps": (
        steps.companies_named_by_position,
        steps.chosen_company_rows,
        steps.companies_with_a_name,
        steps.capital_as_read,
        steps.establishments_with_required_values,
        steps.establishments_with_two_digit_status,
        steps.establishments_in_a_state,
        steps.dates_as_read,
        steps.establishments_with_plausible_dates,
        steps.opening_months,
        steps.statuses_as_read,
        steps.statuses_as_labelled,
        steps.activity_names_as_published,
        steps.activity_names_folded,
        steps.establishments_with_municipality_name,
        steps.landed_states_by_frequency,
    ),
    "Data quality": (
        deliveries.delivery_manifest,
        deliveries.malformed_line_quarantine,
        drift.delivery_drift,
        profiles.inferred_type_audit,
        profiles.establishment_column_profile,
        quarantine.establishment_quarantine,
        quarantine.company_quarantine,
        salvage.salvage_rejected_establishments,
        integrity.orphan_codes,
        integrity.check_digit_failures,
        integrity.head_office_audit,
        integrity.municipality_state_conflicts,
        contradictions.code_list_conflicts,
        contradictions.conflicting_establishment_rows,
        contradictions.date_consistency_audit,
        reconciliation.mart_reconciliation,
        repairs.repair_shifted_rows,
        repairs.fold_accents_in_names,
        repairs.repair_garbled_accents,
        repairs.count_by_municipality_numeric_codes,
    ),
    "Reports": (
        dashboards.establishments_enriched,
        dashboards.dashboard_cube,
        geography.operating_companies_rollup,
        geography.municipality_concentration,
        geography.activity_location_quotient,
        geography.similar_municipalities,
        geography.interstate_branch_flows,
        activities.top_activities_per_municipality,
        activities.activity_hierarchy_by_status,
        activities.secondary_activity_reach,
        activities.activity_pair_lift,
        activities.frequent_activity_sets,
        lifecycle.monthly_stock_by_state,
        lifecycle.state_growth_shift_share,
        lifecycle.cohort_survival,
        lifecycle.closure_reasons_by_year,
        lifecycle.competitors_at_opening,
        companies.capital_by_nature_and_size,
        companies.company_footprint,
        addresses.shared_addresses,
        addresses.address_predecessors,
        partners.partner_portfolios,
        partners.foreign_partners_by_country,
        estimates.approx_distinct_companies,
        estimates.approx_capital_quantiles,
        estimates.approx_frequent_emails,
        estimates.stratified_audit_sample,
    ),
    "Changes between extracts": (
        upsert.upsert_establishments,
        history.establishment_status_history,
        mart_refresh.incremental_mart_refresh,
        restatement.month_end_active_counts,
        movements.status_transitions,
        movements.relocations_by_municipality,
        movements.update_arrival_delays,
    ),
    "Replays of stored input through a stream": (
        arriving_files.stream_files_to_gold,
        clean_updates.stream_clean_updates,
        daily_counts.stream_daily_status_counts,
        live_counts.stream_live_municipality_counts,
        sessions.stream_company_change_sessions,
        quick_closures.stream_quick_closures,
    ),
    "Ownership network": (
        groups.economic_groups,
        groups.hops_to_unfit_company,
        groups.partner_communities,
        ownership.ultimate_owners,
        ownership.ownership_cycles,
        ownership.ownership_influence_rank,
        succession.phoenix_companies,
    ),
    "Matching and models": (
        company_names.similar_company_names,
        people.partner_identity_resolution,
        early_closure.early_closure_model,
        activity_from_name.activity_from_name_model,
        capital.capital_estimate_model,
        segments.municipality_segments,
        forecast.openings_forecast,
        shell_scores.shell_company_scores,
    ),
}
JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}

STREAMS: dict[str, type[StreamJob]] = {
    stream.name: stream
    for stream in (
        arriving_files.ArrivingFiles,
        clean_updates.CleanUpdates,
        daily_counts.DailyStatusCounts,
        live_counts.LiveMunicipalityCounts,
        sessions.FilingSessions,
        quick_closures.QuickClosures,
    )
}
