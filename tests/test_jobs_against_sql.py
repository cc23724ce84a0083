"""Tests that each job with an exact result matches its reference SQL query on an extract of edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmlake.jobs import JOBS
from firmlake.plain_sql import load_sql
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    "ingest_files_to_bronze": "landed_lines",
    "silver_establishments": "valid_establishments",
    "silver_companies": "valid_companies",
    "silver_activities": "published_activities",
    "silver_municipalities": "municipality_names",
    "silver_reasons": "reason_names",
    "silver_countries": "country_names",
    "silver_qualifications": "qualification_names",
    "silver_partners": "typed_partners",
    "latest_row_per_establishment": "latest_establishment_rows",
    "layer_row_counts": "layer_row_counts",
    "gold_status_by_municipality": "count_by_status",
    "gold_openings_by_month": "count_by_opening_month",
    "gold_activities_by_municipality": "count_by_activity",
    "gold_count_by_state": "count_by_state",
    "gold_count_by_municipality": "count_by_municipality",
    "gold_publish_all_marts": "all_mart_rows",
    "files_to_gold_full_run": "delivered_count_by_municipality",
    "sorted_mart_export": "activity_ranking",
    "star_schema_export": "joined_star",
    "company_contact_directory": "company_contacts",
    "company_documents_export": "company_documents",
    "companies_named_by_position": "landed_companies",
    "chosen_company_rows": "chosen_company_rows",
    "companies_with_a_name": "companies_with_a_name",
    "capital_as_read": "capital_as_read",
    "establishments_with_required_values": "establishments_with_required_values",
    "establishments_with_two_digit_status": "establishments_with_two_digit_status",
    "establishments_in_a_state": "establishments_in_a_state",
    "dates_as_read": "dates_as_read",
    "establishments_with_plausible_dates": "establishments_with_plausible_dates",
    "opening_months": "opening_months",
    "statuses_as_read": "statuses_as_read",
    "statuses_as_labelled": "statuses_as_labelled",
    "activity_names_as_published": "activity_names_as_published",
    "activity_names_folded": "activity_names_folded",
    "establishments_with_municipality_name": "establishments_with_municipality_name",
    "landed_states_by_frequency": "landed_states_by_frequency",
    "delivery_manifest": "delivery_manifest",
    "malformed_line_quarantine": "malformed_lines",
    "delivery_drift": "delivery_drift",
    "inferred_type_audit": "inferred_types",
    "establishment_column_profile": "establishment_column_profile",
    "establishment_quarantine": "rejected_establishments",
    "company_quarantine": "dropped_company_rows",
    "salvage_rejected_establishments": "salvaged_establishments",
    "orphan_codes": "orphan_codes",
    "check_digit_failures": "check_digit_failures",
    "head_office_audit": "head_office_findings",
    "municipality_state_conflicts": "municipality_state_conflicts",
    "code_list_conflicts": "ambiguous_codes",
    "conflicting_establishment_rows": "disagreeing_establishment_rows",
    "date_consistency_audit": "impossible_dates",
    "mart_reconciliation": "mart_balance",
    "repair_shifted_rows": "repaired_shifted_rows",
    "fold_accents_in_names": "folded_names",
    "repair_garbled_accents": "garbled_names",
    "count_by_municipality_numeric_codes": "count_by_municipality_number",
    "establishments_enriched": "enriched_establishments",
    "dashboard_cube": "dashboard_cube",
    "operating_companies_rollup": "operating_companies_by_place",
    "municipality_concentration": "municipality_ranks",
    "activity_location_quotient": "location_quotients",
    "similar_municipalities": "similar_municipalities",
    "interstate_branch_flows": "branch_flows",
    "top_activities_per_municipality": "leading_activities",
    "activity_hierarchy_by_status": "statuses_by_activity_level",
    "secondary_activity_reach": "activity_roles",
    "activity_pair_lift": "activity_pair_lifts",
    "frequent_activity_sets": "activity_bundles",
    "monthly_stock_by_state": "monthly_stock",
    "state_growth_shift_share": "shift_share",
    "cohort_survival": "survival_curves",
    "closure_reasons_by_year": "closure_reasons",
    "competitors_at_opening": "competitors_at_opening",
    "capital_by_nature_and_size": "capital_distribution",
    "company_footprint": "company_footprints",
    "shared_addresses": "shared_addresses",
    "address_predecessors": "address_predecessors",
    "partner_portfolios": "partner_portfolios",
    "foreign_partners_by_country": "foreign_holdings",
    "upsert_establishments": "merged_establishments",
    "establishment_status_history": "status_versions",
    "incremental_mart_refresh": "refreshed_count_by_status",
    "month_end_active_counts": "month_end_active_counts",
    "status_transitions": "status_transitions",
    "relocations_by_municipality": "moves_by_municipality",
    "update_arrival_delays": "arrival_delays",
    "stream_files_to_gold": "streamed_count_by_municipality",
    "stream_clean_updates": "update_outcomes",
    "stream_daily_status_counts": "daily_status_counts",
    "stream_live_municipality_counts": "live_municipality_counts",
    "stream_company_change_sessions": "filing_sessions",
    "stream_quick_closures": "quick_closures",
    "economic_groups": "economic_groups",
    "hops_to_unfit_company": "hops_to_unfit_company",
    "ultimate_owners": "ultimate_owners",
    "ownership_cycles": "ownership_rings",
    "ownership_influence_rank": "ownership_influence",
    "phoenix_companies": "successor_companies",
}


@pytest.fixture(scope="module")
def started(request, spark, odd_dir):
    """Run the selected jobs concurrently and yield their futures, as one job on small tables leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(JOBS[job], spark.newSession(), odd_dir)
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(started, odd_db, job):
    assert_matches_sql(started[job].result(), odd_db, load_sql(SQL_BY_JOB[job]))
