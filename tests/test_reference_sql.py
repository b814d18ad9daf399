"""Every export-side query against its DuckDB reference statement, on the sf0.01 and odd tables."""

import pytest

from compare import assert_same_rows, duck
from riskledger import jobs
from riskledger.plans import etl_sql, history_sql

CASES = [
    ("standardize_export_rows", jobs.standardize_export_rows_job, etl_sql.STANDARDIZED_EXPORT_SQL),
    ("dedup_first_export", jobs.dedup_first_export, etl_sql.DEDUP_FIRST_EXPORT_SQL),
    ("impute_impact_exact", jobs.impute_impact_exact_job, etl_sql.IMPUTE_IMPACT_EXACT_SQL),
    ("impute_medians_table", jobs.impute_medians_table, etl_sql.IMPUTE_MEDIANS_TABLE_SQL),
    ("derive_incident_fields", jobs.derive_incident_fields_job, etl_sql.DERIVE_INCIDENT_FIELDS_SQL),
    ("cleaning_audit", jobs.cleaning_audit, etl_sql.CLEANING_AUDIT_SQL),
    ("fact", jobs.fact_rows, etl_sql.FACT_INCIDENTS_SQL),
    ("gold_monthly_summary", jobs.gold_monthly_summary, etl_sql.GOLD_MONTHLY_SUMMARY_SQL),
    ("impact_by_category", jobs.impact_by_category, etl_sql.IMPACT_BY_CATEGORY_SQL),
    ("high_severity_trend", jobs.high_severity_trend, etl_sql.HIGH_SEVERITY_TREND_SQL),
    ("unit_severity_counts", jobs.unit_severity_counts, etl_sql.UNIT_SEVERITY_COUNTS_SQL),
    ("aging_watchlist", jobs.aging_watchlist, etl_sql.AGING_WATCHLIST_SQL),
    ("resolution_by_category", jobs.resolution_by_category, etl_sql.RESOLUTION_BY_CATEGORY_SQL),
    ("category_counts", jobs.category_counts, etl_sql.CATEGORY_COUNTS_SQL),
    ("aging_bucket_counts", jobs.aging_bucket_counts, etl_sql.AGING_BUCKET_COUNTS_SQL),
    ("reporting_lag_by_unit", jobs.reporting_lag_by_unit, etl_sql.REPORTING_LAG_BY_UNIT_SQL),
    ("quarterly_impact_by_category", jobs.quarterly_impact_by_category, etl_sql.QUARTERLY_IMPACT_BY_CATEGORY_SQL),
    ("dashboard_kpis_by_month", jobs.dashboard_kpis_by_month, etl_sql.DASHBOARD_KPIS_BY_MONTH_SQL),
    ("kpi_grand_totals", jobs.kpi_grand_totals, etl_sql.KPI_GRAND_TOTALS_SQL),
    ("sliced_unit_kpis", jobs.sliced_unit_kpis, etl_sql.SLICED_UNIT_KPIS_SQL),
    ("category_severity_matrix", jobs.category_severity_matrix, etl_sql.CATEGORY_SEVERITY_MATRIX_SQL),
    ("monthly_incident_change", jobs.monthly_incident_change, etl_sql.MONTHLY_INCIDENT_CHANGE_SQL),
    ("sliced_mom_change", jobs.sliced_mom_change, etl_sql.SLICED_MOM_CHANGE_SQL),
    ("calendar_dimension", jobs.calendar_dimension, etl_sql.CALENDAR_DIMENSION_SQL),
    ("taxonomy_conformance", jobs.taxonomy_conformance, etl_sql.TAXONOMY_CONFORMANCE_SQL),
    ("repeated_incident_ids", jobs.repeated_incident_ids, etl_sql.REPEATED_INCIDENT_IDS_SQL),
    ("late_export_rows", jobs.late_export_rows, etl_sql.LATE_EXPORT_ROWS_SQL),
    ("incident_current_state", jobs.incident_current_state, etl_sql.INCIDENT_CURRENT_STATE_SQL),
    ("quarantine_invalid_rows", jobs.quarantine_invalid_rows, etl_sql.QUARANTINE_INVALID_ROWS_SQL),
    ("month_end_backlog", jobs.month_end_backlog, history_sql.MONTH_END_BACKLOG_SQL),
    ("restated_monthly_figures", jobs.restated_monthly_figures, history_sql.RESTATED_MONTHLY_FIGURES_SQL),
    ("export_version_changes", jobs.export_version_changes, history_sql.EXPORT_VERSION_CHANGES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, query, sql):
    path, con = folder
    assert_same_rows(query(spark, path), con, sql)
