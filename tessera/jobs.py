"""Named jobs and a command line to run them.

``python -m tessera.jobs <job> <folder> [--show N]`` reads the raw tables from
``<folder>``, runs the job and prints the first rows of its result.  Jobs that
write tables write them below the session's ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import (
    fraud, handoff, permit_profiles, permit_reports, permits, prices, warehouse,
)
from tessera.session import build_session
from tessera.streaming import fraud_stream, permit_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # permit staging
    "clean_permits": permits.run_clean_permits,
    "merge_permit_exports": permits.run_merge_permit_exports,
    "permit_export_changes": permits.run_permit_export_changes,
    "incremental_permit_load": permits.run_incremental_permit_load,
    "latest_permit_records": permits.run_latest_permit_records,
    "unparsed_permit_dates": permits.run_unparsed_permit_dates,
    "unit_mismatch_report": permits.run_unit_mismatch_report,
    "permit_number_uniqueness": permits.run_permit_number_uniqueness,
    "stream_permit_staging": permit_stream.run_stream_permit_staging,
    "compact_permit_staging": permit_stream.run_compact_permit_staging,
    "export_permit_workbooks": handoff.run_export_permit_workbooks,
    # permit profiles
    "profile_permit_columns": permit_profiles.run_profile_permit_columns,
    "describe_permit_columns": permit_profiles.run_describe_permit_columns,
    "describe_permit_columns_approx": permit_profiles.run_describe_permit_columns_approx,
    "permit_null_counts": permit_profiles.run_permit_null_counts,
    "sparse_permit_columns": permit_profiles.run_sparse_permit_columns,
    # warehouse
    "build_permit_warehouse": warehouse.run_build_permit_warehouse,
    "location_dim": warehouse.run_location_dim,
    "zoning_dim": warehouse.run_zoning_dim,
    "permit_type_dim": warehouse.run_permit_type_dim,
    "dwelling_unit_dim": warehouse.run_dwelling_unit_dim,
    "permit_dates": warehouse.run_permit_dates,
    "fact_permits": warehouse.run_fact_permits,
    "fact_foreign_key_violations": warehouse.run_fact_foreign_key_violations,
    "permit_key_violations": warehouse.run_permit_key_violations,
    "permits_missing_from_fact": warehouse.run_permits_missing_from_fact,
    "fact_join_fanout": warehouse.run_fact_join_fanout,
    "type_conformance_violations": warehouse.run_type_conformance_violations,
    "conform_permit_types": warehouse.run_conform_permit_types,
    "refresh_permit_warehouse": warehouse.run_refresh_permit_warehouse,
    # permit reports
    "top_neighborhoods_by_dwelling": permit_reports.run_top_neighborhoods_by_dwelling,
    "top_neighborhoods_by_zoning": permit_reports.run_top_neighborhoods_by_zoning,
    "commercial_development": permit_reports.run_commercial_development,
    "units_by_zoning_and_dwelling": permit_reports.run_units_by_zoning_and_dwelling,
    "demolitions_by_zoning": permit_reports.run_demolitions_by_zoning,
    "monthly_permit_counts": permit_reports.run_monthly_permit_counts,
    "units_by_neighborhood_and_year": permit_reports.run_units_by_neighborhood_and_year,
    "permit_processing_times": permit_reports.run_permit_processing_times,
    "units_under_construction": permit_reports.run_units_under_construction,
    "demolition_growth_correlation": permit_reports.run_demolition_growth_correlation,
    # prices
    "prices_long": prices.run_prices_long,
    "region_year_price_totals": prices.run_region_year_price_totals,
    "top_priced_regions_by_year": prices.run_top_priced_regions_by_year,
    "price_null_counts": prices.run_price_null_counts,
    "region_price_growth": prices.run_region_price_growth,
    "permits_lead_prices": prices.run_permits_lead_prices,
    "export_long_prices_workbook": handoff.run_export_long_prices_workbook,
    # fraud
    "ingest_transactions": fraud.run_ingest_transactions,
    "ingest_transactions_csv": fraud.run_ingest_transactions_csv,
    "preview_transactions": fraud.run_preview_transactions,
    "profile_transactions": fraud.run_profile_transactions,
    "transaction_null_counts": fraud.run_transaction_null_counts,
    "correlation_matrix": fraud.run_correlation_matrix,
    "target_correlation": fraud.run_target_correlation,
    "target_correlation_absolute": fraud.run_target_correlation_absolute,
    "top_correlated_matrix": fraud.run_top_correlated_matrix,
    "stratified_split": fraud.run_stratified_split,
    "positive_class_weight": fraud.run_positive_class_weight,
    "balanced_class_weights": fraud.run_balanced_class_weights,
    "standard_scale": fraud.run_standard_scale,
    "logistic_regression": fraud.run_logistic_regression,
    "decision_tree": fraud.run_decision_tree,
    "random_forest": fraud.run_random_forest,
    "boosted_trees": fraud.run_boosted_trees,
    "compare_classifiers": fraud.run_compare_classifiers,
    "logistic_coefficients": fraud.run_logistic_coefficients,
    "stream_fraud_scores": fraud_stream.run_stream_fraud_scores,
    "fraud_alert_thresholds": fraud.run_fraud_alert_thresholds,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a tessera job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the raw <table>.parquet files")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    JOBS[args.job](spark, args.folder).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
