"""Every job that has a DuckDB statement returns the same rows as that statement."""

import pytest

from compare import differences
from shelfwise import jobs
from shelfwise.operators import analytics, audit, inventory, manifest, marts, quality, stock_control, supply
from shelfwise.plans import dimensions, loads, reconcile, restatement, withdrawal

# The planner's choice that the statement of the filtered queue is written for.
CHOICES = {"queue_by_category": {"categories": ["Home", "Garden", "home"]}}

STATEMENTS = {
    "operations_kpis": marts.OPERATIONS_KPIS_SQL,
    "store_performance": marts.STORE_PERFORMANCE_SQL,
    "store_revenue_margin_series": marts.STORE_REVENUE_MARGIN_SERIES_SQL,
    "latest_stock_position": marts.LATEST_STOCK_POSITION_SQL,
    "units_by_store_product": marts.UNITS_BY_STORE_PRODUCT_SQL,
    "reorder_queue": marts.REORDER_QUEUE_SQL,
    "queue_by_category": marts.QUEUE_BY_CATEGORY_SQL,
    "queue_categories": marts.QUEUE_CATEGORIES_SQL,
    "queue_gap_scale": marts.QUEUE_GAP_SCALE_SQL,
    "queue_by_store": marts.QUEUE_BY_STORE_SQL,
    "result_sizes": marts.RESULT_SIZES_SQL,
    "line_revenue_margin": marts.LINE_REVENUE_MARGIN_SQL,
    "rejected_record_count": marts.REJECTED_RECORD_COUNT_SQL,
    "scorecard": marts.SCORECARD_SQL,
    "daily_store_revenue": analytics.DAILY_STORE_REVENUE_SQL,
    "category_performance": analytics.CATEGORY_PERFORMANCE_SQL,
    "top_products_per_store": analytics.TOP_PRODUCTS_PER_STORE_SQL,
    "monthly_store_rank": analytics.MONTHLY_STORE_RANK_SQL,
    "month_over_month_store_growth": analytics.MONTH_OVER_MONTH_STORE_GROWTH_SQL,
    "store_category_rollup": analytics.STORE_CATEGORY_ROLLUP_SQL,
    "abc_product_classes": analytics.ABC_PRODUCT_CLASSES_SQL,
    "product_sales_velocity": analytics.PRODUCT_SALES_VELOCITY_SQL,
    "negative_margin_lines": analytics.NEGATIVE_MARGIN_LINES_SQL,
    "category_share_by_month": analytics.CATEGORY_SHARE_BY_MONTH_SQL,
    "heavy_hitter_products_approx": analytics.HEAVY_HITTER_PRODUCTS_APPROX_SQL,
    "stock_position_changes": inventory.STOCK_POSITION_CHANGES_SQL,
    "restock_events": inventory.RESTOCK_EVENTS_SQL,
    "rolling_7day_units": inventory.ROLLING_7DAY_UNITS_SQL,
    "low_stock_lines_by_store": inventory.LOW_STOCK_LINES_BY_STORE_SQL,
    "fulfillment_days_histogram": inventory.FULFILLMENT_DAYS_HISTOGRAM_SQL,
    "fulfillment_percentiles": inventory.FULFILLMENT_PERCENTILES_SQL,
    "revenue_anomaly_days": inventory.REVENUE_ANOMALY_DAYS_SQL,
    "category_conflicts": inventory.CATEGORY_CONFLICTS_SQL,
    "batch_lineage_counts": inventory.BATCH_LINEAGE_COUNTS_SQL,
    "header_contract_check": manifest.HEADER_CONTRACT_CHECK_SQL,
    "batch_identity": manifest.BATCH_IDENTITY_SQL,
    "pending_extracts": manifest.PENDING_EXTRACTS_SQL,
    "load_run_history": manifest.LOAD_RUN_HISTORY_SQL,
    "reject_reason_counts": audit.REJECT_REASON_COUNTS_SQL,
    "reject_examples_per_reason": audit.REJECT_EXAMPLES_PER_REASON_SQL,
    "reject_reason_trend": audit.REJECT_REASON_TREND_SQL,
    "reject_rate_by_source": audit.REJECT_RATE_BY_SOURCE_SQL,
    "late_order_lines": audit.LATE_ORDER_LINES_SQL,
    "extract_arrival_lateness": audit.EXTRACT_ARRIVAL_LATENESS_SQL,
    "duplicate_order_ids": quality.DUPLICATE_ORDER_IDS_SQL,
    "duplicate_row_classification": quality.DUPLICATE_ROW_CLASSIFICATION_SQL,
    "fact_integrity_check": quality.FACT_INTEGRITY_CHECK_SQL,
    "row_validation": quality.ROW_VALIDATION_SQL,
    "rejected_order_rows": quality.REJECTED_ORDER_ROWS_SQL,
    "accepted_order_rows": quality.ACCEPTED_ORDER_ROWS_SQL,
    "order_extract_ingest": loads.ORDER_EXTRACT_INGEST_SQL,
    "facts_as_of_load": loads.FACTS_AS_OF_LOAD_SQL,
    "reject_log_after_ingest": loads.REJECT_LOG_AFTER_INGEST_SQL,
    "order_version_history": loads.ORDER_VERSION_HISTORY_SQL,
    "refreshed_scorecard": loads.REFRESHED_SCORECARD_SQL,
    "supplier_lead_time": supply.SUPPLIER_LEAD_TIME_SQL,
    "replenishment_plan": supply.REPLENISHMENT_PLAN_SQL,
    "stock_transfer_plan": supply.STOCK_TRANSFER_PLAN_SQL,
    "month_end_stock_value": stock_control.MONTH_END_STOCK_VALUE_SQL,
    "stock_shrinkage": stock_control.STOCK_SHRINKAGE_SQL,
    "reorder_level_review": stock_control.REORDER_LEVEL_REVIEW_SQL,
    "month_restatement": restatement.MONTH_RESTATEMENT_SQL,
    "withdraw_batch": withdrawal.WITHDRAWN_LAST_BATCH_SQL,
    "dimensional_model": dimensions.DIMENSIONAL_MODEL_SQL,
    "load_reconciliation": reconcile.LOAD_RECONCILIATION_SQL,
    "unresolved_rejects": reconcile.UNRESOLVED_REJECTS_SQL,
}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    assert differences(getattr(jobs, name)(spark, folder, **CHOICES.get(name, {})), folder, STATEMENTS[name]) == []
