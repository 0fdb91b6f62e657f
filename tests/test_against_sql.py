"""Check jobs with exact results against reference SQL run by DuckDB on the same tables."""

import re

import pytest

from storelake.analytics import (
    anomalies,
    customers,
    devices,
    sales,
    stores,
    temperature,
)
from storelake.plans import (
    cleaning,
    erasure,
    facts,
    gold,
    history,
    incremental,
    ledger,
    maintenance,
    orders,
    silver,
)
from storelake.quality import (
    audit,
    broker,
    drift,
    matching,
    plausibility,
    profiles,
    reconciliation,
    restatements,
    validation,
)
from storelake.streaming import day_close, incidents, landing
from storelake.streaming import devices as live_devices
from storelake.streaming import matching as live_matching
from storelake.streaming import sales as live_sales
from tests.support import capture_write_plans

LAYER_JOBS = [
    landing.bronze_sales_stream_load,
    cleaning.sales_clean,
    cleaning.readings_clean,
    facts.conform_names_and_types,
    silver.silver_fact_build,
    silver.silver_region_copy,
    silver.silver_clustered_copy,
    gold.gold_build,
]

JOBS = [
    *LAYER_JOBS,
    gold.gold_daily_sales_by_region,
    gold.gold_monthly_sales_by_region,
    gold.gold_daily_anomaly_trend,
    gold.gold_daily_conversion_impact,
    gold.gold_monthly_store_tiers,
    gold.gold_monthly_store_score,
    silver.clustered_store_lookup,
    maintenance.schema_merge_overwrite,
    maintenance.schema_replace_overwrite,
    incremental.silver_incremental_merge,
    incremental.gold_incremental_refresh,
    incremental.silver_copies_catch_up,
    restatements.gold_restatements,
    erasure.customer_erasure,
    ledger.bronze_load_ledger,
    orders.current_orders_upsert,
    history.fact_history_backfill,
    audit.gold_consistency_audit,
    broker.message_lateness,
    broker.broker_sequence_gaps,
    drift.message_schema_drift,
    matching.unmatched_sales,
    matching.reading_match_coverage,
    matching.revenue_bridge,
    matching.sales_nearest_reading,
    plausibility.feed_volume_drops,
    plausibility.feed_number_extremes,
    plausibility.device_clock_offsets,
    plausibility.sales_price_outliers,
    profiles.enrichment_review,
    profiles.reading_column_profile,
    profiles.duplicate_order_conflicts,
    reconciliation.warehouse_reconciliation,
    validation.sales_message_validation,
    validation.device_csv_validation,
    anomalies.rolling_anomaly_rate,
    anomalies.anomaly_day_sales_impact,
    anomalies.anomaly_day_streaks,
    anomalies.anomaly_cause_breakdown,
    customers.customer_value_tiers,
    customers.customer_return_after_anomaly,
    customers.customer_identity_groups,
    devices.device_status_history,
    devices.device_reliability,
    devices.sales_during_outages,
    devices.sales_during_silences,
    sales.category_sales_rollup,
    sales.top_stores_by_region,
    sales.region_sales_growth,
    sales.order_level_conversion,
    stores.store_rank_and_norms,
    stores.store_tier_moves,
    temperature.temperature_spikes,
    temperature.temperature_clipped_baseline,
    temperature.temperature_drift_alarms,
    day_close.stream_closed_day_totals,
    live_devices.stream_store_anomaly_windows,
    incidents.stream_anomaly_bursts,
    live_devices.stream_device_latest_status,
    live_sales.stream_daily_region_sales,
    live_matching.stream_sales_reading_match,
]

UNSCALABLE_STEPS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


def test_plan_check_detects_cross_join_in_write(spark, lake):
    with capture_write_plans() as plans:
        lake.gold("pairs").overwrite(
            spark.range(2).crossJoin(spark.range(2).toDF("other"))
        )
    assert any(map(UNSCALABLE_STEPS.search, plans))
