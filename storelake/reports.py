"""Run a report or model on a lake's tables and publish it as a gold table of the same name."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from storelake.analytics import (
    anomalies,
    customers,
    devices,
    estimates,
    sales,
    stores,
    temperature,
)
from storelake.lake import DEVICE_TABLE, FACT_TABLE, SALES_TABLE, WAREHOUSE_TABLE, Lake
from storelake.models import failures, faults, forecast, readings, segments
from storelake.plans.facts import prepare_kpi_input
from storelake.plans.gold import TIERS_TABLE
from storelake.plans.maintenance import compare_clustering
from storelake.quality import (
    broker,
    drift,
    matching,
    plausibility,
    profiles,
    reconciliation,
    samples,
)
from storelake.schemas import RECORD_COLUMNS
from storelake.settings import Sources
from storelake.tables.table import Table


@dataclass(frozen=True)
class ReportInputs:
    """Inputs available to reports. Each table is read only when a report accesses it.

    Broker reports require ``sources``. Models require ``first_day``: they train on earlier days
    and predict from that day onward. Missing-data reports stop at ``as_of``, a UTC timestamp that
    defaults to the end of the feed's activity.
    """

    lake: Lake
    sources: Sources | None = None
    first_day: date | None = None
    as_of: datetime | None = None

    @property
    def sales(self) -> DataFrame:
        """The raw sales feed from the bronze layer."""
        return self.lake.bronze(SALES_TABLE).read().select(*RECORD_COLUMNS)

    @property
    def readings(self) -> DataFrame:
        """The raw device feed from the bronze layer."""
        return self.lake.bronze(DEVICE_TABLE).read().select(*RECORD_COLUMNS)

    @property
    def bookings(self) -> DataFrame:
        """The latest snapshot of the warehouse's orders."""
        return self.lake.bronze(WAREHOUSE_TABLE).read()

    @property
    def facts(self) -> DataFrame:
        """The fact table, ready for aggregation."""
        return prepare_kpi_input(self.lake.silver(FACT_TABLE).read())

    @property
    def messages(self) -> DataFrame:
        """The messages currently retained by the broker."""
        if self.sources is None:
            raise ValueError("reports on the broker need sources")
        return self.sources.sales_messages.read(self.lake.spark)

    @property
    def cutoff(self) -> date:
        """The first day excluded from model training."""
        if self.first_day is None:
            raise ValueError("models need the first day to answer for")
        return self.first_day


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "category_sales_rollup": lambda inputs: sales.build_sales_rollup(inputs.facts),
    "top_stores_by_region": lambda inputs: sales.get_top_stores(inputs.facts),
    "region_sales_growth": lambda inputs: sales.compute_regional_growth(inputs.facts),
    "order_level_conversion": lambda inputs: sales.compute_order_conversion(
        inputs.facts
    ),
    "store_rank_and_norms": lambda inputs: stores.explain_store_ranks(inputs.facts),
    "store_tier_moves": lambda inputs: stores.compute_tier_transitions(
        inputs.lake.gold(TIERS_TABLE).read(), inputs.lake.rules
    ),
    "rolling_anomaly_rate": lambda inputs: anomalies.compute_rolling_anomaly_rates(
        inputs.facts
    ),
    "anomaly_day_sales_impact": lambda inputs: anomalies.compute_sales_impact(
        inputs.facts
    ),
    "anomaly_day_streaks": lambda inputs: anomalies.find_anomaly_streaks(inputs.facts),
    "anomaly_cause_breakdown": lambda inputs: anomalies.summarize_anomaly_causes(
        inputs.facts
    ),
    "customer_value_tiers": lambda inputs: customers.assign_value_tiers(
        inputs.facts, inputs.lake.rules
    ),
    "customer_return_after_anomaly": lambda inputs: customers.compute_return_rates(
        inputs.facts
    ),
    "customer_identity_groups": lambda inputs: customers.resolve_customer_identities(
        inputs.sales, inputs.bookings
    ),
    "device_status_history": lambda inputs: devices.build_status_periods(
        inputs.readings
    ),
    "device_reliability": lambda inputs: devices.reliability(inputs.readings),
    "sales_during_outages": lambda inputs: devices.aggregate_sales_in_periods(
        inputs.sales, devices.find_outages(inputs.readings)
    ),
    "sales_during_silences": lambda inputs: devices.aggregate_sales_in_periods(
        inputs.sales, devices.find_reporting_gaps(inputs.readings, inputs.as_of)
    ),
    "temperature_spikes": lambda inputs: temperature.find_spikes(inputs.readings),
    "temperature_clipped_baseline": lambda inputs: temperature.compute_clipped_baselines(
        inputs.readings
    ),
    "temperature_drift_alarms": lambda inputs: temperature.detect_drift(
        inputs.readings
    ),
    "approx_distinct_orders": lambda inputs: estimates.sketch_and_estimate(
        inputs.lake, inputs.facts
    ),
    "approx_temperature_quantiles": lambda inputs: estimates.estimate_temperature_quantiles(
        inputs.readings
    ),
    "approx_frequent_customers": lambda inputs: estimates.find_frequent_values(
        inputs.sales, "customerid"
    ),
    "approx_feed_overlap": lambda inputs: estimates.estimate_order_overlap(
        {
            SALES_TABLE: inputs.sales,
            DEVICE_TABLE: inputs.readings,
            WAREHOUSE_TABLE: inputs.bookings,
        }
    ),
    "enrichment_review": lambda inputs: profiles.review_enrichment(
        inputs.sales, inputs.readings, inputs.lake.rules.categories
    ),
    "reading_column_profile": lambda inputs: profiles.profile_text_columns(
        inputs.readings
    ),
    "duplicate_order_conflicts": lambda inputs: profiles.find_duplicate_conflicts(
        inputs.sales, "orderid"
    ),
    "unmatched_sales": lambda inputs: matching.find_unmatched_sales(
        inputs.sales, inputs.readings
    ),
    "reading_match_coverage": lambda inputs: matching.compute_match_coverage(
        inputs.sales, inputs.readings
    ),
    "revenue_bridge": lambda inputs: matching.build_revenue_bridge(
        inputs.sales, inputs.readings
    ),
    "sales_nearest_reading": lambda inputs: matching.join_nearest_readings(
        inputs.sales, inputs.readings
    ),
    "warehouse_reconciliation": lambda inputs: reconciliation.reconcile(
        inputs.sales, inputs.bookings
    ),
    "feed_volume_drops": lambda inputs: plausibility.detect_volume_drops(
        {"sales": inputs.sales, "device": inputs.readings},
        inputs.as_of and inputs.as_of.date(),
    ),
    "feed_number_extremes": lambda inputs: plausibility.profile_numeric_ranges(
        inputs.sales, inputs.readings
    ),
    "device_clock_offsets": lambda inputs: plausibility.compute_clock_offsets(
        inputs.sales, inputs.readings
    ),
    "sales_price_outliers": lambda inputs: plausibility.find_price_outliers(
        inputs.sales
    ),
    "message_lateness": lambda inputs: broker.compute_daily_lateness(inputs.messages),
    "broker_sequence_gaps": lambda inputs: broker.find_sequence_gaps(inputs.messages),
    "message_schema_drift": lambda inputs: drift.detect_schema_drift(inputs.messages),
    "stratified_review_sample": lambda inputs: samples.draw_review_sample(inputs.facts),
    "clustering_quality_report": lambda inputs: compare_clustering(inputs.lake),
    "reading_anomaly_classifier": lambda inputs: readings.score_anomalies(
        inputs.readings, inputs.cutoff
    ),
    "anomaly_type_classifier": lambda inputs: readings.predict_anomaly_types(
        inputs.readings, inputs.cutoff
    ),
    "device_failure_risk": lambda inputs: failures.predict_failure_risk(
        inputs.readings, inputs.cutoff
    ),
    "store_sales_forecast": lambda inputs: forecast.forecast_stores(
        inputs.facts, inputs.cutoff
    ),
    "store_segments": lambda inputs: segments.segment_stores(
        segments.build_store_profiles(inputs.facts)
    ),
    "unlabelled_fault_discovery": lambda inputs: faults.rank_suspect_days(
        inputs.readings
    ),
}


def publish_report(name: str, inputs: ReportInputs) -> Table:
    """Compute the named report from ``REPORTS`` and overwrite its gold table."""
    return inputs.lake.gold(name).overwrite(
        REPORTS[name](inputs), schema_change="replace"
    )
