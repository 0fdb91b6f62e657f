"""The KPI job: build the six gold tables from the stored fact table."""

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storelake.functions.money import is_oversized
from storelake.lake import FACT_TABLE, Lake
from storelake.plans import kpis
from storelake.plans.facts import prepare_kpi_input
from storelake.runtime import ScratchDir, run_concurrently
from storelake.sources.datasets import get_dataset_feed
from storelake.tables.inspection import union_with_labels
from storelake.tables.owners import clear_owner

DAILY_SALES_TABLE = "daily_sales_by_region"
MONTHLY_SALES_TABLE = "monthly_sales_by_region"
ANOMALY_TREND_TABLE = "daily_anomaly_trend_by_store"
CONVERSION_TABLE = "daily_conversion_impact_by_store"
TIERS_TABLE = "monthly_store_performance_tiers"
SCORES_TABLE = "monthly_store_weighted_score"

# Maps each gold table to its period column.
GOLD_TABLES = {
    DAILY_SALES_TABLE: "order_date",
    MONTHLY_SALES_TABLE: "order_month",
    ANOMALY_TREND_TABLE: "order_date",
    CONVERSION_TABLE: "order_date",
    TIERS_TABLE: "order_month",
    SCORES_TABLE: "order_month",
}

# The unique key of a row across all six tables.
GOLD_KEY = ("table_name", "order_date", "order_month", "region", "storeid")

logger = logging.getLogger(__name__)


def publish_kpis(
    lake: Lake,
    facts: DataFrame,
    write: Callable[[str, DataFrame], object],
    table_names: Collection[str] = GOLD_TABLES,
) -> None:
    """Compute the given gold tables concurrently and pass each to ``write``.

    The two regional tables share one aggregate of the facts, and the four store tables another.
    """
    kpi_input = prepare_kpi_input(facts)
    regional_tables = {DAILY_SALES_TABLE, MONTHLY_SALES_TABLE}
    with ScratchDir(lake.spark) as scratch:

        def save_if_reused(df: DataFrame, consumers: set[str]) -> DataFrame:
            return scratch.save(df) if len(consumers) > 1 else df

        region_daily, store_daily = run_concurrently(
            lake.spark,
            partial(
                save_if_reused,
                kpis.aggregate_region_daily(kpi_input),
                set(table_names) & regional_tables,
            ),
            partial(
                save_if_reused,
                kpis.aggregate_store_daily(kpi_input),
                set(table_names) - regional_tables,
            ),
        )
        builders = {
            DAILY_SALES_TABLE: lambda: kpis.aggregate_regional_sales(
                region_daily, "order_date"
            ),
            MONTHLY_SALES_TABLE: lambda: kpis.aggregate_regional_sales(
                region_daily, "order_month"
            ),
            ANOMALY_TREND_TABLE: lambda: kpis.compute_anomaly_trend(store_daily),
            CONVERSION_TABLE: lambda: kpis.compute_conversion_impact(store_daily),
            TIERS_TABLE: lambda: kpis.compute_store_tiers(
                kpis.aggregate_store_monthly(store_daily), lake.rules
            ),
            SCORES_TABLE: lambda: kpis.compute_store_scores(
                kpis.aggregate_store_monthly(store_daily), lake.rules
            ),
        }

        def publish(name: str) -> None:
            write(name, builders[name]())

        jobs = [partial(publish, name) for name in table_names]
        run_concurrently(lake.spark, *jobs, partial(_warn_of_oversized_amounts, facts))


def _warn_of_oversized_amounts(facts: DataFrame) -> None:
    """Warn about amounts too large to sum. Data skipping on file statistics keeps this cheap."""
    if ("salesamount", "double") in facts.dtypes:
        if n_rows := facts.filter(is_oversized("salesamount")).count():
            logger.warning(
                "%d amounts of 1e22 or more are left out of the sales totals", n_rows
            )


def build_gold(lake: Lake, table_names: Collection[str] = GOLD_TABLES) -> None:
    """Overwrite the given gold tables from the fact table, which may use legacy column names."""

    def overwrite(name: str, df: DataFrame) -> None:
        clear_owner(lake.gold(name)).overwrite(
            df, lake.period_layout(GOLD_TABLES[name])
        )

    publish_kpis(lake, lake.silver(FACT_TABLE).read(), overwrite, table_names)


def read_gold(lake: Lake) -> DataFrame:
    """Return the union of all six gold tables, labeling each row with its ``table_name``."""
    union_df = union_with_labels({name: lake.gold(name).read() for name in GOLD_TABLES})
    return union_df.select(
        *GOLD_KEY, *[name for name in union_df.columns if name not in GOLD_KEY]
    )


def create_lake_from_archive(spark: SparkSession, data_dir: str) -> Lake:
    """Create a single-run lake whose fact table is a data folder's archive, read in place."""
    lake = Lake.for_one_run(spark)
    lake.silver(FACT_TABLE).attach(get_dataset_feed(data_dir, "fact_archive").path)
    return lake


def _build_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = create_lake_from_archive(spark, data_dir)
    build_gold(lake, [name])
    return lake.gold(name).read()


def gold_daily_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sales, units and distinct orders per region from the fact archive."""
    return _build_gold_table(spark, data_dir, DAILY_SALES_TABLE)


def gold_monthly_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sales, units and distinct orders per region from the fact archive."""
    return _build_gold_table(spark, data_dir, MONTHLY_SALES_TABLE)


def gold_daily_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each store's daily anomaly count and rate from the fact archive."""
    return _build_gold_table(spark, data_dir, ANOMALY_TREND_TABLE)


def gold_daily_conversion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each store's daily share of anomaly-free orders from the fact archive."""
    return _build_gold_table(spark, data_dir, CONVERSION_TABLE)


def gold_monthly_store_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each store's monthly sales tier from the fact archive."""
    return _build_gold_table(spark, data_dir, TIERS_TABLE)


def gold_monthly_store_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each store's monthly score from the fact archive."""
    return _build_gold_table(spark, data_dir, SCORES_TABLE)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six gold tables from the fact archive and return their union."""
    lake = create_lake_from_archive(spark, data_dir)
    build_gold(lake)
    return read_gold(lake)
