"""Reconcile the published gold tables with the fact table.

The six tables are committed independently, so an interrupted run leaves some of them stale. This
audit identifies the affected tables and months.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from storelake.functions.columns import zero_if_null
from storelake.functions.money import to_decimal_amount
from storelake.functions.times import start_of_month
from storelake.lake import FACT_TABLE, Lake
from storelake.plans import gold
from storelake.plans.facts import prepare_kpi_input
from storelake.tables.inspection import union_with_labels

# Maps each gold table's additive measures to the fact totals that they must match.
_AUDITED_COLUMNS = {
    gold.DAILY_SALES_TABLE: {"total_sales": "sales", "total_units_sold": "units"},
    gold.MONTHLY_SALES_TABLE: {"total_sales": "sales", "total_units_sold": "units"},
    gold.ANOMALY_TREND_TABLE: {
        "anomaly_count": "anomalies",
        "total_transactions": "orders",
    },
    gold.CONVERSION_TABLE: {"anomaly_orders": "anomalies", "total_orders": "orders"},
    gold.TIERS_TABLE: {"total_sales": "sales"},
    gold.SCORES_TABLE: {"sales": "sales", "anomalies": "anomalies"},
}

# Gold stores monetary amounts as doubles, which lose precision on very large totals.
_RELATIVE_TOLERANCE = 1e-14


def audit_gold(lake: Lake) -> DataFrame:
    """Return the fact total, gold total and ``agrees`` flag per gold table, month and measure.

    A total is null when its side has no rows for the month, which counts as a mismatch. A missing
    table therefore fails the audit for every month.
    """
    combined = union_with_labels(
        {"fact": _fact_totals(lake), "gold": _gold_totals(lake)}, label="side"
    )
    totals = combined.groupBy("table_name", "order_month", "measure").agg(
        *[
            F.sum(when(col("side") == side, zero_if_null("total"))).alias(
                f"{side}_total"
            )
            for side in ("fact", "gold")
        ]
    )
    expected = col("fact_total")
    actual = col("gold_total")
    within_tolerance = F.abs(expected - actual) <= F.abs(expected) * _RELATIVE_TOLERANCE
    return totals.withColumns(
        {
            "fact_total": expected.cast("double"),
            "gold_total": actual.cast("double"),
            "agrees": within_tolerance.eqNullSafe(True),
        }
    )


def _fact_totals(lake: Lake) -> DataFrame:
    by_month = prepare_kpi_input(lake.silver(FACT_TABLE).read()).groupBy("order_month")
    totals = by_month.agg(
        F.sum("salesamount").alias("sales"),
        F.sum("quantity").alias("units"),
        F.sum("anomalyflag_sales").alias("anomalies"),
        count("orderid").alias("orders"),
    )
    expected_totals = [
        struct(
            lit(table).alias("table_name"),
            lit(measure).alias("measure"),
            to_decimal_amount(total_column).alias("total"),
        )
        for table, measures in _AUDITED_COLUMNS.items()
        for measure, total_column in measures.items()
    ]
    return totals.select("order_month", inline(array(*expected_totals)))


def _gold_totals(lake: Lake) -> DataFrame:
    def unpivot_measures(name: str) -> DataFrame:
        table = lake.gold(name)
        if not table.exists():
            return _fact_totals(lake).drop("table_name").limit(0)
        month = start_of_month(gold.GOLD_TABLES[name]).alias("order_month")
        measures = [
            to_decimal_amount(measure).alias(measure)
            for measure in _AUDITED_COLUMNS[name]
        ]
        return table.read().unpivot([month], measures, "measure", "total")

    return union_with_labels(
        {name: unpivot_measures(name) for name in _AUDITED_COLUMNS}
    )


def gold_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables from a data directory's fact archive and audit them against it."""
    lake = gold.create_lake_from_archive(spark, data_dir)
    gold.build_gold(lake)
    return audit_gold(lake)
