"""Sample fact rows for manual review."""

from pyspark.sql import DataFrame, SparkSession

from storelake.operators.sampling import stratified_sample
from storelake.sources.datasets import read_dataset

_STRATA = ("region", "anomalyflag_sales")
_SAMPLE_COLUMNS = ("orderid", "storeid_norm", "ordertime", "devicetype", "sales_amount")


def draw_review_sample(
    facts: DataFrame, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample stratified by region and anomaly flag."""
    return stratified_sample(facts, _STRATA, fraction, seed)


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a 1% review sample from a data directory's fact archive."""
    return draw_review_sample(
        read_dataset(spark, data_dir, "fact_archive").select(*_STRATA, *_SAMPLE_COLUMNS)
    )
