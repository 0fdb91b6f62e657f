"""Incrementally sessionize each store's anomalies into incidents.

Spark's session windows either drop late rows or emit all sessions in every batch. Instead, each
batch is aggregated into time buckets, which are stored by day. Only the incidents affected by the
batch are recomputed, from the days they span. A late anomaly can therefore extend an incident or
merge two, and an outlier date does not cause a scan of the days in between.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    lag,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from storelake.functions.columns import indicator
from storelake.functions.times import day_of, time_bucket
from storelake.lake import Lake
from storelake.operators.joins import join_on
from storelake.plans.cleaning import parse_readings
from storelake.runtime import ScratchDir
from storelake.sources.datasets import stream_dataset
from storelake.streaming.sinks import process_stream
from storelake.tables.loads import Load
from storelake.tables.merges import in_values, collect_distinct_periods, replace_rows

ANOMALY_BUCKETS_TABLE = "store_anomaly_slots"
INCIDENTS_TABLE = "store_incidents"


def track_incidents(
    lake: Lake,
    readings: DataFrame,
    interval: str | None = None,
    session_gap: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Maintain a table of incidents: runs of a store's anomalies at most ``session_gap`` apart."""
    buckets = lake.silver(ANOMALY_BUCKETS_TABLE)
    incidents = lake.gold(INCIDENTS_TABLE)
    anomalies = parse_readings(
        readings, required=("storeid", "reading_time"), optional=("devicetype", "flag")
    ).filter("flag = 1")

    def process_batch(batch: DataFrame, load: Load) -> None:
        with ScratchDir(lake.spark) as scratch:
            new_buckets = scratch.save(
                _aggregate_anomaly_buckets(batch, session_gap, load)
            )
            existing = buckets.read().filter(
                in_values(
                    "slot_date", collect_distinct_periods(new_buckets, "slot_date")
                )
            )
            buckets.append(new_buckets.subtract(existing.select(*new_buckets.columns)))
            affected_buckets = _find_affected_buckets(
                buckets.read(), new_buckets, load, session_gap, scratch
            )
            # Incidents only grow, so every incident being replaced starts at one of these buckets.
            keys_to_replace = affected_buckets.select(
                "storeid", "first_at", col("slot_date").alias("start_date")
            )
            replace_rows(
                incidents, keys_to_replace, _aggregate_incidents(affected_buckets)
            )

    empty_buckets = _aggregate_anomaly_buckets(
        lake.spark.createDataFrame([], anomalies.schema), session_gap, Load("")
    )
    buckets.recover().create(empty_buckets.schema, lake.period_layout("slot_date"))
    incident_schema = _aggregate_incidents(
        _sessionize_buckets(empty_buckets, session_gap)
    ).schema
    incidents.recover().create(incident_schema, lake.period_layout("start_date"))
    return process_stream(
        anomalies, lake.checkpoint(incidents), process_batch, interval
    )


def _time_bucket(time_col: str, session_gap: timedelta) -> Column:
    """Assign a time bucket short enough that it cannot span two incidents."""
    return time_bucket(time_col, session_gap / 2)


def _batch_name(load: Load) -> str:
    return f"{load.source}/{load.number}"


def _aggregate_anomaly_buckets(
    anomalies: DataFrame, session_gap: timedelta, load: Load
) -> DataFrame:
    bucket = _time_bucket("reading_time", session_gap).alias("slot")
    day = day_of("reading_time").alias("slot_date")
    return anomalies.groupBy("storeid", bucket, day, "devicetype").agg(
        F.min("reading_time").alias("first_at"),
        F.max("reading_time").alias("last_at"),
        count("*").alias("anomalies"),
        lit(_batch_name(load)).alias("batch"),
    )


def _sessionize_buckets(buckets: DataFrame, session_gap: timedelta) -> DataFrame:
    """Assign incident IDs. A store's bucket count is bounded by time range, not data volume."""
    store_window = Window.partitionBy("storeid").orderBy("slot")
    starts_incident = indicator(
        col("first_at") > lag("last_at").over(store_window) + session_gap
    )
    incident_ids = (
        buckets.groupBy("storeid", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .select(
            "storeid",
            "slot",
            F.sum(starts_incident).over(store_window).alias("incident"),
        )
    )
    return join_on(buckets, incident_ids, ["storeid", "slot"])


def _aggregate_incidents(sessionized: DataFrame) -> DataFrame:
    incidents = sessionized.groupBy("storeid", "incident").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("anomalies").alias("anomalies"),
        count_distinct("devicetype").alias("device_types"),
    )
    return incidents.withColumn("start_date", day_of("first_at")).drop("incident")


def _find_affected_buckets(
    stored_buckets: DataFrame,
    new_buckets: DataFrame,
    load: Load,
    session_gap: timedelta,
    scratch: ScratchDir,
) -> DataFrame:
    """Return all buckets of the incidents that contain a new bucket, with their incident IDs.

    Starts by reading the days around the new buckets, then quadruples the padding whenever an
    incident comes within ``session_gap`` of an unread day.
    """

    def get_surrounding_days(buckets: DataFrame, padding_days: int = 0) -> DataFrame:
        first_day = day_of(col("first_at") - session_gap)
        last_day = day_of(col("last_at") + session_gap)
        date_ranges = buckets.select(
            "storeid", first_day.alias("first"), last_day.alias("last")
        ).distinct()
        days = sequence(date_sub("first", padding_days), date_add("last", padding_days))
        return date_ranges.select(
            "storeid", explode(days).alias("slot_date")
        ).distinct()

    padding_days = 1
    while True:
        days = scratch.save(get_surrounding_days(new_buckets, padding_days))
        candidates = stored_buckets.filter(
            in_values("slot_date", collect_distinct_periods(days, "slot_date"))
        )
        sessionized = scratch.save(
            _sessionize_buckets(
                join_on(candidates, days, days.columns, "semi"), session_gap
            )
        )
        incident_keys = sessionized.filter(col("batch") == _batch_name(load)).select(
            "storeid", "incident"
        )
        affected_buckets = scratch.save(
            join_on(sessionized, incident_keys, incident_keys.columns, "semi")
        )
        if get_surrounding_days(affected_buckets).subtract(days).isEmpty():
            return affected_buckets
        padding_days *= 4


def stream_anomaly_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings in ``data_dir`` and return the incidents table."""
    lake = Lake.for_one_run(spark, partition_by_period=True)
    track_incidents(lake, stream_dataset(spark, data_dir, "device_readings"))
    return lake.gold(INCIDENTS_TABLE).read().drop("start_date")
