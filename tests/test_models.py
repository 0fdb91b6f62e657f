"""Test the models for holdout accuracy on sample data, data leakage and prediction coverage."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from storelake.functions.parsing import parse_timestamp
from storelake.models import failures, faults, forecast, readings, segments
from storelake.plans.facts import prepare_kpi_input
from storelake.sources.datasets import read_dataset
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    create_input_df,
    get_sample_folder,
)

CUTOFF = readings.CUTOFF


@pytest.fixture(scope="module")
def sample():
    return get_sample_folder("sf0.01")


def area_under_roc(predictions, score_column):
    positives, negatives = (
        np.array([row[score_column] for row in predictions if row.label == label])
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def reading(event_time, **fields):
    return {"storeid": "7", "devicetype": "POS", "ordertime": str(event_time), **fields}


def test_anomaly_type_classifier_beats_majority_class_baseline(spark, sample):
    predictions = (
        readings.anomaly_type_classifier(spark, sample)
        .filter("label IS NOT NULL")
        .collect()
    )
    correct_count = sum(row.predicted_type == row.label for row in predictions)
    assert correct_count >= max(
        Counter(row.label for row in predictions).values()
    ) + 0.15 * len(predictions)


@pytest.mark.parametrize(
    ("training", "chance", "suggestion"),
    [
        ([], 0.0, None),
        ([reading("2024-04-01", anomalyflag="1", anomalytype="Jam: x")], 1.0, "Jam"),
    ],
)
def test_classifiers_handle_empty_or_single_class_training_data(
    spark, training, chance, suggestion
):
    holdout_row = {"ordertime": "2024-05-02", "anomalyflag": "01", "temperature": "ERR"}
    df = create_input_df(
        spark, "device_readings", [*training, holdout_row, holdout_row, {}]
    )
    assert_rows_equal(
        readings.score_anomalies(df, CUTOFF).select("probability"), [(chance,)] * 2
    )
    predictions_df = readings.predict_anomaly_types(df, CUTOFF)
    assert_rows_equal(predictions_df.select("predicted_type"), [(suggestion,)] * 2)


def test_failure_risk_is_independent_of_future_data_and_row_order(spark, sample):
    full_df = read_dataset(spark, sample, "device_readings")
    history_df = full_df.filter(
        parse_timestamp("ordertime").cast("date") <= "2024-05-10"
    ).repartition(5)
    with_future_df, without_future_df = (
        failures.predict_failure_risk(df, CUTOFF)
        .filter("reading_date <= '2024-05-10'")
        .drop("label")
        for df in (full_df, history_df)
    )
    assert_rows_equal(with_future_df, without_future_df)


def test_forecast_beats_seasonal_naive_and_matches_mean_baseline(spark, sample):
    daily_sales_sql = "SELECT storeid_norm, ordertime::DATE, sum(sales_amount) FROM fact_archive GROUP BY ALL"
    daily_totals = connect_duckdb(sample).execute(daily_sales_sql).fetchall()
    sales = Counter(
        {(store, day): float(total or 0) for store, day, total in daily_totals}
    )
    forecast_start = date(2024, 2, 16)
    training_days = [
        forecast_start - timedelta(n)
        for n in range(1, (forecast_start - date(2023, 8, 1)).days + 1)
    ]
    last_week = {day.weekday(): day for day in training_days[:7]}
    rows = forecast.store_sales_forecast(spark, sample).collect()
    actual = [sales[row.storeid, row.order_date] for row in rows]

    assert [row.actual_sales for row in rows] == pytest.approx(actual)
    error = math.dist(actual, [row.forecast_sales for row in rows])
    seasonal_baseline = [
        sales[row.storeid, last_week[row.order_date.weekday()]] for row in rows
    ]
    mean_baseline = [
        sum(sales[row.storeid, day] for day in training_days) / len(training_days)
        for row in rows
    ]
    assert error <= 0.95 * math.dist(actual, seasonal_baseline)
    assert error <= 1.05 * math.dist(actual, mean_baseline)


def test_forecast_covers_all_known_stores_and_ignores_future_data(spark):
    def run_forecast(*sales):
        rows = [
            {
                "storeid_norm": store,
                "ordertime": datetime(2024, 2, day),
                "sales_amount": amount,
            }
            for store, day, amount in sales
        ]
        facts_df = prepare_kpi_input(create_input_df(spark, "fact_archive", rows))
        return forecast.forecast_stores(facts_df, date(2024, 2, 16)).drop(
            "actual_sales"
        )

    training_sales = [
        (1, 1, Decimal(70)),
        (2, 2, Decimal(-5)),
        (3, 15, None),
        (None, 3, Decimal(9)),
    ]
    rows = run_forecast(*training_sales).collect()
    assert Counter(row.storeid for row in rows) == {1: 14, 2: 14, 3: 14}
    assert all(0 <= row.forecast_sales < math.inf for row in rows)
    assert_rows_equal(
        run_forecast(*training_sales, (1, 16, Decimal(999)), (4, 20, Decimal(1))), rows
    )


def test_every_store_is_assigned_to_nearest_centroid(spark, sample):
    stores = np.array(segments.store_segments(spark, sample).drop("storeid").collect())
    features = stores[:, :-1]
    assignments = stores[:, -1].astype(int)
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(assignments) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled_features[assignments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).all()
    assert squared_distances.min(axis=1).sum() <= 0.6 * (scaled_features**2).sum()


@pytest.mark.parametrize("kinds", [0, 1, 2, 4])
def test_segment_count_matches_distinct_feature_vectors(spark, kinds):
    feature_values = [0.1 * i for i in range(kinds)] + [0.0] * (50 if kinds else 0)
    rows = [(store, value, 1.0) for store, value in enumerate(feature_values)]
    actual = segments.segment_stores(
        create_df(spark, "storeid int, a double, b double", rows)
    ).collect()
    assert len(actual) == len(rows)
    assert len({row.segment for row in actual}) == kinds


def test_injected_faults_rank_highest(spark):
    def make_reading(day_offset, celsius, status="OK", flag="0"):
        reading_date = date(2024, 3, 1) + timedelta(day_offset)
        return reading(
            reading_date,
            temperature=str(celsius),
            devicestatus=status,
            anomalyflag=flag,
        )

    rows = [
        make_reading(day_offset, 20 + day_offset % 3 / 2) for day_offset in range(60)
    ]
    rows += [
        make_reading(60, 45),
        make_reading(61, 20, "WARN"),
        make_reading(62, 185),
        make_reading(63, 60, flag="1"),
        {},
    ]
    ranked = faults.rank_suspect_days(
        create_input_df(spark, "device_readings", rows)
    ).collect()
    assert len(ranked) == 63
    top_faults = {
        (row.reading_date, row.main_symptom) for row in ranked if row.fault_rank <= 2
    }
    assert top_faults == {
        (date(2024, 4, 30), "heat"),
        (date(2024, 5, 1), "trouble_share"),
    }


@pytest.mark.parametrize(("n_types", "by_device"), [(120, False), (20, True)])
def test_classifier_learns_every_anomaly_type_and_device_type(
    spark, n_types, by_device
):
    def make_anomaly(type_index, day):
        device_type, celsius = (
            (f"kind {type_index}", "20") if by_device else ("POS", str(type_index))
        )
        record = {
            "storeid": "7",
            "devicetype": device_type,
            "temperature": celsius,
            "ordertime": day,
        }
        return record | {"anomalyflag": "1", "anomalytype": f"type {type_index}"}

    days = ["2024-04-01"] * 6 + ["2024-05-02"]
    df = create_input_df(
        spark,
        "device_readings",
        [make_anomaly(n, d) for n in range(n_types) for d in days],
    )
    predictions = readings.predict_anomaly_types(df, CUTOFF).collect()
    assert len(predictions) == n_types
    assert all(row.predicted_type == row.label for row in predictions)


def test_training_features_do_not_leak_future_data(spark, sample):
    def build_features(df):
        return (
            failures.build_device_day_examples(df, 2)
            .filter("reading_date <= '2024-03-15'")
            .drop("label")
        )

    df = read_dataset(spark, sample, "device_readings")
    assert_rows_equal(
        build_features(df.filter(parse_timestamp("ordertime") < "2024-03-16")),
        build_features(df),
    )
