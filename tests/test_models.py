"""Tests for the models: accuracy on held-out years, data leakage and edge cases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import expr

from beatbook.models.closure import predict_closure
from beatbook.models.crime_type import predict_types
from beatbook.models.forecast import forecast_regions
from beatbook.models.peers import peer_groups
from beatbook.queries import learning
from beatbook.queries.layers_sql import with_layer_ctes
from beatbook.queries.workspace import consolidated_crimes, staged_crimes
from tests.helpers import bag, create_df, run_sql, to_tuples


def select(source_dir: str, sql: str) -> list[tuple]:
    return to_tuples(run_sql(source_dir, with_layer_ctes(sql)))


def test_type_model_beats_majority_class_baseline(spark, sample_exports):
    training_sql = "SELECT crime_type FROM prcs_rows WHERE year(report_date) < 2024 AND crime_type IS NOT NULL"
    scoring_sql = "SELECT crime_id, crime_type FROM prcs_rows WHERE year(report_date) >= 2024 OR crime_type IS NULL"
    class_counts = Counter(name for (name,) in select(sample_exports, training_sql))
    rows = learning.learned_type_imputation(spark, sample_exports).collect()
    test_rows = [row for row in rows if row.role == "test"]

    assert bag((row.crime_id, row.actual_type) for row in rows) == bag(
        select(sample_exports, scoring_sql)
    )
    assert {row.predicted_type for row in rows} <= class_counts.keys()
    accuracy = np.mean([row.actual_type == row.predicted_type for row in test_rows])
    assert (
        accuracy
        > np.mean(
            [
                row.actual_type == max(class_counts, key=class_counts.get)
                for row in test_rows
            ]
        )
        + 0.15
    )


def test_holdout_labels_do_not_leak_into_type_predictions(spark, awkward_exports):
    crimes_df = staged_crimes(spark, awkward_exports).filter("source_system = 'PRCS'")
    masked_df = crimes_df.withColumn(
        "crime_type", expr("if(year(report_date) >= 2024, 'Unseen', crime_type)")
    )
    original, masked = (predict_types(df, 2024) for df in (crimes_df, masked_df))

    columns = ("crime_id", "predicted_type")
    assert bag(original.rows.select(*columns)) == bag(masked.rows.select(*columns))
    assert original.rows.filter("predicted_type IS NULL").count() == 0
    scores = masked.scores().first()
    assert scores.test_rows > 0 and scores.model == scores.baseline == 0


def test_predicted_type_is_null_without_training_data(spark, awkward_exports):
    predictions = learning.learned_type_imputation(
        spark, awkward_exports, test_year=1
    ).collect()
    assert predictions and {row.predicted_type for row in predictions} == {None}


def test_closure_model_beats_base_rate_baseline(spark, sample_exports):
    outcomes = select(
        sample_exports,
        """
        SELECT year(report_date), source_system, crime_id, coalesce(close_date <= report_date + INTERVAL 30 DAY, false)
        FROM judged_rows WHERE route = 'good' AND report_date IS NOT NULL""",
    )
    base_rate = np.mean([closed for year, *_, closed in outcomes if year < 2024])
    rows = learning.closure_prediction(spark, sample_exports).collect()

    assert bag(row[:3] for row in rows) == bag(
        row[1:] for row in outcomes if row[0] == 2024
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    brier_score = np.mean(
        [(row.probability - row.closed_in_30_days) ** 2 for row in rows]
    )
    assert brier_score < 0.7 * np.mean(
        [(base_rate - row.closed_in_30_days) ** 2 for row in rows]
    )


def test_holdout_labels_do_not_leak_into_closure_probabilities(spark, awkward_exports):
    crimes_df = consolidated_crimes(spark, awkward_exports)
    masked_df = crimes_df.withColumn(
        "close_date", expr("if(year(report_date) >= 2024, NULL, close_date)")
    )
    original, masked = (
        {row[:2]: row.probability for row in predict_closure(df, 2024).rows.collect()}
        for df in (crimes_df, masked_df)
    )
    assert original and masked == pytest.approx(original)


def test_closure_probability_is_one_half_without_training_data(spark, awkward_exports):
    predictions = predict_closure(
        consolidated_crimes(spark, awkward_exports).filter("year(report_date) >= 2024"),
        2024,
    )
    assert {row.probability for row in predictions.rows.collect()} == {0.5}


def test_forecast_beats_seasonal_naive_baseline(spark, sample_exports):
    monthly_sql = "SELECT region_name, year(report_date), month(report_date), count(*) FROM clean_rows GROUP BY ALL"
    counts = Counter(
        {
            row[:3]: row[3]
            for row in select(sample_exports, monthly_sql)
            if None not in row
        }
    )
    regions = {region for region, year, _ in counts if year < 2024}
    rows = learning.region_month_forecast(spark, sample_exports).collect()

    expected = [
        (name, m, counts[name, 2024, m], counts[name, 2023, m])
        for name in regions
        for m in range(1, 13)
    ]
    assert bag(row[:4] for row in rows) == bag(expected)
    total_abs_error = sum(abs(row.forecast_crime - row.actual_crime) for row in rows)
    assert total_abs_error < 0.85 * sum(
        abs(row.previous_crime - row.actual_crime) for row in rows
    )


def test_holdout_year_does_not_leak_into_forecast(spark, awkward_exports):
    crimes_df = consolidated_crimes(spark, awkward_exports)
    with_holdout, without_holdout = (
        {
            row[:2]: row.forecast_crime
            for row in forecast_regions(df, 2024).rows.collect()
        }
        for df in (crimes_df, crimes_df.filter("year(report_date) < 2024"))
    )
    assert with_holdout == without_holdout
    assert with_holdout and all(
        math.isfinite(value) and value >= 0 for value in with_holdout.values()
    )


@pytest.mark.parametrize("reported", [datetime(1970, 1, 1), datetime(2023, 12, 31)])
def test_forecast_handles_single_training_row(spark, reported):
    records = [("a", reported), ("b", datetime(2024, 1, 1))]
    crimes_df = create_df(
        spark, "region_name string, report_date timestamp_ntz", records
    )
    rows = forecast_regions(crimes_df, 2024).rows.collect()
    assert bag(row[:2] for row in rows) == bag(("a", month) for month in range(1, 13))
    assert all(0 <= row.forecast_crime <= 1 for row in rows)


def forecast_total(spark, monthly_counts: dict[tuple[int, int], int]) -> float:
    records = [
        ("a", datetime(*month, 1))
        for month, count in monthly_counts.items()
        for _ in range(count)
    ]
    crimes_df = create_df(
        spark, "region_name string, report_date timestamp_ntz", records
    )
    return sum(
        row.forecast_crime for row in forecast_regions(crimes_df, 2024).rows.collect()
    )


def test_forecast_uses_full_history_and_is_robust_to_spikes_and_placeholder_dates(
    spark,
):
    constant_counts = {
        (year, month): 20 for year in range(2011, 2024) for month in range(1, 13)
    }
    assert forecast_total(spark, constant_counts) == pytest.approx(240)
    assert forecast_total(spark, {**constant_counts, (2012, 5): 25}) != pytest.approx(
        240
    )
    assert forecast_total(
        spark, {**constant_counts, (2023, 11): 900, (1970, 1): 50}
    ) == pytest.approx(240, rel=0.03)


def test_closure_model_converges(spark, awkward_exports, monkeypatch):
    original_fit = LogisticRegression.fit
    fitted_models = []

    def fit_and_capture(estimator, training_df):
        fitted_models.append(original_fit(estimator, training_df))
        return fitted_models[-1]

    monkeypatch.setattr(LogisticRegression, "fit", fit_and_capture)
    predict_closure(consolidated_crimes(spark, awkward_exports), 2024)
    *_, previous_loss, final_loss = fitted_models[0].summary.objectiveHistory
    assert final_loss == pytest.approx(previous_loss, rel=1e-4)


def test_each_station_is_assigned_to_nearest_centroid(spark, sample_exports):
    crimes = select(sample_exports, "SELECT station_name, crime_type FROM clean_rows")
    type_counts = Counter(crime_type for _, crime_type in crimes)
    by_station = defaultdict(Counter)
    for station, crime_type in crimes:
        by_station[station][crime_type] += 1
    top_types = sorted(
        type_counts, key=lambda crime_type: (-type_counts[crime_type], crime_type)
    )[:10]
    rows = learning.station_profile_clusters(spark, sample_exports).collect()

    totals = {
        station: counts.total()
        for station, counts in by_station.items()
        if station is not None
    }
    assert {row.station_name: row.crimes for row in rows} == {
        name: total for name, total in totals.items() if total >= 20
    }
    profiles = np.array(
        [
            [
                by_station[row.station_name][crime_type] / row.crimes
                for crime_type in top_types
            ]
            for row in rows
        ]
    )
    clusters = np.array([row.cluster_id for row in rows])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), clusters]
    )
    assert [row.distance for row in rows] == pytest.approx(
        distances.min(axis=1), abs=1e-3
    )


@pytest.mark.parametrize(("profiles", "clusters"), [(1, 1), (3, 3), (6, 5)])
def test_no_cluster_is_empty_when_most_station_profiles_are_identical(
    spark, profiles, clusters
):
    records = [
        (str(station), str(crime_type))
        for station, crime_type in enumerate([*range(profiles), *[0] * 200])
    ]
    crimes_df = create_df(spark, "station_name string, crime_type string", records)
    assert {
        row.cluster_id for row in peer_groups(crimes_df, min_crimes=1).collect()
    } == set(range(clusters))
