"""Evaluate the models on held-out data and check for data leakage."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from placetally.learning.birth_forecast import forecast_year, learn_birth_forecast
from placetally.learning.move_risk import build_move_examples, learn_move_risk
from placetally.learning.place_model import learn_place_from_address, fit_vote_model
from placetally.learning.postal_profiles import (
    AGE_BANDS,
    cluster_postal_codes,
    learn_postal_profiles,
)
from placetally.plans.cohort import select_cohort
from placetally.settings import REPORTING_DATE
from tests.support import (
    DEFINITIONS,
    address,
    assert_matches_sql,
    get_expected_rows,
    geocode,
    collect_sorted_rows,
    write_register,
)


def test_every_address_has_label_and_prediction(spark, data_dir):
    result_df = learn_place_from_address(spark, data_dir)
    assert_matches_sql(
        result_df.drop("predicted", "confidence"),
        DEFINITIONS["address_labels"],
        data_dir,
    )
    pdf = result_df.toPandas()
    assert set(pdf.predicted) <= set(pdf[pdf.split == "train"].label)
    assert pdf.confidence.between(0, 1).all()


def test_place_model_beats_postal_code_baseline_on_test_set(spark, sample_dir):
    pdf = learn_place_from_address(spark, sample_dir).toPandas()
    postal_codes = {
        row[0]: row[5] for row in get_expected_rows("latest_active_address", sample_dir)
    }
    pdf["code"] = pdf.pmi_id.map(postal_codes)
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    mode_by_code = train.groupby("code").label.agg(lambda labels: labels.mode()[0])
    baseline = test.code.map(mode_by_code).fillna(train.label.mode()[0])
    is_correct = test.predicted == test.label
    assert len(test) > 1000
    assert is_correct.mean() > (baseline == test.label).mean() + 0.06
    assert (
        test.confidence[is_correct].mean() > test.confidence[~is_correct].mean() + 0.1
    )


def test_place_model_does_not_train_on_held_out_labels(spark, tmp_path):
    folder = write_register(
        tmp_path,
        addresses=[
            address(1),
            *(address(n, "2 Other Rd", "0002") for n in (5, 10, 15)),
        ],
        geocodes=[geocode(1, "Bay"), *(geocode(n, "Vale") for n in (5, 10, 15))],
    )
    assert {
        row[3] for row in collect_sorted_rows(learn_place_from_address(spark, folder))
    } == {"Bay"}


def test_place_model_uses_name_at_end_of_first_address_line(spark, tmp_path):
    names = {"Bay": "Shellside", "Vale": "Fernhollow"}
    place_by_id = {n: "Bay" if n < 8 else "Vale" for n in range(1, 12)}
    folder = write_register(
        tmp_path,
        addresses=[
            address(n, f"12 Main Rd {names[place]}") for n, place in place_by_id.items()
        ],
        geocodes=[geocode(n, place) for n, place in place_by_id.items()],
    )
    assert {
        row[0]: row[3]
        for row in collect_sorted_rows(learn_place_from_address(spark, folder))
    } == place_by_id


def test_feature_keeps_positive_weight_for_rare_label(table):
    train_df = table(
        [([7], "Bay")] * 999 + [([7], "Vale")], "clues array<bigint>, label string"
    )
    [(_, votes)] = collect_sorted_rows(fit_vote_model(train_df))
    assert {vote["place"] for vote in votes if vote["weight"] > 0} == {"Bay", "Vale"}


def test_every_child_with_prior_address_has_risk_score(spark, data_dir):
    result_df = learn_move_risk(spark, data_dir)
    assert_matches_sql(
        result_df.drop("risk"), DEFINITIONS["postal_code_changes"], data_dir
    )
    assert result_df.toPandas().risk.between(0, 1).all()


def test_move_risk_meets_auc_and_calibration_thresholds(spark, large_dir):
    test = learn_move_risk(spark, large_dir).where("split = 'test'").toPandas()
    n_positive = test.moved.sum()
    n_negative = (~test.moved).sum()
    u_statistic = test.risk.rank()[test.moved].sum() - n_positive * (n_positive + 1) / 2
    assert len(test) > 5000
    assert u_statistic / (n_positive * n_negative) > 0.7
    assert test.risk.mean() == pytest.approx(test.moved.mean(), abs=0.02)


def test_move_features_use_only_data_before_cutoff(messy):
    def collect_features(register):
        cohort = select_cohort(register, REPORTING_DATE)
        return collect_sorted_rows(
            build_move_examples(cohort, register, date(2020, 3, 1)).select(
                "pmi_id", "signals"
            )
        )

    pre_cutoff_df = messy.addresses.where(
        "date_added_to_table < TIMESTAMP_NTZ '2020-03-01'"
    )
    assert collect_features(messy) == collect_features(
        messy.with_tables(addresses=pre_cutoff_df)
    )


def test_every_district_and_month_has_forecast(spark, data_dir):
    result_df = learn_birth_forecast(spark, data_dir)
    assert_matches_sql(
        result_df.drop("forecast"), DEFINITIONS["held_out_births"], data_dir
    )
    assert result_df.toPandas().forecast.between(0, 1e6).all()


def test_birth_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    pdf = learn_birth_forecast(spark, large_dir).toPandas()
    assert pdf.actual.sum() > 2000
    assert (pdf.forecast - pdf.actual).abs().sum() < (
        pdf.year_before - pdf.actual
    ).abs().sum()


def test_forecast_fits_trend_and_seasonality_without_leakage(table):
    def collect_forecasts(births_in_2022):
        history = [
            ("Coast", date(year, month, 1), 100 * (year - 2000) * month)
            for year in range(2005, 2022)
            for month in range(1, 13)
        ]
        rows = [
            *history,
            ("Coast", date(2022, 1, 1), births_in_2022),
            ("New", date(2022, 1, 1), 5),
        ]
        monthly_df = table(rows, "district string, birth_month date, births bigint")
        return [
            row[4] for row in collect_sorted_rows(forecast_year(monthly_df, 2005, 2022))
        ]

    assert collect_forecasts(0) == collect_forecasts(10**6)
    assert collect_forecasts(0) == pytest.approx(
        [2200 * month for month in range(1, 13)], rel=0.01
    )


def test_postal_clusters_converge_and_are_no_worse_than_heuristic(spark, data_dir):
    result_df = learn_postal_profiles(spark, data_dir)
    assert_matches_sql(
        result_df.drop("group_no"), DEFINITIONS["postal_age_mix"], data_dir
    )
    pdf = result_df.toPandas()
    shares = pdf[list(AGE_BANDS)].to_numpy()
    weights = pdf.people.to_numpy()
    clusters = pdf.group_no

    def compute_squared_distances(labels):
        centroids = [
            np.average(shares[labels == n], 0, weights[labels == n])
            for n in np.unique(labels)
        ]
        distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
        return (
            distances[
                np.arange(len(labels)), np.unique(labels, return_inverse=True)[1]
            ],
            distances,
        )

    assigned_distances, all_distances = compute_squared_distances(clusters.to_numpy())
    baseline_distances, _ = compute_squared_distances(
        np.digitize(shares[:, :2].sum(axis=1), [0.4, 0.6])
    )
    assert set(clusters) == {1, 2, 3}
    assert np.allclose(assigned_distances, all_distances.min(axis=1))
    assert weights @ assigned_distances <= weights @ baseline_distances


def test_finds_three_clusters_when_heuristic_finds_one(table):
    profiles = [(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.5, 0.5), (0.0, 0.0, 0.0, 1.0)]
    schema = "people bigint, " + ", ".join(f"{band} double" for band in AGE_BANDS)
    clustered_df = cluster_postal_codes(
        table([(people, *profile) for profile in profiles for people in (2, 8)], schema)
    )
    sizes_df = clustered_df.groupBy("group_no").agg(
        F.sum("people"), count_distinct(*AGE_BANDS)
    )
    assert collect_sorted_rows(sizes_df) == [(1, 10, 1), (2, 10, 1), (3, 10, 1)]
