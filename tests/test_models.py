"""Test that models outperform their baselines on holdout data without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest

from rollbook.models import (
    campaign_results,
    dropout,
    forecast,
    recommendations,
    segments,
)
from rollbook.schemas import MASTER
from rollbook.sources.sinks import full_refresh
from tests.support import assert_rows, query, rows, sample_dir, table, utc, write_inputs


@pytest.fixture
def sample():
    return sample_dir("sf0.01")


def area_under_roc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_dropout_model_auc_beats_category_rate_baseline(spark, warehouse, sample):
    holdout = query(
        sample,
        """SELECT user_id, opportunity_code, cohort_code, status = 'Dropped Out' AS dropped,
                  coalesce(avg(dropped::INT) FILTER (early) OVER (PARTITION BY category),
                           avg(dropped::INT) FILTER (early) OVER ())
           FROM (SELECT *, apply_date < '2025-01-01' AS early FROM {{etl_master_refresh}})
           WHERE status IN ('Completed', 'Dropped Out') QUALIFY NOT early""",
    )
    scored = rows(dropout.dropout_risk_model(spark, sample, warehouse.root))
    assert [row[:4] for row in scored] == [row[:4] for row in holdout]
    auc = {
        name: area_under_roc(
            [row[4] for row in predictions], [row[3] for row in predictions]
        )
        for name, predictions in {"risk": scored, "baseline": holdout}.items()
    }
    assert auc["risk"] > auc["baseline"] + 0.02
    assert dict(rows(warehouse.read(dropout.QUALITY))) == pytest.approx(auc, abs=1e-12)
    assert warehouse.snapshot().marks[dropout.FIT_TABLE]["converged"]


def test_dropout_model_ignores_holdout_labels_and_handles_new_values(
    spark, warehouse, empty_dir
):
    def predict_risks(holdout_status):
        train = {
            "category": "Course",
            "apply_date": utc("2024-01-01"),
            "status": "Completed",
        }
        test = {"apply_date": utc("2025-01-01"), "status": holdout_status}
        records = [
            train,
            {**test, "user_id": "a"},
            {**test, "user_id": "b", "category": "New"},
        ]
        full_refresh(table(spark, MASTER, records), warehouse, "master")
        scored_df = dropout.dropout_risk_model(spark, empty_dir, warehouse.root)
        return dict(rows(scored_df.select("user_id", "risk")))

    completed_risks = predict_risks("Completed")
    assert (
        all(0 < risk < 1 for risk in completed_risks.values())
        and len(completed_risks) == 2
    )
    assert predict_risks("Dropped Out") == pytest.approx(completed_risks)


def load_user_histories(data_dir) -> tuple[dict, set]:
    history, holdout = defaultdict(set), set()
    for user, code, is_history in query(
        data_dir,
        """SELECT user_id, opportunity_code, min(apply_date) < '2025-04-01'
           FROM {{etl_master_refresh}} WHERE apply_date IS NOT NULL GROUP BY 1, 2""",
    ):
        if is_history:
            history[user].add(code)
        else:
            holdout.add((user, code))
    return history, holdout


def brute_force_recommendations(history: dict, related: bool) -> list[tuple]:
    """Return each user's top 10 recommendations by scoring every candidate opportunity."""
    support = Counter(code for codes in history.values() for code in codes)
    co_counts = Counter(
        (a, b) for codes in history.values() for a in codes for b in codes
    )
    top_k = []
    for user, codes in history.items():
        scores = {
            b: max(
                [support[b] / (len(history) + recommendations.SHRINKAGE)]
                + [
                    co_counts[a, b] / (support[a] + recommendations.SHRINKAGE)
                    for a in codes
                    if related
                ]
            )
            for b in support.keys() - codes
        }
        ranked = sorted(scores, key=lambda code: (-scores[code], code))[:10]
        top_k += [
            (user, rank, code, scores[code])
            for rank, code in enumerate(ranked, start=1)
        ]
    return top_k


def test_recommendations_beat_popularity_baseline(spark, warehouse, sample):
    history, holdout = load_user_histories(sample)
    actual_df = recommendations.opportunity_recommendations(
        spark, sample, warehouse.root
    )
    expected, baseline = (
        brute_force_recommendations(history, related) for related in (True, False)
    )
    assert_rows(actual_df, expected)
    hits = [
        len({(row[0], row[2]) for row in top_k} & holdout)
        for top_k in (expected, baseline)
    ]
    assert hits[0] >= 1.2 * hits[1]
    assert list(warehouse.read(recommendations.QUALITY).first()[1:]) == hits


def test_recommendations_are_limited_by_catalog_size(spark, odd_dir):
    actual_df = recommendations.opportunity_recommendations(spark, odd_dir)
    assert_rows(
        actual_df,
        brute_force_recommendations(load_user_histories(odd_dir)[0], related=True),
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_segmentation_converges_to_compact_clusters(
    spark, warehouse, sample, odd_dir, tables
):
    data_dir = sample if tables == "sample" else odd_dir
    shares_sql = ", ".join(
        f"avg(if(category = '{name}', 1, 0))" for name in segments.CATEGORIES
    )
    users = query(
        data_dir,
        f"SELECT user_id, count(*), {shares_sql} FROM {{{{etl_master_refresh}}}} GROUP BY 1",
    )
    actual = rows(segments.learner_segments(spark, data_dir, warehouse.root))
    assert [row[:2] for row in actual] == [row[:2] for row in users]

    points = np.array([row[2:] for row in users])
    labels = np.array([row[2] for row in actual])
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    sq_dist = ((points - np.array([centroids[label] for label in labels])) ** 2).sum(
        axis=1
    )
    min_sq_dist = np.min(
        [((points - c) ** 2).sum(axis=1) for c in centroids.values()], axis=0
    )
    assert [row[3] for row in actual] == pytest.approx(
        sq_dist
    ) and sq_dist == pytest.approx(min_sq_dist)
    assert sq_dist.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    sizes_df = warehouse.read(segments.SEGMENT_PROFILES_TABLE).select(
        "segment", "learners"
    )
    assert dict(rows(sizes_df)) == Counter(labels.tolist())


def test_campaign_model_beats_result_type_mean_baseline(spark, warehouse, sample):
    predicted = rows(
        campaign_results.campaign_results_model(spark, sample, warehouse.root)
    )
    log_rmse = math.sqrt(fmean(math.log(row[6] / row[5]) ** 2 for row in predicted))
    [(campaign_count, baseline_log_rmse)] = query(
        sample,
        """SELECT count(*), sqrt(avg(miss * miss)) FROM (
               SELECT reporting_starts < '2025-01-01' AS early, ln(result) - coalesce(
                   avg(ln(result)) FILTER (early) OVER (PARTITION BY result_type),
                   avg(ln(result)) FILTER (early) OVER ()) AS miss
               FROM (SELECT DISTINCT * FROM {{clean_campaigns}})
               WHERE result > 0 AND amount_spent_aed > 0 AND result_type IS NOT NULL
           ) WHERE NOT early""",
    )
    assert len(predicted) == campaign_count and log_rmse <= 0.7 * baseline_log_rmse
    metrics = warehouse.read(campaign_results.METRICS_TABLE).first()
    assert tuple(metrics) == pytest.approx(
        (campaign_count, log_rmse, baseline_log_rmse)
    )


@pytest.mark.parametrize("learning_rows", [0, 1])
def test_campaign_model_predicts_unseen_accounts_and_types(
    spark, tmp_path, learning_rows
):
    def make_campaign(name, start, result):
        fields = dict.fromkeys(["ad_account_name", "result_type"], name)
        return dict(
            fields, reporting_starts=start, result=result, amount_spent_aed=Decimal(10)
        )

    holdout = [make_campaign("new", "2025-01-01", result) for result in (1, 1, 1000)]
    campaigns = [make_campaign("old", "2024-01-01", 50)] * learning_rows + holdout
    data_dir = write_inputs(tmp_path, campaigns=campaigns)
    actual_df = campaign_results.campaign_results_model(spark, data_dir).select(
        "predicted_result"
    )
    assert_rows(actual_df, [(50.0 if learning_rows else 10.0,)] * 2)


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    first_day = date(2025, 6, 3)
    counts_by_weekday = [30, 30, 28, 26, 20, 9, 7]

    def run_forecast(end_offset):
        days = [first_day + timedelta(days=offset) for offset in range(-70, end_offset)]
        records = [
            (country, utc(day.isoformat()))
            for day in days
            for country in ["Kenya", "Kenya", None] * counts_by_weekday[day.weekday()]
        ]
        edge_cases = [
            ("Dormant", utc("2020-01-01")),
            ("New", utc("2025-06-03")),
            ("Undated", None),
        ]
        master_df = table(
            spark, "country string, apply_date timestamp", records + edge_cases
        )
        return rows(forecast.forecast_applications(master_df, first_day, 28))

    results = run_forecast(28)
    assert Counter(row[0] for row in results) == dict.fromkeys(
        ["Kenya", None, "Dormant"], 28
    )
    assert [row[3] for row in results] == pytest.approx(
        [row[2] for row in results], rel=0.01
    )
    assert [row[3] for row in run_forecast(0)] == [row[3] for row in results]


def test_forecast_beats_recent_mean_baseline(spark):
    data_dir = sample_dir("sf0.1")
    totals = defaultdict(lambda: np.zeros(2))
    for _, day, *actual_and_forecast in rows(
        forecast.application_forecast(spark, data_dir)
    ):
        totals[day] += actual_and_forecast
    actual, predicted = np.array(list(totals.values())).T
    [(recent_mean,)] = query(
        data_dir,
        """SELECT count(*) / 28 FROM {{etl_master_refresh}}
           WHERE apply_date >= '2025-05-06' AND apply_date < '2025-06-03'""",
    )
    assert (
        np.abs(predicted - actual).mean() <= 0.8 * np.abs(recent_mean - actual).mean()
    )
