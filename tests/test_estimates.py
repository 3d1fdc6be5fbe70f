"""Tests that sketches and samples match exact results within their error bounds."""

from collections import Counter, defaultdict

import pytest

from rollbook.jobs import profiles, reports
from rollbook.plans import estimates
from rollbook.workbench.lookups import some_accounts
from tests.support import query, rows, sample_dir, table


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_cardinality(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT table_name, column_name, count(column_value), count(DISTINCT column_value)
           FROM {{raw_cells}} GROUP BY ALL""",
    )
    approx = rows(profiles.approx_column_cardinality(spark, data_dir))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(
        is_within_tolerance(row[3], exact_row[3])
        for row, exact_row in zip(approx, exact)
    )


def test_rolling_applicants(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT DISTINCT category, apply_date::DATE,
                  count(*) OVER period, count(DISTINCT user_id) OVER period
           FROM {{etl_master_refresh}} WHERE apply_date IS NOT NULL
           WINDOW period AS (
               PARTITION BY category ORDER BY apply_date::DATE RANGE INTERVAL 29 DAY PRECEDING)""",
    )
    approx = rows(reports.approx_rolling_applicants(spark, data_dir))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(
        is_within_tolerance(row[3], exact_row[3])
        for row, exact_row in zip(approx, exact)
    )


def test_time_to_first_application(spark, data_dir):
    wait_hours = defaultdict(list)
    for quarter, hours in query(
        data_dir,
        """SELECT date_trunc('quarter', created)::DATE,
                  (epoch_us(min(applied_at)) - epoch_us(created)) / 3.6e9
           FROM (SELECT user_id, {{instant(user_create_date)}} AS created FROM accounts)
           JOIN {{typed_applications}} USING (user_id)
           WHERE created IS NOT NULL AND applied_at IS NOT NULL GROUP BY user_id, created""",
    ):
        wait_hours[quarter].append(hours)
    approx = rows(reports.approx_time_to_first_application(spark, data_dir))
    assert len(approx) == len(wait_hours) * len(estimates.WAIT_PERCENTILES)
    for quarter, percentile, user_count, hours in approx:
        assert user_count == len(wait_hours[quarter])
        assert (
            sum(wait < hours for wait in wait_hours[quarter])
            <= (percentile + 1) / 100 * user_count + 1
        )
        assert (
            sum(wait <= hours for wait in wait_hours[quarter])
            >= (percentile - 1) / 100 * user_count - 1
        )


def assert_frequency_estimates(approx: dict, exact: Counter) -> None:
    error_bound = 0.001 * exact.total()
    frequent = {value for value, count in exact.items() if count >= 2 * error_bound} - {
        None,
        "",
        "NULL",
    }
    assert frequent <= set(approx) and not {None, "", "NULL"} & set(approx)
    for value, estimate in approx.items():
        assert (
            exact[value] >= error_bound and abs(estimate - exact[value]) <= error_bound
        )


def test_frequent_values(spark, data_dir):
    approx = rows(profiles.approx_frequent_values(spark, data_dir))
    for name, columns in estimates.SKEWED_COLUMNS.items():
        for column in columns:
            exact = Counter(
                value for (value,) in query(data_dir, f"SELECT {column} FROM {name}")
            )
            column_estimates = [row for row in approx if row[0] == column]
            assert {row[3] for row in column_estimates} == {exact.total()}
            assert_frequency_estimates(
                {row[1]: row[2] for row in column_estimates}, exact
            )


def test_frequent_values_when_the_sketch_overflows(spark):
    exact = Counter({f"rare {n}": 1 for n in range(150_000)})
    exact.update({f"close {count}": count for count in range(200, 600, 10)}, hot=80_000)
    df = table(
        spark, "value string", [(value,) for value in exact.elements()]
    ).repartition(4)
    approx = rows(estimates.find_frequent_values({"t": df}, {"t": ["value"]}))
    assert_frequency_estimates({row[1]: row[2] for row in approx}, exact)


def test_stratified_sample_is_representative_of_each_category(spark, data_dir):
    columns = "user_id, opportunity_code, cohort_code, category, apply_date, status"
    master = query(data_dir, f"SELECT {columns} FROM {{{{etl_master_refresh}}}}")
    sample = rows(reports.stratified_review_sample(spark, data_dir))
    assert len(set(sample)) == len(sample) and {row[:6] for row in sample} <= set(
        master
    )
    for category in {row[3] for row in master}:
        stratum, sampled = (
            [row for row in dataset if row[3] == category]
            for dataset in (master, sample)
        )
        assert len(sampled) == min(200, len(stratum))
        assert {row[6:] for row in sampled} == {
            (len(stratum), len(stratum) / len(sampled))
        }
        for status, count in Counter(row[5] for row in stratum).items():
            proportion = sum(row[5] == status for row in sampled) / len(sampled)
            assert proportion == pytest.approx(count / len(stratum), abs=0.15)


@pytest.mark.parametrize(
    ("job", "name", "size"),
    [
        (profiles.preview_enrollments, "enrollments", 100),
        (some_accounts, "accounts", 30),
    ],
)
def test_preview_returns_subset_of_source_rows(spark, data_dir, job, name, size):
    preview_counts = Counter(rows(job(spark, data_dir)))
    assert preview_counts.total() == size and preview_counts <= Counter(
        query(data_dir, f"FROM {name}")
    )
