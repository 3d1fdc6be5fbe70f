"""Test that updates apply exactly once regardless of timestamp, without full-table shuffles."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from rollbook.catalog import all_jobs
from rollbook.definitions import load_definition
from rollbook.jobs import loads
from rollbook.session import temporary_settings
from tests.support import assert_matches_sql, utc, write_inputs

JOBS = all_jobs()
MERGES = ["enrollment_upsert", "account_upsert", "master_incremental_refresh"]
NOON = utc("2025-08-01T12:00")


def platform(num_users: int) -> dict:
    """Build synthetic tables with one profile, enrollment and distinct cohort per user."""
    keys = [f"user {i * 2654435761 % 2**32:x}" for i in range(num_users)]
    return {
        "accounts": [{"user_id": key} for key in keys],
        "learners": [{"learner_id": key} for key in keys],
        "opportunities": [("o", "Intern", "Internship", "OPP0001", "{}")],
        "cohorts": [("Cohort#", key, "0", "0", 5) for key in keys],
        "enrollments": [(key, "o", key, "2025-01-01", "Started") for key in keys],
    }


def make_feeds(timestamps: list) -> dict:
    """Generate an enrollment insert, allocation, account update and ad report per timestamp."""
    user_ids = [account["user_id"] for account in platform(len(timestamps))["accounts"]]
    changes, versions, reports = [], [], []
    for i, (user_id, ts) in enumerate(zip(user_ids, timestamps)):
        changes.append(
            (2 * i, "insert", f"new {i}", "o", None, None, "Applied", ts, ts)
        )
        changes.append(
            (2 * i + 1, "update", user_id, "o", user_ids[0], None, "Allocated", ts, ts)
        )
        account_id = user_id if i % 2 else f"new {i}"
        versions.append(
            {"update_id": i, "user_id": account_id, "city": "Oro", "received_at": ts}
        )
        reports.append((f"{i}.csv", ts, f"header\nEast,Fair,,,,,,Leads,{i},,,,"))
    return {
        "enrollment_updates": changes,
        "account_updates": versions,
        "campaign_exports": reports,
    }


@pytest.mark.parametrize("name", [*MERGES, *all_jobs(["streaming"])])
def test_incremental_run_applies_updates_regardless_of_timestamp(
    spark, warehouse, tmp_path, name
):
    first = [NOON, utc("2040-01-01"), utc("1970-01-01")]
    later = [
        *first,
        NOON - timedelta(days=30),
        NOON + timedelta(hours=1),
        utc("1969-12-31"),
    ]
    for run_index, timestamps in enumerate([first, first + later]):
        data_dir = write_inputs(
            tmp_path / str(run_index), **platform(10), **make_feeds(timestamps)
        )
        result_df = JOBS[name](spark, data_dir, warehouse.root, batches=1)
    assert_matches_sql(result_df, load_definition(name), data_dir)


def max_shuffled_scan_bytes(plan, below_shuffle: bool = False) -> int:
    """Return the size of the largest table shuffled without a prior broadcast semi-join filter."""
    name, children = plan.nodeName(), plan.children()
    inputs = [children.apply(i) for i in range(children.size())]
    if name == "AdaptiveSparkPlan":
        inputs = [plan.initialPlan()]
    elif name == "InMemoryTableScan":
        inputs = [plan.relation().cachedPlan()]
    elif name.startswith("Scan parquet"):
        return plan.relation().sizeInBytes() if below_shuffle else 0
    is_broadcast_semi_join = re.match(
        "BroadcastHashJoin.*LeftSemi", plan.simpleString(100)
    )
    below_shuffle = name == "Exchange" or (below_shuffle and not is_broadcast_semi_join)
    return max(
        (max_shuffled_scan_bytes(child, below_shuffle) for child in inputs), default=0
    )


@pytest.mark.parametrize(
    "name",
    [
        *MERGES,
        "master_append_batch",
        "stream_cohort_occupancy",
        "stream_enrollment_staging",
        "stream_late_account_matching",
    ],
)
def test_small_batch_does_not_shuffle_large_tables(
    spark, warehouse, tmp_path, monkeypatch, name
):
    threshold = 100_000
    tables = platform(20_000)
    shuffled_sizes = []
    original_write = DataFrameWriter.parquet
    enforce_key = loads.enforce_key

    def track_shuffle(df):
        shuffled_sizes.append(
            max_shuffled_scan_bytes(df._jdf.queryExecution().executedPlan())
        )
        return df

    def run_job(hours: int) -> None:
        timestamps = [NOON + timedelta(hours=hour) for hour in range(hours)]
        data_dir = write_inputs(
            tmp_path / str(hours), **tables, **make_feeds(timestamps)
        )
        assert (tmp_path / str(hours) / "accounts.parquet").stat().st_size > threshold
        JOBS[name](
            spark, data_dir, warehouse.root, *[1] * (name != "master_append_batch")
        )

    def write_spy(writer, *args, **kwargs):
        track_shuffle(writer._df)
        original_write(writer, *args, **kwargs)

    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    ):
        run_job(hours=1)
        monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
        monkeypatch.setattr(
            loads,
            "enforce_key",
            lambda df, *args: enforce_key(track_shuffle(df), *args),
        )
        run_job(hours=6)
    assert shuffled_sizes and max(shuffled_sizes) < threshold
