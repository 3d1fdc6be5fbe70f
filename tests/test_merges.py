"""Test that merge results are unaffected by batch order or interruptions."""

import pytest

from rollbook.definitions import load_definition
from rollbook.jobs import merges, staging
from rollbook.schemas import MASTER_COLUMNS
from rollbook.sources.feeds import split_into_arrival_batches
from rollbook.sources.raw import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    query,
    inject_failure_after_write,
    table,
    utc,
)

REJECTED_AFTER_FEEDS = """
WITH staged_accounts AS {{account_upsert}}, staged_enrollments AS {{enrollment_upsert}}
FROM {{joined_rows}} EXCEPT FROM {{undisputed_rows}}
"""


def make_out_of_order_batches_with_replay(spark, data_dir, table_name):
    feed_df = read_table(spark, data_dir, table_name)
    early, late = split_into_arrival_batches([feed_df], 2)
    return [batch.of(feed_df) for batch in (late, early, late)]


def test_batches_cover_feed_in_order_without_overlap(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "enrollment_updates")
    batches = split_into_arrival_batches([feed_df], 3)
    sizes = [batch.of(feed_df).count() for batch in batches]
    assert len(sizes) == 3 and min(sizes) > 0 and sum(sizes) == feed_df.count()
    assert [batch.after for batch in batches] == [
        None,
        batches[0].until,
        batches[1].until,
    ]
    assert split_into_arrival_batches([feed_df.limit(0)], 3) == []


@pytest.mark.parametrize(
    "sizes", [(1, 1, 1), (1, 1, 500), (500, 1, 1), (1,) * 30 + (70,)]
)
def test_split_yields_three_non_empty_batches_despite_timestamp_skew(spark, sizes):
    days = [
        (utc(f"2025-07-{day:02d}"),) for day, n in enumerate(sizes, 1) for _ in range(n)
    ]
    feed_df = table(spark, "received_at timestamp", days)
    counts = [
        batch.of(feed_df).count() for batch in split_into_arrival_batches([feed_df], 3)
    ]
    assert len(counts) == 3 and min(counts) > 0 and sum(counts) == len(days)


def test_stale_enrollment_changes_do_not_revert_updates_or_deletes(
    spark, warehouse, odd_dir
):
    staging.ensure_staged(warehouse, odd_dir, "enrollments")
    for batch_df in make_out_of_order_batches_with_replay(
        spark, odd_dir, "enrollment_updates"
    ):
        with warehouse.release() as release:
            applied_df = merges.merge_enrollment_changes(release, batch_df)
    assert applied_df.isEmpty()
    assert_matches_sql(
        warehouse.read("enrollments"), load_definition("enrollment_upsert"), odd_dir
    )
    invalid_updates_sql = """
        SELECT DISTINCT update_id FROM enrollment_updates
        WHERE (enrollment_id <> '' AND learner_id <> '') IS NOT TRUE
    """
    quarantined_df = warehouse.read("enrollments_quarantine").select("update_id")
    assert_rows(quarantined_df, query(odd_dir, invalid_updates_sql))


def test_stale_account_versions_do_not_overwrite_newer_ones(spark, warehouse, odd_dir):
    staging.ensure_staged(warehouse, odd_dir, "accounts")
    for batch_df in make_out_of_order_batches_with_replay(
        spark, odd_dir, "account_updates"
    ):
        with warehouse.release() as release:
            merges.merge_account_changes(release, batch_df)
    assert_matches_sql(
        warehouse.read("accounts"), load_definition("account_upsert"), odd_dir
    )


def test_feed_is_replayed_after_staging_table_rebuild(spark, warehouse, odd_dir):
    merges.enrollment_upsert(spark, odd_dir, warehouse.root, batches=1)
    staging.clean_enrollments(spark, odd_dir, warehouse.root)
    merged_df = merges.enrollment_upsert(spark, odd_dir, warehouse.root, batches=1)
    assert_matches_sql(merged_df, load_definition("enrollment_upsert"), odd_dir)


def test_interrupted_refresh_resumes_from_failed_batch(
    spark, warehouse, odd_dir, monkeypatch
):
    inject_failure_after_write(monkeypatch, "upsert", "master", call=2)
    with pytest.raises(InterruptedError):
        merges.master_incremental_refresh(spark, odd_dir, warehouse.root)
    assert warehouse.latest_number() == 2

    for _ in range(2):
        refreshed_df = merges.master_incremental_refresh(
            spark, odd_dir, warehouse.root, batches=1
        )
        assert warehouse.latest_number() == 3
    assert_matches_sql(
        refreshed_df, load_definition("master_incremental_refresh"), odd_dir
    )
    rejected_df = warehouse.read("master_rejected").select(*MASTER_COLUMNS)
    assert_rows(rejected_df, query(odd_dir, REJECTED_AFTER_FEEDS))
