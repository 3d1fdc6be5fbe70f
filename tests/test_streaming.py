"""Tests that streaming jobs neither lose nor duplicate records across failures and restarts."""

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from threading import current_thread, main_thread

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.catalog import all_jobs
from rollbook.definitions import load_definition
from rollbook.schemas import ENROLLMENT_UPDATES
from rollbook.sources.raw import read_tables
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming import alerts, campaigns, daily_counts, validation, visits
from rollbook.streaming.feeds import read_feed_stream
from rollbook.streaming.replay import process_available_data
from tests.odd_tables import FILE_NAMES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    rows,
    table,
    utc,
    write_inputs,
)

STREAMS = all_jobs(["streaming"])
START = utc("2025-07-01")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failures_before_and_after_publishing(
    spark, warehouse, odd_dir, monkeypatch, name
):
    original_release = Warehouse.release
    failure_points = ["after publishing", None, "before publishing"]

    @contextmanager
    def release_with_failures(self):
        in_micro_batch = current_thread() is not main_thread()
        failure_point = (
            failure_points.pop(0) if in_micro_batch and failure_points else None
        )
        with original_release(self) as release:
            yield release
            if failure_point == "before publishing":
                raise OSError(failure_point)
        if failure_point:
            raise OSError(failure_point)

    monkeypatch.setattr(Warehouse, "release", release_with_failures)
    for num_batches, expected_error in [
        (3, "after publishing"),
        (1, "before publishing"),
    ]:
        with pytest.raises(StreamingQueryException, match=expected_error):
            STREAMS[name](spark, odd_dir, warehouse.root, num_batches)
    assert_matches_sql(
        STREAMS[name](spark, odd_dir, warehouse.root), load_definition(name), odd_dir
    )


def test_replay_runs_one_micro_batch_per_input_batch(spark, warehouse, odd_dir):
    daily_counts.stream_quality_monitor(spark, odd_dir, warehouse.root)
    commits = Path(warehouse.root).glob("streams/*/checkpoint/commits/[0-9]")
    assert sorted(path.name for path in commits) == ["0", "1", "2"]


def change(
    update_id, event_offset, received=None, kind="insert", opportunity="o", status=None
):
    event_time = START + event_offset
    received_at = event_time if received is None else START + received
    return (
        update_id,
        kind,
        "Learner#u",
        opportunity,
        None,
        None,
        status,
        event_time,
        received_at,
    )


@pytest.fixture
def live_feed(spark, tmp_path):
    """Return a file stream and a function that appends change events and runs a writer on them."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def send(writer, *changes):
        table(spark, ENROLLMENT_UPDATES, changes).write.mode("append").parquet(
            str(feed_dir)
        )
        process_available_data(spark, writer)

    return read_feed_stream(spark, str(feed_dir), ENROLLMENT_UPDATES), send


def test_out_of_order_event_merges_two_visits(warehouse, live_feed):
    updates, send = live_feed
    writer = visits.visits_writer(updates, warehouse)
    minute = timedelta(minutes=1)
    send(writer, change(1, 0 * minute), change(2, 60 * minute))
    assert warehouse.read(visits.VISITS).count() == 2
    send(
        writer,
        change(3, 30 * minute, received=timedelta(days=5)),
        change(1, 0 * minute),
    )
    assert rows(warehouse.read(visits.VISITS)) == [("u", START, START + 60 * minute, 3)]


def test_alert_waits_for_late_arriving_decisions_and_fires_once(warehouse, live_feed):
    updates, send = live_feed
    writer = alerts.alerts_writer(updates, warehouse)
    day = timedelta(days=1)
    send(writer, change(1, 0 * day), change(2, 0 * day, opportunity="p"))
    send(writer, change(3, 20 * day, kind="update"))
    assert warehouse.read(alerts.ALERTS_TABLE).isEmpty()
    late_decision = change(4, 14 * day, 21 * day, "update", "p", "Rejected")
    send(writer, late_decision, change(5, 40 * day, kind="update"))
    assert rows(warehouse.read(alerts.ALERTS_TABLE).select("update_id")) == [(1,)]
    send(writer, change(6, 41 * day, kind="update"))
    assert warehouse.read(alerts.ALERTS_TABLE).count() == 1
    assert warehouse.read(alerts.UNDECIDED_TABLE).isEmpty()


def test_alerts_handle_files_arriving_a_month_late(warehouse, live_feed):
    updates, send = live_feed
    writer = alerts.alerts_writer(updates, warehouse)
    day = timedelta(days=1)
    decision = {"kind": "update", "status": "Rejected"}
    early_decision = change(2, day, opportunity="p", **decision)
    send(writer, change(1, 0 * day), early_decision, change(3, 31 * day))
    assert rows(warehouse.read(alerts.ALERTS_TABLE).select("update_id")) == [(1,)]
    late_applications = [
        change(4, 0 * day, opportunity="p"),
        change(5, 0 * day, opportunity="q"),
    ]
    send(writer, *late_applications, change(6, day, **decision))
    assert rows(warehouse.read(alerts.ALERTS_TABLE).select("update_id")) == [(5,)]


def test_staging_handles_file_arriving_a_month_late(
    spark, warehouse, live_feed, empty_dir
):
    updates, send = live_feed
    writer = validation.staging_writer(
        updates, read_tables(spark, empty_dir), warehouse
    )
    send(writer, change(1, timedelta(days=30)))
    send(writer, change(2, timedelta(days=31)))
    send(
        writer,
        change(3, timedelta(0)),
        change(3, timedelta(0)),
        change(1, timedelta(days=30)),
    )
    assert rows(warehouse.read(validation.QUARANTINED).select("update_id")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_malformed_records_are_quarantined_with_source_file_name(
    spark, warehouse, tmp_path
):
    files = [(name, START, f"header\nmade-up flaw {name}") for name in FILE_NAMES]
    data_dir = write_inputs(tmp_path / "data", campaign_exports=files)
    campaigns.stream_campaign_exports(spark, data_dir, warehouse.root)
    expected = [(name, f"made-up flaw {name}") for name in FILE_NAMES]
    assert_rows(warehouse.read(campaigns.QUARANTINE_TABLE), expected)
