"""Tests for atomic publishing and table write/read round trips."""

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from rollbook.operators.checks import KeyViolationError
from rollbook.operators.columns import SchemaChangeError, drop_columns
from rollbook.sources import folders, sinks
from rollbook.sources.layout import TableLayout
from rollbook.sources.warehouse import ConcurrentModificationError
from tests.support import assert_rows, get_executed_plan, table

SCHEMA = "key string, value int"
ROWS = [("a", 1), ("a", 1), ("A", 2), ("", 3), (None, 4), ("x/y=z ", 5)]


def files(warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*.parquet"))


@pytest.fixture
def stored(spark, warehouse):
    return sinks.full_refresh(table(spark, SCHEMA, ROWS), warehouse, "things")


def test_failed_release_publishes_no_changes(spark, warehouse, stored):
    with pytest.raises(KeyboardInterrupt), warehouse.release() as release:
        release.replace("things", stored.limit(1))
        release.replace("others", stored)
        release.marks["done"] = True
        raise KeyboardInterrupt
    assert_rows(warehouse.read("things"), ROWS)
    assert not warehouse.has("others") and not warehouse.snapshot().marks


def test_readers_have_snapshot_isolation(spark, warehouse, stored):
    sinks.full_refresh(table(spark, "other date", []), warehouse, "things")
    assert warehouse.read("things").dtypes == [("other", "date")]
    assert_rows(stored, ROWS)
    assert_rows(warehouse.snapshot(1).read("things"), ROWS)


def test_second_concurrent_commit_to_same_table_fails(warehouse):
    with pytest.raises(
        ConcurrentModificationError
    ), warehouse.release() as slow_release:
        slow_release.create("things", {"slow": "int"})
        with warehouse.release() as fast_release:
            fast_release.create("things", {"fast": "int"})
    assert warehouse.read("things").columns == ["fast"]


def test_concurrent_commits_to_different_tables_succeed(warehouse):
    with warehouse.release() as slow_release:
        slow_release.create("slow", {"id": "int"})
        with warehouse.release() as fast_release:
            fast_release.create("fast", {"id": "int"})
    assert warehouse.has("slow") and warehouse.has("fast")


def test_folders_are_superseded_only_when_unreferenced_by_retained_releases(
    warehouse, stored
):
    sinks.append_by_position(stored, warehouse, "things")
    assert warehouse.superseded_folders() == []
    old_folders = sorted({str(path.parent) for path in files(warehouse)})
    sinks.full_refresh(stored, warehouse, "things")
    assert warehouse.superseded_folders() == old_folders
    assert warehouse.superseded_folders(keep=2) == []


def test_snapshot_defaults_to_latest_release(warehouse):
    for number in range(1, 19):
        with warehouse.release() as release:
            release.marks["number"] = number
        assert (
            warehouse.snapshot().number
            == warehouse.snapshot().marks["number"]
            == number
        )


@pytest.mark.parametrize(
    "layout", [TableLayout(), TableLayout("value", buckets=3, sort=["key"])]
)
def test_upserts_replace_and_remove_keys_without_rewriting(spark, warehouse, layout):
    sinks.full_refresh(table(spark, SCHEMA, ROWS), warehouse, "things", layout=layout)
    first_folder = warehouse.snapshot().tables["things"].folders[0]
    with warehouse.release() as release:
        deletes_df = table(spark, "key string", [("",), ("a",)])
        release.upsert(
            "things",
            table(spark, SCHEMA, [("a", 7), ("a", 8)]),
            ["key"],
            remove=deletes_df,
        )
        release.append("things", table(spark, "value int, key string", [(9, "")]))
        release.upsert("things", table(spark, SCHEMA, [(None, 0)]), ["key"])
    expected = [("a", 7), ("a", 8), ("A", 2), ("", 9), (None, 0), ("x/y=z ", 5)]
    assert_rows(warehouse.read("things"), expected)
    assert_rows(warehouse.snapshot().lookup("things", "value", 1), [])
    assert warehouse.snapshot().tables["things"].folders[0] == first_folder


def test_repeated_upserts_trigger_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("rollbook.sources.warehouse.MAX_UPSERTS", 2)
    for i in range(3):
        with warehouse.release() as release:
            updates_df = table(spark, SCHEMA, [("same", i), (f"new {i}", i)])
            release.upsert("things", updates_df, ["key"])
    assert_rows(
        warehouse.read("things"),
        [("same", 2), ("new 0", 0), ("new 1", 1), ("new 2", 2)],
    )
    assert len(warehouse.snapshot().tables["things"].folders) == 2


def test_small_upserts_do_not_rewrite_large_table(spark, warehouse):
    large_df = spark.range(50_000).selectExpr(
        "md5(string(id)) AS key", "int(id) AS value"
    )
    sinks.full_refresh(large_df, warehouse, "things")
    [base_folder] = warehouse.snapshot().tables["things"].folders
    for i in range(17):
        with warehouse.release() as release:
            updates_df = large_df.filter(col("value") == i).withColumn("value", lit(-i))
            release.upsert(
                "things", updates_df, ["key"], large_df.filter(col("value") == 20 + i)
            )
            if i == 12:
                release.append("things", large_df.filter("value IN (20, 39)"))
    table_folders = warehouse.snapshot().tables["things"].folders
    assert table_folders[0] == base_folder and len(table_folders) == 4
    expected_values = [*range(-16, 1), 17, 18, 19, 20, 37, 38, 39, 39]
    assert_rows(
        warehouse.read("things").filter("value < 40").select("value"),
        zip(expected_values),
    )


def test_log_compaction_limits_folder_count_and_preserves_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("rollbook.sources.warehouse.MAX_UPSERTS", 3)
    for i in range(7):
        with warehouse.release() as release:
            release.log("ids", spark.range(i, i + 1))
    assert len(warehouse.snapshot().tables["ids"].folders) <= 3
    assert_rows(warehouse.read("ids"), zip(range(7)))


def test_append_rejects_schema_mismatch(spark, warehouse, stored):
    with pytest.raises(SchemaChangeError), warehouse.release() as release:
        release.append("things", table(spark, "key string, value string", []))


def test_append_by_name_fills_missing_columns_and_rejects_duplicate_keys(
    spark, warehouse
):
    sinks.clone_schema(table(spark, SCHEMA, ROWS), warehouse, "things")
    assert warehouse.read("things").isEmpty()
    values_df = table(spark, "value string", [("1",)])
    assert_rows(
        sinks.append_by_name(values_df, warehouse, "things", key=["value"]), [(None, 1)]
    )
    with pytest.raises(KeyViolationError):
        sinks.append_by_name(values_df, warehouse, "things", key=["value"])
    assert_rows(sinks.clone_schema(values_df, warehouse, "things"), [(None, 1)])


def test_migrate_is_idempotent_and_rejects_invalid_changes(warehouse, stored):
    with pytest.raises(SchemaChangeError):
        sinks.migrate(
            warehouse, "things", "drop", lambda df: drop_columns(df, "missing")
        )
    for _ in range(2):
        migrated_df = sinks.migrate(
            warehouse, "things", "drop", lambda df: drop_columns(df, "key")
        )
    assert_rows(migrated_df, [row[1:] for row in ROWS])


def test_repeated_delete_is_noop(warehouse, stored):
    assert sinks.delete_rows(warehouse, "things", col("key") == "a") == 2
    files_after_delete = files(warehouse)
    assert sinks.delete_rows(warehouse, "things", col("key") == "a") == 0
    assert files(warehouse) == files_after_delete
    assert_rows(warehouse.read("things"), ROWS[2:])


def test_lookup_layout_prunes_partitions_and_has_bloom_filters(spark, warehouse):
    records = [(key, f"id {key} {n}") for key, _ in ROWS[1:] for n in range(200)]
    df = table(spark, "kind string, id string", records).coalesce(1)
    assert_rows(
        sinks.write_for_lookup(df, warehouse, "things", "kind", bloom=["id"]), records
    )

    result_df = warehouse.snapshot().lookup("things", "kind", "")
    assert_rows(result_df, [row for row in records if row[0] == ""])
    assert "PartitionFilters: [isnotnull(_bucket" in get_executed_plan(result_df)
    for path in files(warehouse):
        query = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{path}', 'id', 'absent')"
        assert duckdb.sql(query).fetchall() == [(True,)]


def session_stub(master: str, settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_shared_folder_setting():
    configured_session = session_stub(
        "yarn", {folders.SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert folders.new_temp_path(configured_session, "x").startswith(
        "hdfs:///shared/rollbook/x-"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=folders.SHARED_FOLDER_SETTING):
            folders.get_shared_folder(session_stub(master, {}))
