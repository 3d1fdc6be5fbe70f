"""Tests for shuffle volume with automatic broadcast joins disabled. All user data is synthetic."""

from collections import namedtuple
from uuid import UUID

import pytest
from pyspark.sql.functions import col
from pyspark.sql.readwriter import DataFrameWriter

from rollbook.definitions import load_definition
from rollbook.jobs import loads, merges
from rollbook.models.recommendations import recommend
from rollbook.operators import checks, joins, sieves
from rollbook.plans import load_audit, master
from rollbook.schemas import ENROLLMENTS
from rollbook.session import temporary_settings
from tests.support import assert_matches_sql, assert_rows, table, write_inputs

USERS = [str(UUID(int=i, version=4)) for i in range(2000)]
QUESTIONS = "{" + "Why? " * 1000 + "}"

Shuffle = namedtuple("Shuffle", "columns rows size")


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def platform(tmp_path):
    return write_inputs(
        tmp_path / "platform",
        accounts=[{"user_id": user} for user in USERS],
        learners=[{"learner_id": user} for user in USERS],
        opportunities=[("o", "Intern", "Internship", "OPP0001", QUESTIONS)],
        cohorts=[("Cohort#", "B000001", "0", "0", 5)],
        enrollments=[(user, "o", "B000001", "2025-01-01", "Started") for user in USERS],
        account_updates=[
            {"update_id": update_id, "user_id": user, "city": "Oro"}
            for update_id, user in enumerate(USERS)
        ],
    )


def collect_shuffle_metrics(df) -> list[Shuffle]:
    """Execute the DataFrame and return each shuffle's columns, row count and uncompressed bytes."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes, shuffles = [execution.executedPlan()], []
    for node in nodes:
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            metrics = (
                node.longMetric(m).value()
                for m in ("shuffleRecordsWritten", "dataSize")
            )
            shuffles.append(Shuffle(list(node.schema().fieldNames()), *metrics))
    return shuffles


def count_shuffled_rows_with_column(column: str, shuffles: list[Shuffle]) -> int:
    return sum(shuffle.rows for shuffle in shuffles if column in shuffle.columns)


def test_merge_on_read_shuffles_few_full_rows(spark, warehouse, monkeypatch):
    def make_version(version: int, start: int, end: int):
        text_expr = f"sha2(concat(id, '/{version}'), 512) AS text"
        return spark.range(start, end).selectExpr("nullif(id, 15000) AS key", text_expr)

    with warehouse.release() as release:
        release.replace("notes", make_version(1, 0, 40_000))
        release.upsert("notes", make_version(2, 10_000, 25_000), ["key"])
        release.upsert(
            "notes",
            make_version(3, 20_000, 30_000),
            ["key"],
            remove=make_version(1, 0, 5000),
        )
        release.append("notes", make_version(4, 0, 10))
    live_ranges = [
        (1, 5000, 10_000),
        (2, 10_000, 20_000),
        (3, 20_000, 30_000),
        (1, 30_000, 40_000),
    ]
    expected = [
        row
        for args in [*live_ranges, (4, 0, 10)]
        for row in make_version(*args).collect()
    ]
    assert_rows(warehouse.read("notes"), expected)
    assert (
        count_shuffled_rows_with_column(
            "text", collect_shuffle_metrics(warehouse.read("notes"))
        )
        < 100
    )

    monkeypatch.setattr(sieves, "WORDS", 1000)
    assert_rows(warehouse.read("notes"), expected)


def test_filter_tables_by_users_shuffles_only_selected_users(spark, platform):
    users = table(spark, "user_id string", [(user,) for user in USERS[:100]])
    for df in master.filter_tables_by_users(
        loads.build_cleaned_tables(spark, platform), users
    ).values():
        assert df.count() == 100
        assert (
            count_shuffled_rows_with_column("user_id", collect_shuffle_metrics(df))
            <= 100
        )


def test_recommendations_shuffle_one_row_per_user(spark):
    users = table(
        spark, "user_id string, items array<string>", [(u, ["a", "2"]) for u in USERS]
    )
    schema = "source string, opportunity_code string, score double, rank int"
    suggestions = table(
        spark, schema, [("a", str(rank), 1 / rank, rank) for rank in range(1, 9)]
    )
    recommendations = recommend(users, suggestions, 2)
    top_items = [(1, "1", 1.0), (2, "3", 1 / 3)]
    assert_rows(
        recommendations, [(user, *item) for user in USERS for item in top_items]
    )
    assert count_shuffled_rows_with_column(
        "user_id", collect_shuffle_metrics(recommendations)
    ) == len(USERS)


@pytest.fixture
def shuffles_of_writes(monkeypatch):
    shuffles = []
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer, *args, **kwargs):
        shuffles.extend(collect_shuffle_metrics(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return shuffles


def test_load_shuffles_applications_at_most_twice_without_long_text(
    spark, platform, shuffles_of_writes
):
    assert loads.etl_master_refresh(spark, platform).count() == len(USERS)
    assert (
        count_shuffled_rows_with_column("tracking_questions", shuffles_of_writes) < 100
    )
    assert count_shuffled_rows_with_column("apply_date", shuffles_of_writes) <= 2 * len(
        USERS
    )


def test_load_is_correct_when_tables_exceed_broadcast_and_bloom_filter_limits(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sieves, "WORDS", 1)
    master_df = loads.etl_master_refresh(spark, odd_dir)
    assert_matches_sql(master_df, load_definition("etl_master_refresh"), odd_dir)


def test_enforce_key_tolerates_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(checks, "fingerprint", lambda key: col(key) % 2)
    assert checks.enforce_key(spark.range(10), "id").count() == 10


def test_uuid_conversion_avoids_shuffling_long_text_and_unique_keys(
    spark, platform, shuffles_of_writes, warehouse
):
    loads.master_build_with_uuid(spark, platform, warehouse.root)
    assert_rows(warehouse.read("master_uuid"), warehouse.read("master"))
    assert (
        count_shuffled_rows_with_column("tracking_questions", shuffles_of_writes) < 100
    )
    assert count_shuffled_rows_with_column("user_uuid", shuffles_of_writes) < 100


def test_uuid_conversion_is_correct_when_tables_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    outcomes = loads.master_build_with_uuid(spark, odd_dir)
    assert_matches_sql(outcomes, load_definition("master_build_with_uuid"), odd_dir)


def test_reconciliation_shuffles_each_account_and_profile_once(spark, platform):
    outcomes = load_audit.count_enrollment_join_outcomes(
        loads.build_cleaned_tables(spark, platform)
    )
    assert_rows(outcomes, [(len(USERS), 0, 0, 0, 0, 0, len(USERS), len(USERS))])
    # Each enrollment is shuffled once per join key: opportunity, cohort and user.
    assert (
        sum(shuffle.rows for shuffle in collect_shuffle_metrics(outcomes))
        < (3 + 2) * len(USERS) + 100
    )


def test_append_shuffles_only_batch_rows(
    spark, platform, warehouse, shuffles_of_writes
):
    loads.ensure_warehouse_loaded(spark, platform, warehouse.root)
    shuffles_of_writes.clear()
    batch = table(spark, ENROLLMENTS, [(USERS[0], "o", "B000001", None, "Allocated")])
    outcomes = loads.append_enrollments(
        warehouse, batch, loads.build_cleaned_tables(spark, platform)
    )
    assert_rows(outcomes, [(USERS[0], "OPP0001", "B000001", 1, "already_loaded")])
    assert max(shuffle.rows for shuffle in shuffles_of_writes) < 10


def test_master_diff_avoids_shuffling_long_text(spark, platform):
    diff = merges.master_refresh_diff(spark, platform)
    assert_rows(
        diff.select("user_id", "changed_columns"), [(user, "city") for user in USERS]
    )
    assert sum(shuffle.size for shuffle in collect_shuffle_metrics(diff)) < len(
        USERS
    ) * len(QUESTIONS)
