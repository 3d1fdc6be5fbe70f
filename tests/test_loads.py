"""Tests for load outputs and atomicity on failure. All personal data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from rollbook.jobs import audits, backfill, loads, reports, staging
from rollbook.operators.checks import KeyViolationError
from rollbook.schemas import STAGING_KEYS
from rollbook.sources.raw import read_tables
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows,
    rows,
    inject_failure_after_write,
    table,
    utc,
    write_inputs,
)

USER = "00000000-0000-4000-8000-000000000001"


def make_valid_tables(*cohorts: str) -> dict:
    """Build input tables for one valid user with one enrollment per cohort."""
    return {
        "accounts": [{"user_id": USER, "city": "oro", "birth_date": "01/02/2000"}],
        "learners": [{"learner_id": f"Learner#{USER}", "country": "Kenya"}],
        "opportunities": [("Opportunity#1", "Intern", "Internship", "OPP0001", "{}")],
        "cohorts": [("Cohort#", code, "0", "0", 5) for code in cohorts],
        "enrollments": [
            (f"Learner#{USER}", "Opportunity#1", code, "2024-01-01", "Started")
            for code in cohorts
        ],
    }


def read_cohort_codes(warehouse) -> list[str]:
    return [code for (code,) in rows(warehouse.read("master").select("cohort_code"))]


@pytest.fixture
def loaded(spark, warehouse, tmp_path):
    data_dir = write_inputs(tmp_path / "first", **make_valid_tables("B000001"))
    return loads.ensure_warehouse_loaded(spark, data_dir, warehouse.root)


def test_master_is_invariant_to_input_order_and_duplicates(spark, odd_dir, tmp_path):
    reordered_tables = {
        name: records[::-1] * (1 if name in STAGING_KEYS else 3)
        for name, records in generate_edge_case_tables(seed=1).items()
    }
    actual_df = loads.get_current_master(
        spark, write_inputs(tmp_path, **reordered_tables)
    )
    assert_rows(actual_df, loads.get_current_master(spark, odd_dir))


def test_duplicates_in_three_tables_are_counted_without_join_fanout(
    spark, warehouse, tmp_path
):
    tables = make_valid_tables("B000001")
    tables.update(
        {name: tables[name] * 10_000 for name in ("enrollments", "learners", "cohorts")}
    )
    report = loads.run_etl(
        read_tables(spark, write_inputs(tmp_path, **tables)), warehouse
    )
    assert report == loads.LoadReport(
        loaded_rows=1, dropped_copies=10**12 - 1, rejected_rows=0
    )


@pytest.mark.parametrize("name", STAGING_KEYS)
def test_staging_key_violation_publishes_nothing(spark, loaded, tmp_path, name):
    tables = make_valid_tables("B000002")
    data_dir = write_inputs(tmp_path / "next", **{**tables, name: tables[name] * 2})
    with pytest.raises(KeyViolationError, match=name):
        loads.etl_master_refresh(spark, data_dir, loaded.root)
    assert loaded.latest_number() == 1 and read_cohort_codes(loaded) == ["B000001"]


def test_interrupted_load_preserves_master_and_can_be_retried(
    spark, loaded, tmp_path, monkeypatch
):
    data_dir = write_inputs(tmp_path / "next", **make_valid_tables("B000002"))
    inject_failure_after_write(monkeypatch, "replace", "master")
    with pytest.raises(InterruptedError):
        loads.etl_master_refresh(spark, data_dir, loaded.root)
    assert read_cohort_codes(loaded) == ["B000001"]
    loads.etl_master_refresh(spark, data_dir, loaded.root)
    assert read_cohort_codes(loaded) == ["B000002"]


def test_strict_load_publishes_only_if_all_quality_gates_pass(spark, loaded, tmp_path):
    valid = make_valid_tables("B000002", "B000003")
    invalid = {**valid, "accounts": [{"user_id": USER, "birth_date": "31/02/2000"}]}
    loads.etl_all_or_nothing_load(
        spark, write_inputs(tmp_path / "flawed", **invalid), loaded.root
    )
    assert read_cohort_codes(loaded) == ["B000001"]
    loads.etl_all_or_nothing_load(
        spark, write_inputs(tmp_path / "sound", **valid), loaded.root
    )
    assert read_cohort_codes(loaded) == ["B000002", "B000003"]
    attempts_df = loaded.read("load_attempts")
    assert_rows(attempts_df.filter("NOT passed").select("gate"), [("birth_date",)])
    assert_rows(
        attempts_df.select("published", "master_rows"), [(False, 1), (True, 2)] * 7
    )


def test_append_batch_is_idempotent(spark, warehouse, odd_dir):
    first_run = loads.master_append_batch(spark, odd_dir, warehouse.root).collect()
    outcomes = [(row.outcome,) for row in first_run for _ in range(row.batch_rows)]
    assert set(outcomes) == {
        ("appended",),
        ("already_loaded",),
        ("conflict",),
        ("null_key",),
    }
    assert_rows(
        warehouse.read("master_refused").select("outcome"),
        [row for row in outcomes if row != ("appended",)],
    )
    second_run = loads.master_append_batch(spark, odd_dir, warehouse.root).collect()
    assert "appended" not in {row.outcome for row in second_run}
    assert second_run[0].master_rows == first_run[0].master_rows


def test_uuid_master_contains_exactly_the_loaded_rows(spark, warehouse, odd_dir):
    outcomes_df = loads.master_build_with_uuid(spark, odd_dir, warehouse.root)
    code_columns = ["opportunity_code", "cohort_code"]
    expected_df = outcomes_df.filter("outcome = 'loaded'").select(
        "user_uuid", *code_columns
    )
    assert_rows(
        warehouse.read("master_uuid").select("user_id", *code_columns), expected_df
    )
    reject_reasons_df = (
        warehouse.read("master_uuid_set_aside").select("outcome").distinct()
    )
    assert_rows(reject_reasons_df, [("not_a_uuid",), ("key_collision",)])


def test_lookups_are_limited_to_the_search_columns(loaded):
    assert loads.lookup_master(loaded.snapshot(), "category", "Internship").count() == 1
    assert loads.lookup_master(loaded.snapshot(), "category", "internship").count() == 0
    with pytest.raises(ValueError, match="city"):
        loads.lookup_master(loaded.snapshot(), "city", "Oro")


def test_reports_read_the_published_master(spark, loaded, empty_dir):
    assert rows(reports.applications_by_country(spark, empty_dir, loaded.root)) == [
        ("Kenya", 1)
    ]


def test_interrupted_dashboard_refresh_publishes_no_views(
    spark, loaded, empty_dir, monkeypatch
):
    inject_failure_after_write(monkeypatch, "replace", "dashboard_month")
    with pytest.raises(InterruptedError):
        reports.dashboard_refresh(spark, empty_dir, loaded.root)
    assert list(loaded.snapshot().tables) == ["master"]


def test_backfill_resumes_without_rewriting_completed_months(
    spark, warehouse, monkeypatch
):
    apply_dates = [
        utc("2023-11-05"),
        utc("2023-12-31T23:59:59"),
        utc("2024-01-01"),
        None,
    ]
    df = table(
        spark, "user_id string, apply_date timestamp", [("u", ts) for ts in apply_dates]
    )
    history_df = backfill.materialize_by_month(df)
    inject_failure_after_write(monkeypatch, "append", backfill.HISTORY_TABLE, call=2)
    with pytest.raises(InterruptedError):
        backfill.load_months(history_df, warehouse, months_per_step=1)
    committed_files = set(warehouse.read(backfill.HISTORY_TABLE).inputFiles())

    assert backfill.load_months(history_df, warehouse) == [
        "2023-12",
        "2024-01",
        "unknown",
    ]
    assert_rows(warehouse.read(backfill.HISTORY_TABLE), history_df)
    assert committed_files < set(warehouse.read(backfill.HISTORY_TABLE).inputFiles())
    paths_before_rerun = set(Path(warehouse.root).rglob("*"))
    assert backfill.load_months(history_df, warehouse) == []
    assert set(Path(warehouse.root).rglob("*")) == paths_before_rerun

    backfill.reload_month(
        history_df.withColumn("user_id", lit("v")), warehouse, "2023-12"
    )
    users_df = warehouse.read(backfill.HISTORY_TABLE).select("apply_month", "user_id")
    assert dict(rows(users_df)) == {
        "2023-11": "u",
        "2023-12": "v",
        "2024-01": "u",
        "unknown": "u",
    }


def test_staging_reports_unparseable_values_without_duplicating_rows(
    spark, warehouse, tmp_path
):
    tables = make_valid_tables("B000001")
    tables["accounts"].append({"user_id": "other", "birth_date": "31/02/2000"})
    tables["cohorts"].append(("Cohort#", "B000002", "TBD", None, 1))
    tables["learners"].append({"learner_id": "Learner#nobody"})
    data_dir = write_inputs(tmp_path / "data", **tables)
    for job in (staging.clean_accounts, staging.clean_cohorts, staging.staging_refresh):
        job(spark, data_dir, warehouse.root)
    assert warehouse.read("accounts").count() == 2
    unparseable = [
        rows(warehouse.read(f"{name}_lost_values")) for name in ("accounts", "cohorts")
    ]
    assert unparseable == [
        [("impossible_date", "birth_date", "31/02/2000", 1)],
        [("unreadable_epoch", "start_date", "TBD", 1)],
    ]
    orphans_df = warehouse.read("staging_orphans").filter("orphan_rows > 0")
    assert rows(orphans_df.select("child_table", "orphan_rows")) == [("learners", 1)]


def test_audit_evaluates_every_rule_as_of_given_timestamp(spark, warehouse, tmp_path):
    data_dir = write_inputs(tmp_path / "data", **make_valid_tables("B000001"))
    violations_df = audits.master_audit(
        spark, data_dir, warehouse.root, as_of=utc("2023-12-31")
    )
    assert rows(violations_df) == [("future_date", USER, "OPP0001", "B000001", 1)]
    rule_results = dict(
        rows(warehouse.read("master_verdicts").select("rule", "passed"))
    )
    assert len(rule_results) == 9
    assert [rule for rule in rule_results if not rule_results[rule]] == ["future_date"]
    assert rows(warehouse.read("master_statuses")) == [("Started",)]
