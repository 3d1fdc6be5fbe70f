"""Tests for report jobs, using small synthetic inputs and hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from rollbook.catalog import all_jobs
from rollbook.plans.profiles import find_foreign_key_candidates
from rollbook.schemas import MASTER
from rollbook.sources.sinks import full_refresh
from tests.support import assert_rows, rows, table, utc, write_inputs

JOBS = all_jobs()
START = utc("2025-07-01")
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
APR = date(2024, 4, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given raw tables."""
    return lambda name, **tables: JOBS[name](
        spark, write_inputs(tmp_path / name, **tables)
    )


@pytest.fixture
def on_master(spark, warehouse, empty_dir):
    """Return a function that publishes the given rows as the master table and runs a job on it."""

    def run_job(name, columns, *records):
        master = table(
            spark, MASTER, [dict(zip(columns.split(), row)) for row in records]
        )
        full_refresh(master, warehouse, "master")
        return JOBS[name](spark, empty_dir, warehouse.root)

    return run_job


def version(user_id, modified_at, city, update_id=None):
    fields = {"user_id": user_id, "user_modified_last_date": modified_at, "city": city}
    return {**fields, "update_id": update_id, "received_at": START}


def change(update_id, user_id, status, hours=0.0, kind="update", cohort=None):
    event_time = START + timedelta(hours=hours)
    return (update_id, kind, user_id, "o", cohort, None, status, event_time, event_time)


def test_account_history_adds_version_only_when_a_value_changes(run):
    accounts = [version("a", "2024-01-01", "oro"), version("b", "soon", "Ulm")]
    updates = [
        version("a", "2024-01-01T00:00:00Z", "Vanel", 1),
        version("a", "2024-02-01", "VANEL", 2),
        version("a", "2024-03-01", "NULL", 4),
        version("a", "2024-03-01", "Oro", 3),
        version("a", "2024-04-01", None, 5),
        version("a", "2024-05-01T02:00:00+02:00", "Vanel", 6),
        version("c", "2024-01-01", "Ulm", 7),
    ]
    history = run(
        "account_history", accounts=accounts, account_updates=updates[::-1] * 2
    )
    expected = [
        ("a", utc("2024-01-01"), utc("2024-03-01"), "Vanel"),
        ("a", utc("2024-03-01"), utc("2024-05-01"), None),
        ("a", utc("2024-05-01"), None, "Vanel"),
        ("c", utc("2024-01-01"), None, "Ulm"),
    ]
    assert_rows(history.select("user_id", "valid_from", "valid_to", "city"), expected)


def test_as_of_join_matches_profile_valid_at_application_time(run):
    one_second = 1 / 3600
    applications = [
        change(1, "Learner#a", None, -one_second, "insert"),
        change(2, "Learner#a", None, 0, "insert"),
        change(3, "Learner#a", None, 1 - one_second, "insert"),
        change(4, "Learner#a", None, 1, "insert"),
        change(5, "b", None, 1, "insert"),
        change(6, None, None, 1, "insert"),
        change(7, "Learner#a", None, 2, "delete"),
    ]
    result = run(
        "application_profile_as_of",
        accounts=[version("a", "2025-07-01", "Oro"), version("b", None, "Ulm")],
        account_updates=[version("a", "2025-07-01 01:00:00", "Vanel", 1)],
        enrollment_updates=applications * 2,
    )
    expected = [
        (1, "before_history", None, None),
        (2, "matched", "Oro", True),
        (3, "matched", "Oro", True),
        (4, "matched", "Vanel", False),
        (5, "no_history", None, None),
        (6, "no_history", None, None),
    ]
    assert_rows(result.select("update_id", "outcome", "city", "superseded"), expected)


def test_refresh_diff_classifies_changes_and_reconciles_row_count(run):
    tables = {
        "accounts": [version(user, "2024-01-01", "Oro") for user in "abcde"],
        "learners": [{"learner_id": user} for user in "abcdef"],
        "opportunities": [("o", "Intern", "Internship", "OPP0001", "{}")],
        "cohorts": [("Cohort#", code, "0", "0", 5) for code in ("B1", "B2")],
        "enrollments": [(user, "o", "B1", None, "Started") for user in "abcdef"],
        "account_updates": [
            version("a", "2025-01-01", None, 1),
            version("f", None, "Ulm", 2),
        ],
        "enrollment_updates": [
            change(1, "a", "Completed", cohort="B1"),
            change(2, "b", "Started", cohort="B2"),
            change(3, "c", None, kind="delete"),
            change(4, "d", "Started", cohort="B1"),
        ],
    }
    expected = [
        (
            "a",
            "B1",
            "changed",
            "city,status,user_last_modified_date",
            "Started",
            "Completed",
        ),
        ("b", "B1", "removed", None, "Started", None),
        ("b", "B2", "added", None, None, "Started"),
        ("c", "B1", "removed", None, "Started", None),
        ("f", "B1", "added", None, None, "Started"),
    ]
    assert_rows(run("master_refresh_diff", **tables).drop("opportunity_code"), expected)
    assert run("master_incremental_refresh", **tables).count() == 5 + 2 - 2


def test_raw_audit_counts_include_duplicate_rows(run):
    report = run(
        "raw_audit_report",
        accounts=[{"user_id": "a", "email": " a@b", "gender": "NULL"}],
        enrollments=[("Learner#a", "o", "NULL", "", None)] * 3
        + [("b", None, "B000001", "Z", "x")],
        cohorts=[("Cohort#", code, "0", "0", -1) for code in ("B1", "B1", None, None)],
    )
    actual = {row[:3]: row[3:] for row in rows(report)}
    expected = {
        ("accounts", "outer_space", "email"): (1, 1, False),
        ("accounts", "email_shape", "email"): (1, 1, False),
        ("accounts", "missing", "gender"): (1, 1, False),
        ("accounts", "repeated", "user_id"): (1, 0, True),
        ("enrollments", "surplus_row", "*"): (4, 2, False),
        ("enrollments", "missing", "apply_date"): (4, 3, False),
        ("enrollments", "length", "assigned_cohort"): (4, 0, True),
        ("enrollments", "orphan", "enrollment_id"): (4, 1, False),
        # An empty parent table makes every row an orphan; a null parent key suppresses all orphans.
        ("enrollments", "orphan", "learner_id"): (4, 4, False),
        ("enrollments", "orphan", "assigned_cohort"): (4, 0, True),
        ("cohorts", "repeated", "cohort_code"): (4, 2, False),
        ("cohorts", "surplus_row", "*"): (4, 2, False),
        ("cohorts", "negative", "size"): (4, 4, False),
    }
    assert {key: actual[key] for key in expected} == expected
    assert sum(rule == "missing" for _, rule, _ in actual) == 42
    assert {counts for key, counts in actual.items() if key[0] == "learners"} == {
        (0, 0, True)
    }


def test_cleaning_converts_orphaned_sentinel_keys_to_null(run):
    codes = ["B1", "b1", "b1", "NULL", "", None]
    enrollments = [{"assigned_cohort": code} for code in codes]
    cohorts = [{"cohort_code": "B1"}]
    counts = run("orphan_recheck", enrollments=enrollments, cohorts=cohorts)
    counts = counts.filter("child_column = 'assigned_cohort'").drop(
        "child_table", "child_column"
    )
    assert_rows(counts, [("raw", 6, 1, 4, 3, 0), ("cleaned", 6, 3, 2, 1, 0)])


def test_fill_rates_count_distinct_users_and_report_when_capacity_is_reached(run):
    sizes = [
        ("full", 1),
        ("full", 2),
        ("undated", 2),
        ("none", 0),
        ("empty", 4),
        (None, 9),
    ]
    placements = [
        ("Learner#a", "full", "2024-01-09"),
        ("a", "full", "2024-01-02"),
        ("b", "full", "2024-01-02"),
        ("c", "full", "2024-01-03"),
        ("Learner#", "full", "2024-01-01"),
        ("a", "undated", "2024-01-01"),
        ("b", "undated", "soon"),
        ("a", "none", "2024-01-01"),
    ]
    rates = run(
        "cohort_fill_rates",
        cohorts=[{"cohort_code": code, "size": size} for code, size in sizes],
        enrollments=[(user, "o", code, day, None) for user, code, day in placements],
    )
    expected = [
        ("full", 2, 3, 1.5, 1, utc("2024-01-02")),
        ("undated", 2, 2, 1.0, 0, None),
        ("none", None, 1, None, None, None),
        ("empty", 4, 0, 0.0, 0, None),
    ]
    assert_rows(rates, expected)


def test_dwell_times_measure_time_between_status_transitions(run):
    updates = [
        *(
            change(1, "a", "Applied"),
            change(2, "a", "Applied", 1),
            change(3, "a", "NULL", 2),
        ),
        *(change(4, "a", "Started", 2.5), change(5, "a", "started", 2.5)),
        *(change(6, "b", "Applied"), change(7, "b", "Gone", 1, "delete")),
        *(
            change(8, "b", "Started", 10),
            change(9, "", "Applied"),
            change(10, "", "Started", 1),
        ),
        *(change(11, "c", "Applied"), change(12, "c", "Started", 1)),
        *(change(13, "d", "Applied"), change(14, "d", "Started", 0.5)),
    ]
    expected = [
        ("Applied", "Started", 4, 3.5, 1.75),
        ("Started", "started", 1, 0.0, 0.0),
    ]
    assert_rows(
        run("status_dwell_times", enrollment_updates=updates[::-1] * 2), expected
    )


def test_footer_totals_are_reconciled_with_data_rows_per_file(run):
    data_row = "East,Fair,,,,,,Leads,3,,1.5,,"
    blank_row = "," * 12
    file_lines = {
        "right": [data_row, data_row, ",,,,,,,,6,,3,,", blank_row],
        "half": [data_row, ",,,,,,,,3,,,,", "broken"],
        "bare": [],
    }
    files = [
        (name, START, "\n".join(["header", *lines]))
        for name, lines in file_lines.items()
    ]
    expected = [
        ("right", 2, 1, 1, 0, 6, 6, Decimal(3), Decimal(3), True),
        ("half", 1, 1, 0, 1, 3, 3, Decimal("1.5"), None, False),
        ("bare", 0, 0, 0, 0, 0, None, Decimal(0), None, None),
    ]
    assert_rows(run("export_footer_reconciliation", campaign_exports=files), expected)


def test_retention_and_funnel_count_each_account_once(run):
    created_at = {
        "a": "2024-01-31T23:59:59Z",
        "b": "2024-02-01T00:30:00+01:00",
        "c": "unknown",
    }
    tables = {
        "accounts": [
            {"user_id": user, "user_create_date": ts} for user, ts in created_at.items()
        ],
        "enrollments": [
            ("Learner#a", "o", "B1", "2024-02-01", "Completed"),
            ("Learner#a", "p", "B1", "2024-02-29", "Started"),
            ("Learner#a", "o", None, "2025-01-01", "Applied"),
            ("Learner#b", "o", "NULL", "2023-12-31", "Completed"),
            ("Learner#c", "o", "B1", "2024-02-01", "Dropped Out"),
            ("Learner#z", "o", "B1", "2024-02-01", "Completed"),
        ],
    }
    assert_rows(
        run("signup_retention", **tables), [(JAN, 1, 1, 2, 0.5), (JAN, 12, 1, 2, 0.5)]
    )
    funnel = run("learner_journey_funnel", **tables)
    assert_rows(funnel, [(JAN, 2, 2, 1, 1, 1), (None, 1, 1, 1, 1, 0)])


def test_learner_summary_breaks_ties_lexicographically(on_master):
    earlier = utc("2024-01-01")
    later = utc("2024-01-02")
    summary = on_master(
        "learner_summary",
        "user_id opportunity_code cohort_code apply_date status category",
        ("a", "O1", "B2", later, "Completed", "Event"),
        ("a", "O1", "B1", later, None, "Course"),
        ("a", "O2", "B0", later, "Dropped Out", None),
        ("a", "O0", "B0", earlier, "completed", None),
        ("b", "O1", "B1", None, "Started", None),
    )
    expected = [
        ("a", 4, 3, 1, 1, earlier, later, None, "Course"),
        ("b", 1, 1, 0, 0, None, None, "Started", None),
    ]
    assert_rows(summary, expected)


def test_monthly_metrics_compare_only_consecutive_months(on_master):
    countries = {
        "2024-01-31T23:59": "KKKP",
        "2024-02-01": ["K", None],
        "2024-04-01": "K",
    }
    records = [
        (country, utc(ts)) for ts, codes in countries.items() for country in codes
    ]
    master = ("country apply_date", *records, ("K", None))
    drift = on_master("monthly_mix_drift", *master).filter(
        "column_name IN ('country', 'gender')"
    )
    assert_rows(drift, [("country", FEB, 2, 1, 0.5), ("gender", FEB, 2, 0, 0.0)])
    expected = [
        ("K", JAN, 3, 0, None, 3, 1),
        ("P", JAN, 1, 0, None, 1, 2),
        ("K", FEB, 1, 3, 1 / 3, 4, 1),
        (None, FEB, 1, 0, None, 1, 1),
        ("K", APR, 1, 0, None, 5, 1),
    ]
    assert_rows(on_master("country_application_trend", *master), expected)


def test_cube_distinguishes_null_values_from_totals(on_master):
    records = [("a", "Event"), ("a", "Event"), ("a", None), ("b", None)]
    cube = on_master("dashboard_filter_cube", "user_id category", *records)
    subset = cube.filter("grouped_by IN ('', 'category')").drop(
        "gender", "country", "degree"
    )
    assert_rows(
        subset,
        [("", None, 4, 2), ("category", "Event", 2, 1), ("category", None, 2, 2)],
    )
    assert [
        total for _, total in rows(cube.groupBy("grouped_by").sum("applications"))
    ] == [4] * 16


def test_cost_outliers_strictly_exceed_thresholds(run):
    records = [
        ("cheap", "Leads", 1, "1", "1.01"),
        ("misstated", "Leads", 1, "1", "1.02"),
        ("plain", "Leads", 2, "2", None),
        ("usual", "Leads", 1, "3", "3"),
        ("at the limit", "Leads", 1, "6", "6"),
        ("expensive", "Leads", 1, "6.5", "6.5"),
        ("free", "Leads", 0, "9", "1"),
        ("per thousand", "Reach", 4000, "2", "0.5"),
    ]
    columns = [
        "campaign_name",
        "result_type",
        "result",
        "amount_spent_aed",
        "cost_per_result",
    ]
    campaigns = [
        dict(
            zip(
                columns, (*row[:3], *(amount and Decimal(amount) for amount in row[3:]))
            )
        )
        for row in records
    ]
    outliers = run("campaign_cost_outliers", campaigns=campaigns)
    assert_rows(
        outliers.select(
            "campaign_name", "unit_cost", "median_cost", "expensive", "misstated"
        ),
        [("misstated", 1.0, 2.0, False, True), ("expensive", 6.5, 2.0, True, False)],
    )


def test_foreign_key_discovery_uses_distinct_values(run):
    users = ["Learner#a", "a", "A", "NULL", "Learner#", None]
    candidates = run(
        "foreign_key_discovery",
        accounts=[{"user_id": user} for user in ("a", "b", "c", "NULL")],
        enrollments=[{"enrollment_id": user} for user in users],
    )
    assert_rows(
        candidates,
        [("enrollments", "enrollment_id", "accounts", "user_id", 2, 3, 1, 0.5)],
    )


def test_foreign_key_discovery_supports_wide_tables(spark):
    wide = table(
        spark, ", ".join(f"c{n} string" for n in range(70)), [list(map(str, range(70)))]
    )
    tables = {"wide": wide, "keys": table(spark, "id string", [("5",), ("68",)])}
    candidates = find_foreign_key_candidates(tables, [("keys", "id")])
    assert_rows(
        candidates.select("child_column", "parent_values"), [("c5", 2), ("c68", 2)]
    )
