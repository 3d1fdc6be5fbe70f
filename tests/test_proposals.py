"""Tests for orphan key repair and waitlist placement invariants. All data is synthetic."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from rollbook.jobs import proposals
from rollbook.plans import key_repair, waitlist
from rollbook.sources.raw import read_tables
from tests.support import assert_rows, query, rows, sample_dir, table, utc, write_inputs


def test_only_keys_with_one_candidate_are_repaired(spark, warehouse, tmp_path):
    enrollments = [
        (" learner#AB-1 ", "x1", "b 1", None, None),
        ("Learner#ab1", "Opportunity#X1", "b-2", None, None),
        ("Learner#?", None, "NULL", None, None),
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        accounts=[{"user_id": "ab1"}, {"user_id": "-"}],
        learners=[{"learner_id": "AB1"}],
        opportunities=[{"opportunity_id": "Opportunity#X1"}],
        cohorts=[{"cohort_code": code} for code in ("B1", "B1", "B2", "b2", None)],
        enrollments=enrollments * 2,
    )
    repair_log = proposals.orphan_key_repair(spark, data_dir, warehouse.root)
    unresolved = [
        ("b-2", 2, 2, "ambiguous", None),
        ("Learner#?", 2, 0, "unknown", None),
    ]
    repairs = [
        (" learner#AB-1 ", 2, 1, "repaired", "ab1"),
        ("x1", 2, 1, "repaired", "Opportunity#X1"),
        ("b 1", 2, 1, "repaired", "B1"),
        ("AB1", 1, 1, "repaired", "ab1"),
    ]
    assert_rows(repair_log.drop("child_table", "child_column"), unresolved + repairs)

    repaired = {
        name: warehouse.read(f"{name}_repaired") for name in ("enrollments", "learners")
    }
    expected_keys = [("Learner#ab1", "Opportunity#X1", code) for code in ("B1", "b-2")]
    expected_keys.append(("Learner#?", None, None))
    assert_rows(repaired["enrollments"].drop("apply_date", "status"), expected_keys * 2)
    assert_rows(
        repaired["learners"].select("learner_id", "user_id"), [("Learner#ab1", "ab1")]
    )
    rerun_log = key_repair.build_repair_log(
        {**read_tables(spark, data_dir), **repaired}
    )
    assert_rows(rerun_log.drop("child_table", "child_column"), unresolved)
    orphan_counts = warehouse.read(proposals.REPAIR_EFFECT).filter(
        "child_column = 'enrollment_id'"
    )
    assert_rows(
        orphan_counts.select("stage", "orphan_rows"), [("before", 4), ("after", 2)]
    )


def assert_fair_allocation(
    placements: list[tuple], requests: list[tuple], offers: list[tuple]
) -> None:
    """Assert that no cohort exceeds capacity and eligible seats go to the earliest requests."""
    assert Counter(row[:3] for row in placements) == Counter(requests)
    capacities = defaultdict(dict)
    request_times = defaultdict(list)
    max_timestamp = utc("9999-01-01")
    for opportunity, cohort, free_seats in offers:
        capacities[opportunity][cohort] = free_seats
    for _, _, requested_at, cohort in placements:
        request_times[cohort].append(requested_at or max_timestamp)
    for _, opportunity, requested_at, cohort in placements:
        if cohort is not None:
            assert len(request_times[cohort]) <= capacities[opportunity][cohort]
            continue
        for candidate, free_seats in capacities[opportunity].items():
            assert len(request_times[candidate]) == free_seats and max(
                request_times[candidate]
            ) <= (requested_at or max_timestamp)


@pytest.mark.parametrize("seed", [1, 2])
def test_waitlists_sharing_cohorts_are_placed_in_request_order(spark, seed):
    rng = Random(seed)
    days = [None, *(utc("2025-01-01") + timedelta(days=day) for day in range(12))]
    requests = [(f"u{n}", rng.choice("aaabcde"), rng.choice(days)) for n in range(90)]
    capacities = {f"B{n}": rng.randint(1, 9) for n in range(12)}
    offers = [
        (o, code, seats)
        for code, seats in capacities.items()
        for o in rng.sample("abcd", 2)
    ]
    placements = waitlist.place(
        table(
            spark,
            "user_id string, opportunity_id string, requested_at timestamp",
            requests,
        ),
        table(spark, "opportunity_id string, cohort_code string, free long", offers),
    )
    assert_fair_allocation(rows(placements), requests, offers)


@pytest.mark.parametrize("first_start", [date(2025, 7, 1), date(2999, 1, 1)])
def test_sample_requests_are_placed_in_upcoming_cohorts(spark, first_start):
    data_dir = sample_dir("sf0.01")
    requests_sql = """
        SELECT user_id, opportunity_id, min(applied_at) FROM {{typed_applications}}
        SEMI JOIN accounts USING (user_id) SEMI JOIN opportunities USING (opportunity_id)
        GROUP BY 1, 2
        HAVING bool_and((cohort_code IS NULL AND status IN ('Applied', 'Waitlisted')) IS TRUE)
    """
    offers_sql = """
        SELECT DISTINCT opportunity_id, cohort_code, size - assigned
        FROM {{typed_applications}} JOIN {{cohort_fill_rates}} USING (cohort_code)
        WHERE size > assigned AND cohort_code IN (
            SELECT cohort_code FROM {{clean_cohorts}} GROUP BY 1 HAVING min(start_date) >= '$day')
    """.replace("$day", str(first_start))
    placements = rows(
        proposals.waitlist_placement(spark, data_dir, first_start=first_start)
    )
    assert_fair_allocation(
        placements, query(data_dir, requests_sql), query(data_dir, offers_sql)
    )
    assert any(row[3] for row in placements) == (first_start.year == 2025)
