"""Tests that suggested rules detect injected defects and report accurate violation counts."""

from rollbook.operators import rules
from rollbook.plans.rule_suggestions import suggest_rules
from rollbook.sources.raw import read_tables
from tests.support import assert_rows, table


def test_injected_defects_are_reported_as_violations(spark):
    valid_rows = [
        (
            f"Tag#{n:04d}",
            ["it's", "a\\b"][n % 2],
            f"2024-01-{n % 28 + 1:02d}",
            n % 90 + 1,
        )
        for n in range(999)
    ]
    # A synthetic row with an invalid value in every column.
    invalid_row = ("0001 ", "other", "2040-01-01", -5)
    df = table(
        spark,
        "id string, state string, day string, size int",
        [*valid_rows, invalid_row, {}],
    )
    suggestions = suggest_rules({"things": df}).collect()
    violations = {(row.column_name, row.rule): row.violations for row in suggestions}
    for rule in ("prefix", "format", "length", "trimmed", "required"):
        assert violations["id", rule] == 1
    assert violations["id", "unique"] == 0
    assert violations["state", "domain"] == violations["day", "year_range"] == 1
    assert violations["size", "magnitude"] == 1
    assert (
        not {("id", "domain"), ("state", "unique"), ("state", "prefix")}
        & violations.keys()
    )


def test_rule_conditions_reproduce_reported_violation_counts(spark, odd_dir):
    tables = read_tables(spark, odd_dir, ["accounts", "cohorts", "campaigns"])
    suggestions = suggest_rules(tables, min_support=0.5, rare=0.06).dropna().collect()
    assert {row.table_name for row in suggestions} == set(tables)
    for name, df in tables.items():
        table_rules = [row for row in suggestions if row.table_name == name]
        checks = [
            rules.sql_rule(row.rule, row.column_name, row.condition)
            for row in table_rules
        ]
        counts = rules.count_violations(df, checks).drop("rows_checked")
        assert_rows(
            counts, [(row.rule, row.column_name, row.violations) for row in table_rules]
        )


def test_suggests_domain_rule_for_thirty_distinct_values(spark):
    df = table(spark, "region string", [(f"region {n % 30}",) for n in range(300)])
    [rule] = suggest_rules({"things": df}).filter("rule = 'domain'").collect()
    assert rule.violations == 0 and rule.condition.count("'region ") == 30
