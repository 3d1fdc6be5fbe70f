"""Data quality checks for the master load: pre-load validation, audits and reconciliation."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from rollbook.functions.numbers import total
from rollbook.operators import checks, rules
from rollbook.operators.duplicates import count_identical_rows
from rollbook.operators.frames import (
    TableMap,
    aggregate_to_rows,
    prepend_literal_columns,
    record,
    union_all,
)
from rollbook.operators.joins import join_lookup
from rollbook.operators.profiling import count_where
from rollbook.operators.rules import Rule
from rollbook.plans import cleaning, master
from rollbook.schemas import MASTER_KEY, STAGING_KEYS

# Master columns required by the scorecard and the full audit.
SCORECARD_COLUMNS = (*MASTER_KEY, "birth_date", "apply_date", "start_date", "end_date")
AUDITED_COLUMNS = (*SCORECARD_COLUMNS, "gender", "city", "country", "size")

DUPLICATE_KEY = "duplicate_key"


def _future_date_rule(as_of: datetime) -> Rule:
    as_of_utc = as_of.astimezone(timezone.utc)
    date_rules = [
        rules.future("birth_date", as_of_utc.date()),
        rules.future("apply_date", as_of_utc),
    ]
    return Rule("future_date", "apply_date", rules.violates_any(date_rules))


def master_rules(as_of: datetime) -> list[Rule]:
    """Return the validation rules that each joined row should satisfy."""
    return [
        rules.uuid_rule("user_id"),
        rules.required(*MASTER_KEY).named("null_key"),
        rules.date_order("start_date", "end_date"),
        _future_date_rule(as_of),
        *(rules.required(col) for col in ("gender", "city", "country")),
        rules.not_positive("size").named("bad_size"),
    ]


def audit_master(
    df: DataFrame, as_of: datetime, weight: str | None = None
) -> DataFrame:
    """Return one row per violated rule and master key, with the number of violating rows."""
    row_rules = master_rules(as_of)
    duplicate_count = when(F.col("row_count") > 1, F.col("row_count"))
    findings = array(
        record(rule=DUPLICATE_KEY, row_count=duplicate_count),
        *(record(rule=rule.name, row_count=F.col(rule.name)) for rule in row_rules),
    )
    return (
        checks.count_violations_by_key(df, MASTER_KEY, row_rules, weight)
        .select(*MASTER_KEY, inline(findings))
        .filter(F.col("row_count") > 0)
        .select("rule", *MASTER_KEY, "row_count")
    )


def summarize_audit(findings: DataFrame, as_of: datetime) -> DataFrame:
    """Report pass/fail and violating key and row counts for each :func:`audit_master` rule."""
    rule_names = [DUPLICATE_KEY, *(rule.name for rule in master_rules(as_of))]
    rule_conditions = [F.col("rule") == name for name in rule_names]
    counts = {
        "offending_keys": [count_if(condition) for condition in rule_conditions],
        "offending_rows": [
            total("row_count", condition) for condition in rule_conditions
        ],
    }
    summary = aggregate_to_rows(
        findings, [{"rule": name} for name in rule_names], counts
    )
    return summary.withColumn("passed", F.col("offending_keys") == 0)


def build_scorecard(
    df: DataFrame, as_of: datetime, weight: str | None = None
) -> DataFrame:
    """Return one row counting all rows, null and duplicate keys, and reversed and future dates."""
    date_rules = [
        rules.date_order("start_date", "end_date").named("invalid_dates"),
        _future_date_rule(as_of).named("future_dates"),
    ]
    return checks.summarize_quality(df, MASTER_KEY, date_rules, weight)


def run_load_checks(raw: TableMap) -> DataFrame:
    """Count ``violations`` for each quality ``gate`` that a load must pass to avoid data loss."""
    cleaned = cleaning.clean_tables(raw)

    def count_key_violations(
        df: DataFrame, key: tuple[str, ...], weight: str | None = None
    ) -> DataFrame:
        return checks.find_key_violations(df, key, weight).agg(total("row_count"))

    def count_invalid_rows(df: DataFrame, *row_rules: Rule) -> DataFrame:
        return count_where(df, rules.violates_any(row_rules))

    gates = {
        "account_key": count_key_violations(raw["accounts"], STAGING_KEYS["accounts"]),
        "opportunity_key": count_key_violations(
            raw["opportunities"], STAGING_KEYS["opportunities"]
        ),
        "master_key": count_key_violations(
            master.build_weighted_extract(cleaned, MASTER_KEY), MASTER_KEY, "copies"
        ),
        "birth_date": count_invalid_rows(
            raw["accounts"], cleaning.impossible_date("birth_date")
        ),
        "account_times": count_invalid_rows(
            raw["accounts"],
            cleaning.unreadable_instant("user_create_date"),
            cleaning.unreadable_instant("user_modified_last_date"),
        ),
        "apply_date": count_invalid_rows(
            cleaned["enrollments"], cleaning.unreadable_instant("apply_date")
        ),
        "cohort_dates": count_invalid_rows(
            raw["cohorts"],
            cleaning.unreadable_epoch("start_date"),
            cleaning.unreadable_epoch("end_date"),
        ),
    }
    counts = union_all(
        prepend_literal_columns(df.toDF("violations"), gate=gate)
        for gate, df in gates.items()
    )
    return counts.withColumn("passed", F.col("violations") == 0)


def find_rejection_causes(rejected: DataFrame) -> DataFrame:
    """Count the distinct rows per rejected key and flag source tables with conflicting values."""
    source_columns = {
        "enrollments_differ": ("apply_date", "status"),
        "profiles_differ": master.PROFILE_COLUMNS,
        "listings_differ": master.OPPORTUNITY_COLUMNS,
        "schedules_differ": master.SCHEDULE_COLUMNS,
    }
    return rejected.groupBy(*MASTER_KEY, "reason").agg(
        count("*").alias("rejected_rows"),
        *(
            (F.min(struct(*columns)) != F.max(struct(*columns))).alias(name)
            for name, columns in source_columns.items()
        ),
    )


def count_enrollment_join_outcomes(tables: TableMap) -> DataFrame:
    """Return one row counting cleaned enrollments by first missing parent, or as matched.

    ``extract_rows`` is the extract's row count, computed from the join keys alone. Enrollments,
    accounts and profiles are counted per user in one aggregation to avoid a join on ``user_id``.
    """
    lookup_keys = {"opportunities": "opportunity_id", "cohorts": "cohort_code"}
    user_tables = ("accounts", "learners")
    df = master.applications(tables["enrollments"])
    for name, key in lookup_keys.items():
        df = join_lookup(
            df, count_identical_rows(tables[name].select(key), name), key, "left"
        )

    outcomes = {
        "no_opportunity": isnull("opportunities"),
        "not_assigned": isnull("cohort_code"),
        "no_cohort": isnull("cohorts"),
        "matched_rows": lit(True),
    }
    kind_ids = {name: kind_id for kind_id, name in enumerate([*outcomes, *user_tables])}
    outcome = coalesce(
        *(when(condition, kind_ids[name]) for name, condition in outcomes.items())
    )
    df = df.select(
        "user_id", outcome.alias("kind"), expr(" * ".join(lookup_keys)).alias("joined")
    )
    parents = (
        tables[name].select("user_id", lit(kind_ids[name]).alias("kind")).dropna()
        for name in user_tables
    )
    user_counts = (
        union_all([df, *parents], fill_missing=True)
        .groupBy("user_id")
        .agg(
            *(
                count_if(F.col("kind") == kind_id).alias(name)
                for name, kind_id in kind_ids.items()
            ),
            F.sum("joined").alias("joined"),
        )
    )
    enrollment_count = expr(" + ".join(outcomes))
    has_account, has_profile = (F.col(name) > 0 for name in user_tables)
    return user_counts.agg(
        total(enrollment_count).alias("enrollment_rows"),
        total(enrollment_count, ~has_account).alias("no_account"),
        total(enrollment_count, has_account & ~has_profile).alias("no_learner"),
        *(total(name, has_account & has_profile).alias(name) for name in outcomes),
        total(F.col("joined") * F.col("accounts") * F.col("learners")).alias(
            "extract_rows"
        ),
    )
