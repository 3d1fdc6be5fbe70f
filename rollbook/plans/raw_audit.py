"""Data quality rules and referential integrity checks for the raw tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, isnotnull

from rollbook.functions.dates import read_epoch_date
from rollbook.functions.identifiers import (
    COHORT_TAG,
    OPPORTUNITY_PREFIX,
    USER_PREFIX,
    remove_token,
)
from rollbook.functions.text import NULL_SENTINEL
from rollbook.operators import joins, rules
from rollbook.operators.duplicates import count_identical_rows, duplicate_keys
from rollbook.operators.frames import (
    TableMap,
    build_literal_array,
    prepend_literal_columns,
    record,
    union_all,
)
from rollbook.operators.rules import Rule
from rollbook.schemas import CAMPAIGN_LABELS, CAMPAIGN_MEASURES

# Expected length and disallowed characters for cohort and opportunity codes.
CODE_LENGTH = 7
INVALID_CODE_CHAR_PATTERN = "[^A-Za-z0-9_-]"


def _whitespace_rules(*cols: str) -> list[Rule]:
    return [rules.outer_space(col) for col in cols]


def account_rules() -> list[Rule]:
    """Return rules for surrounding whitespace, email format and birth date format."""
    return [
        *_whitespace_rules("user_id", "email", "gender", "city", "zipcode", "state"),
        rules.email_shape("email"),
        rules.date_shape("birth_date").ignoring(NULL_SENTINEL),
        rules.characters("birth_date", "[A-Za-z]").named("letters"),
    ]


def learner_rules() -> list[Rule]:
    """Return rules for surrounding whitespace and the learner ID prefix."""
    return [
        *_whitespace_rules("country", "degree", "institution", "major"),
        rules.prefix("learner_id", USER_PREFIX),
    ]


def enrollment_rules() -> list[Rule]:
    """Return format rules for the three key columns and the application timestamp."""
    return [
        rules.outer_space("enrollment_id"),
        rules.prefix("enrollment_id", USER_PREFIX),
        rules.prefix("learner_id", OPPORTUNITY_PREFIX),
        rules.length("assigned_cohort", CODE_LENGTH).ignoring(NULL_SENTINEL),
        rules.suffix("apply_date", "Z").ignoring(NULL_SENTINEL),
    ]


def opportunity_rules() -> list[Rule]:
    """Return rules for whitespace, ID and code format, and braces around tracking questions."""
    return [
        *_whitespace_rules("opportunity_name", "category", "opportunity_code"),
        rules.prefix("opportunity_id", OPPORTUNITY_PREFIX),
        rules.length("opportunity_code", CODE_LENGTH),
        rules.braces("tracking_questions").ignoring(NULL_SENTINEL),
    ]


def cohort_rules(as_of: date) -> list[Rule]:
    """Return rules for whitespace, the constant ID, code characters, epoch dates and size."""
    checks = [
        *_whitespace_rules("cohort_id", "cohort_code"),
        rules.constant("cohort_id", COHORT_TAG),
        rules.characters("cohort_code", INVALID_CODE_CHAR_PATTERN),
        rules.negative("size"),
    ]
    for col in ("start_date", "end_date"):
        parsed_date = read_epoch_date(F.col(col))
        checks += [
            rules.epoch(col),
            rules.future(col, as_of, parsed_date),
            rules.before(col, date(1970, 1, 1), parsed_date),
        ]
    return checks


def campaign_rules() -> list[Rule]:
    """Return rules that flag untrimmed labels and negative measures."""
    return [
        *_whitespace_rules(*CAMPAIGN_LABELS, "reporting_starts"),
        *(rules.negative(col) for col in CAMPAIGN_MEASURES),
    ]


def row_rules(table: str, as_of: date) -> list[Rule]:
    """Return the row-level validation rules for a raw table."""
    rule_factories: dict[str, Callable[[], list[Rule]]] = {
        "accounts": account_rules,
        "learners": learner_rules,
        "enrollments": enrollment_rules,
        "opportunities": opportunity_rules,
        "cohorts": lambda: cohort_rules(as_of),
        "campaigns": campaign_rules,
    }
    return rule_factories[table]()


# Columns whose values should be unique.
UNIQUE_COLUMNS = {
    "accounts": ["user_id"],
    "learners": ["learner_id"],
    "enrollments": [],
    "opportunities": ["opportunity_id", "opportunity_code"],
    "cohorts": ["cohort_code"],
    "campaigns": ["campaign_name"],
}


@dataclass(frozen=True)
class Relationship:
    """A foreign key from ``child.column``, with every ``token`` removed, to ``parent.key``."""

    child: str
    column: str
    parent: str
    key: str
    token: str | None = None

    def child_key(self) -> Column:
        """Return the child table's join key expression."""
        return (
            remove_token(self.column, self.token) if self.token else F.col(self.column)
        )

    def orphans(self, tables: TableMap) -> DataFrame:
        """Return the raw foreign key value of each child row with no matching parent."""
        child_df = tables[self.child]
        parent_df = tables[self.parent]
        if self.token:
            return joins.find_orphans_by_derived_key(
                child_df, self.column, self.token, parent_df, self.key
            )
        return joins.orphans(child_df, self.column, parent_df, self.key)

    def counts(self, tables: TableMap) -> DataFrame:
        """Return a single row with counts of child rows, null keys and orphans."""
        child_df = tables[self.child]
        parent_df = tables[self.parent]
        return joins.count_orphans(
            child_df, self.column, parent_df, self.key, self.token
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Prepend the ``child_table`` and ``child_column`` label columns."""
        return prepend_literal_columns(
            df, child_table=self.child, child_column=self.column
        )

    def own(self, df: DataFrame) -> DataFrame:
        """Filter labelled rows to those belonging to this relationship."""
        return df.filter(
            (df.child_table == self.child) & (df.child_column == self.column)
        )


RELATIONSHIPS = (
    Relationship("enrollments", "enrollment_id", "accounts", "user_id", USER_PREFIX),
    Relationship("enrollments", "learner_id", "opportunities", "opportunity_id"),
    Relationship("enrollments", "assigned_cohort", "cohorts", "cohort_code"),
    Relationship("learners", "learner_id", "accounts", "user_id", USER_PREFIX),
)


def audit_table(table: str, df: DataFrame, as_of: date) -> DataFrame:
    """Return each invalid value in a raw table, with the violated rule and its row count."""
    violation_dfs = [rules.find_invalid_values(df, row_rules(table, as_of))]
    for col in UNIQUE_COLUMNS[table]:
        duplicates_df = duplicate_keys(df.filter(isnotnull(col)), col).toDF(
            "bad_value", "row_count"
        )
        violation_dfs.append(
            prepend_literal_columns(duplicates_df, rule="repeated", column_name=col)
        )
    return union_all(violation_dfs)


def orphan_keys(tables: TableMap) -> DataFrame:
    """Return one row per relationship and orphaned child row."""
    return union_all(
        rel.label(rel.orphans(tables).toDF("child_value")) for rel in RELATIONSHIPS
    )


def count_orphans_by_relationship(tables: TableMap) -> DataFrame:
    """Return one row per relationship with its orphan and null key counts."""
    return union_all(rel.label(rel.counts(tables)) for rel in RELATIONSHIPS)


def _count_row_violations(table: str, df: DataFrame, as_of: date) -> DataFrame:
    """Count duplicate rows and row-level violations, evaluating each distinct row only once."""
    checks = [*row_rules(table, as_of), *(rules.missing(col) for col in df.columns)]
    violation_flags = array(*(rule.broken for rule in checks)).alias("broken")
    metrics = {
        (table, rule.name, rule.column): (
            "sum(copies)",
            f"sum(if(broken[{index}], copies, 0))",
        )
        for index, rule in enumerate(checks)
    }
    metrics[table, "surplus_row", "*"] = "sum(copies)", "sum(copies - 1)"
    return _build_report(
        count_identical_rows(df).select("copies", violation_flags), metrics
    )


def _count_key_violations(tables: TableMap) -> DataFrame:
    """Count duplicate and orphaned keys across all tables in one shuffle of their key columns.

    Each unique column defines a key *domain*, shared with the foreign keys that reference it.
    """
    domains = [(table, col) for table, cols in UNIQUE_COLUMNS.items() for col in cols]
    key_sources = [
        (table, F.col(col), domain_id) for domain_id, (table, col) in enumerate(domains)
    ]
    parent_ids = [domains.index((rel.parent, rel.key)) for rel in RELATIONSHIPS]
    key_sources += [
        (rel.child, rel.child_key(), parent_id)
        for rel, parent_id in zip(RELATIONSHIPS, parent_ids)
    ]
    key_structs = {table: [] for table, _, _ in key_sources}
    for source_id, (table, key, domain_id) in enumerate(key_sources):
        key_structs[table].append(record(domain=domain_id, key=key, use=source_id))
    keys_df = union_all(
        tables[table].select(inline(array(*key_structs[table])))
        for table in key_structs
    )
    count_exprs = (
        expr(f"count_if(use = {source_id}) AS use_{source_id}")
        for source_id in range(len(key_sources))
    )
    key_counts_df = keys_df.groupBy("domain", "key").agg(*count_exprs)

    metrics = {}
    for source_id, (table, col) in enumerate(domains):
        duplicates_sql = (
            f"sum(if(key IS NOT NULL AND use_{source_id} > 1, use_{source_id}, 0))"
        )
        metrics[table, "repeated", col] = f"sum(use_{source_id})", duplicates_sql
    for source_id, (rel, parent_id) in enumerate(
        zip(RELATIONSHIPS, parent_ids), len(domains)
    ):
        orphans_sql = joins.orphan_rows(f"use_{source_id}", f"use_{parent_id}")
        metrics[rel.child, "orphan", rel.column] = f"sum(use_{source_id})", orphans_sql
    return _build_report(key_counts_df, metrics)


def _build_report(
    df: DataFrame, metrics: dict[tuple[str, ...], tuple[str, str]]
) -> DataFrame:
    """Build one row per table, rule and column from (rows checked, violations) SQL aggregates.

    Parsing hundreds of aggregates as one SQL string is much faster than using the Column API.
    """
    labels = [dict(zip(("table_name", "rule", "column_name"), key)) for key in metrics]
    label_array = build_literal_array(
        labels, "table_name string, rule string, column_name string"
    )
    counts_sql = ", ".join(
        f"struct(ifnull({rows_sql}, 0) AS rows_checked, ifnull({violations_sql}, 0) AS violations)"
        for rows_sql, violations_sql in metrics.values()
    )
    aggregated_df = df.selectExpr(f"array({counts_sql}) AS counts").withColumn(
        "label", label_array
    )
    return aggregated_df.selectExpr("inline(arrays_zip(label, counts))").select(
        "label.*", "counts.*"
    )


def audit_raw(tables: TableMap, as_of: date) -> DataFrame:
    """Audit the six raw tables, returning one row per table, rule and column, pass or fail.

    Each table is scanned twice: once in full and once for its key columns.
    """
    report_dfs = [
        *(_count_row_violations(name, df, as_of) for name, df in tables.items()),
        _count_key_violations(tables),
    ]
    return union_all(report_dfs).withColumn("passed", F.col("violations") == 0)
