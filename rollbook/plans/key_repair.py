"""Repair foreign keys orphaned only by differences in whitespace, case, punctuation or prefix."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    lit,
    nullif,
    regexp_replace,
    translate,
    when,
    zeroifnull,
)

from rollbook.functions.identifiers import OPPORTUNITY_PREFIX, USER_PREFIX, remove_token
from rollbook.functions.text import is_missing
from rollbook.operators.duplicates import count_identical_rows
from rollbook.operators.frames import TableMap, union_all
from rollbook.operators.joins import join_lookup, filter_by_batch_keys
from rollbook.plans.raw_audit import RELATIONSHIPS, Relationship
from rollbook.sources.folders import materialize


def normalize_key(col: Column | str) -> Column:
    """Lowercase ASCII letters and strip prefixes and non-alphanumerics. Return null if empty."""
    normalized = translate(col, ascii_uppercase, ascii_lowercase)
    for prefix in (USER_PREFIX, OPPORTUNITY_PREFIX):
        normalized = remove_token(normalized, prefix.lower())
    return nullif(regexp_replace(normalized, r"[^\p{L}\p{Nd}]+", ""), lit(""))


def _find_orphan_values(fk: Relationship, tables: TableMap) -> DataFrame:
    child_values = (
        tables[fk.child].select(fk.column).filter(~is_missing(F.col(fk.column)))
    )
    counts = count_identical_rows(child_values, "child_rows").withColumn(
        "key", fk.child_key()
    )
    parent_keys = tables[fk.parent].select(F.col(fk.key).alias("key")).distinct()
    return join_lookup(counts, parent_keys, "key", "left_anti").select(
        F.col(fk.column).alias("child_value"),
        "child_rows",
        normalize_key(fk.column).alias("form"),
    )


def _with_candidates(
    fk: Relationship, orphans: DataFrame, tables: TableMap
) -> DataFrame:
    normalized_keys = tables[fk.parent].select(
        fk.key, normalize_key(fk.key).alias("form")
    )
    candidates = (
        filter_by_batch_keys(normalized_keys, orphans, "form")
        .distinct()
        .groupBy("form")
    )
    counts = candidates.agg(
        count("*").alias("candidates"), F.min(fk.key).alias("parent_key")
    )
    return join_lookup(orphans, counts, "form", "left")


def build_repair_log(tables: TableMap) -> DataFrame:
    """List each distinct orphaned value with its row count and, if unambiguous, its parent key."""
    orphans = materialize(
        union_all(fk.label(_find_orphan_values(fk, tables)) for fk in RELATIONSHIPS)
    )
    match_results = union_all(
        _with_candidates(fk, fk.own(orphans), tables) for fk in RELATIONSHIPS
    )
    candidate_count = zeroifnull("candidates")
    outcome = when(candidate_count == 1, "repaired").when(
        candidate_count > 1, "ambiguous"
    )
    return match_results.select(
        *("child_table", "child_column", "child_value", "child_rows"),
        candidate_count.alias("candidates"),
        outcome.otherwise("unknown").alias("outcome"),
        when(candidate_count == 1, F.col("parent_key")).alias("parent_key"),
    )


def apply_key_repairs(tables: TableMap, repair_log: DataFrame) -> dict[str, DataFrame]:
    """Apply a stored :func:`build_repair_log` result to the child tables, preserving row counts."""
    child_tables = {fk.child: tables[fk.child] for fk in RELATIONSHIPS}
    for fk in RELATIONSHIPS:
        repairs = fk.own(repair_log.filter(F.col("outcome") == "repaired")).select(
            F.col("child_value").alias(fk.column),
            concat(lit(fk.token or ""), "parent_key").alias("repair"),
        )
        child = child_tables[fk.child]
        joined = join_lookup(child, repairs, fk.column, "left")
        repaired = joined.withColumn(fk.column, coalesce("repair", fk.column))
        child_tables[fk.child] = repaired.select(*child.columns)
    return child_tables
