"""Tests that executed physical plans scale to large inputs: scans, shuffles, pushdown and skew."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from rollbook.catalog import all_jobs
from rollbook.models.recommendations import recommend
from rollbook.operators.joins import join_lookup
from rollbook.operators.ranking import sample_per_group
from rollbook.plans import cleaning, master
from rollbook.schemas import RAW_TABLES
from rollbook.session import temporary_settings
from rollbook.sources.raw import read_tables
from tests.support import assert_rows, get_executed_plan, sample_dir, table

JOBS = all_jobs()

# These settings make Spark plan a few thousand rows the way it would plan terabytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def large(spark):
    with temporary_settings(spark, LARGE_TABLE_CONF):
        yield sample_dir("sf0.001")


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return re.findall(rf"FileScan.*/{table_name}\.parquet.*", plan)


def test_cleaning_uses_no_shuffle_or_python_udf(spark):
    for df in cleaning.clean_tables(
        read_tables(spark, sample_dir("sf0.001"), RAW_TABLES)
    ).values():
        assert not re.search("Exchange|Python", get_executed_plan(df))


@pytest.mark.parametrize(
    "name",
    [
        "application_forecast",
        "application_lead_times",
        "category_popularity",
        "daily_application_trend",
        "daily_cohort_load",
        "dashboard_filter_cube",
        "dropout_rates",
        "gender_gap_by_segment",
        "learner_summary",
        "master_quality_summary",
        "monthly_mix_drift",
    ],
)
def test_report_scans_enrollments_once_and_forces_no_broadcast(spark, large, name):
    plan = get_executed_plan(JOBS[name](spark, large))
    assert len(find_file_scans(plan, "enrollments")) == 1
    assert not re.search("Broadcast|CartesianProduct|Python", plan)


def test_reused_counts_are_computed_once(spark, large):
    assert (
        len(
            find_file_scans(
                get_executed_plan(JOBS["value_frequencies"](spark, large)), "learners"
            )
        )
        == 1
    )
    plan = get_executed_plan(JOBS["surplus_enrollment_rows"](spark, large))
    assert len(find_file_scans(plan, "enrollments")) == 1


def test_report_prunes_unused_account_columns(spark, large):
    [scan] = find_file_scans(
        get_executed_plan(JOBS["gender_distribution"](spark, large)), "accounts"
    )
    assert scan.endswith("struct<user_id:string,gender:string>")


def test_search_predicates_are_pushed_down(spark, large):
    plan = get_executed_plan(JOBS["pattern_search"](spark, large))
    for predicate in (
        "StringStartsWith(gender,Do)",
        "IsNull(major)",
        "EqualTo(assigned_cohort,",
    ):
        assert predicate in plan


def test_orphan_check_uses_anti_join_without_broadcast(spark, large):
    plan = get_executed_plan(JOBS["orphan_keys"](spark, large))
    assert "LeftAnti" in plan and "Broadcast" not in plan


def test_sample_applies_group_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", col("id") % 2)
    plan = get_executed_plan(sample_per_group(df, "key", ["id"], 5))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_skew_join_applies_when_lookup_side_is_aggregated(spark, large):
    facts = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "id"
    )
    key_counts = spark.range(30_000).groupBy((col("id") % 29_999).alias("key")).count()
    joined = (
        join_lookup(facts, key_counts, "key")
        .groupBy("key")
        .agg(F.sum("id"), F.sum("count"))
    )
    assert "skew=true" in get_executed_plan(joined)


def test_master_uses_skew_joins_for_hot_user_key(spark):
    tables = cleaning.clean_tables(read_tables(spark, sample_dir("sf0.01")))
    hot_user_id = master.build_master(tables).agg(F.min("user_id")).first()[0]
    # Spread the user's rows across opportunities so their keys differ and are not dropped as conflicts.
    opportunity_ids = [row.opportunity_id for row in tables["opportunities"].collect()]
    opportunity_col = lit(opportunity_ids)[
        pmod(F.hash("apply_date"), len(opportunity_ids))
    ]
    skewed = tables["enrollments"].sample(0.5, seed=1)
    skewed = skewed.withColumns(
        {"enrollment_id": lit(hot_user_id), "learner_id": opportunity_col}
    )
    tables["enrollments"] = tables["enrollments"].unionByName(skewed)
    with temporary_settings(spark, LARGE_TABLE_CONF):
        master_df = master.build_master(tables)
        user_joins = re.findall(
            r"SortMergeJoin(\S*) \[user_id", get_executed_plan(master_df)
        )
    assert user_joins == ["(skew=true)"] * 2
    assert_rows(master_df, master.build_master(tables))


def test_raw_audit_scans_no_table_more_than_twice(spark, large):
    plan = get_executed_plan(JOBS["failed_raw_checks"](spark, large))
    assert [len(find_file_scans(plan, name)) for name in RAW_TABLES] == [2] * len(
        RAW_TABLES
    )


def test_master_clusters_each_user_into_at_most_two_files_per_category(
    spark, warehouse, large
):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        JOBS["etl_master_refresh"](spark, large, warehouse.root)
    [(file_count, max_files_per_user)] = duckdb.sql(
        f"""WITH master AS (SELECT *, filename FROM '{warehouse.root}/master/**/*.parquet'),
            ranges AS (
                SELECT filename, _bucket, min(user_id) AS low, max(user_id) AS high
                FROM master GROUP BY ALL
            )
            SELECT (SELECT count(*) FROM ranges), max(files) FROM (
                SELECT count(DISTINCT ranges.filename) AS files FROM master JOIN ranges
                ON user_id BETWEEN low AND high GROUP BY user_id, ranges._bucket
            )"""
    ).fetchall()
    assert file_count >= 16 and max_files_per_user <= 2


def test_recommendations_drop_items_array_before_explode(spark, large):
    users = table(spark, "user_id string, items array<string>", [("u", ["a", "b"])])
    schema = "source string, opportunity_code string, score double, rank int"
    plan = get_executed_plan(
        recommend(users, table(spark, schema, [("a", "c", 0.5, 1)]), 10)
    )
    [explode_node] = re.findall(r"Generate explode\(sequence.*", plan)
    assert "items" not in explode_node
