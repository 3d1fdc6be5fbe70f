"""Join the five cleaned tables into the master: one row per user, opportunity and cohort.

The *extract* is the plain join, in which duplicate rows fan out. The *master* is the extract with
exact duplicates removed, excluding keys that contain a null or have conflicting rows.

Duplicates and conflicts are handled in each narrow table before the join. This avoids both
shuffling all 22 columns, including the long question texts, and fan-out from duplicates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from rollbook.functions.dates import read_instant
from rollbook.functions.identifiers import canonical_uuid, is_well_formed_uuid, user_key
from rollbook.functions.logic import any_null
from rollbook.operators.cleaning import iso_to_timestamp
from rollbook.operators.duplicates import (
    count_identical_rows,
    duplicate_composite_keys,
    duplicate_keys,
    deduplicate_consistent_keys,
)
from rollbook.operators.frames import TableMap
from rollbook.operators.joins import (
    can_broadcast,
    join_lookup,
    filter_by_batch_keys,
    bloom_filter_by_batch_keys,
)
from rollbook.operators.sieves import Sieve
from rollbook.schemas import MASTER_COLUMNS, MASTER_KEY
from rollbook.sources.folders import materialize, materialize_all
from rollbook.sources.layout import TableLayout

PROFILE_COLUMNS = ("country", "degree", "institution", "major")
OPPORTUNITY_COLUMNS = (
    "opportunity_code",
    "opportunity_name",
    "category",
    "tracking_questions",
)
SCHEDULE_COLUMNS = ("start_date", "end_date", "size")

# Opportunity text columns that account for most of a master row's size.
LONG_TEXT_COLUMNS = ("opportunity_name", "tracking_questions")

DuplicateKeyFilters = Mapping[str, Sieve]

# Parent tables that grow with the platform, and the keys that applications join them on.
_PARENT_KEYS = {"accounts": "user_id", "learners": "user_id", "cohorts": "cohort_code"}


def applications(
    enrollments: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Rename enrollment columns to match their contents and parse ``apply_date`` as a timestamp."""
    return enrollments.select(
        user_key("enrollment_id").alias("user_id"),
        col("learner_id").alias("opportunity_id"),
        col("assigned_cohort").alias("cohort_code"),
        read_instant(col("apply_date")).alias("apply_date"),
        "status",
        *keep,
    )


def _join_opportunity_codes(tables: TableMap) -> DataFrame:
    """Join applications to known opportunities to add the code used in the master key.

    Opportunities that differ only by ID produce the same master row, so they are mapped to one ID.
    """
    canonical_id = F.min("opportunity_id").over(
        Window.partitionBy(*OPPORTUNITY_COLUMNS)
    )
    codes = tables["opportunities"].select(
        "opportunity_id", "opportunity_code", canonical_id.alias("first_twin")
    )
    joined = join_lookup(applications(tables["enrollments"]), codes, "opportunity_id")
    return joined.drop("opportunity_id").withColumnRenamed(
        "first_twin", "opportunity_id"
    )


def _join_parents(
    df: DataFrame, tables: TableMap, profiles: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Join applications to their four parent tables, from narrowest to widest."""
    accounts = iso_to_timestamp(
        tables["accounts"].withColumnRenamed("user_create_date", "user_created_date"),
        ["user_created_date", "user_last_modified_date"],
        on_error="null",
    )
    return (
        df.drop("opportunity_code")
        .transform(join_lookup, schedules, "cohort_code")
        .transform(join_lookup, accounts, "user_id")
        .transform(join_lookup, profiles, "user_id")
        .transform(join_lookup, tables["opportunities"], "opportunity_id")
    )


def _multiply_copy_counts(
    df: DataFrame, columns: Sequence[str] = MASTER_COLUMNS
) -> DataFrame:
    copies = col("copies") * col("profile_copies") * col("schedule_copies")
    return df.select(*columns, copies.alias("copies"))


def _join_parents_with_counts(
    df: DataFrame, tables: TableMap, columns: Sequence[str]
) -> DataFrame:
    def count_parent_rows(
        table: str, key: str, available_cols: Sequence[str], count_col: str
    ) -> DataFrame:
        selected_cols = [column for column in available_cols if column in columns]
        return count_identical_rows(
            tables[table].select(key, *selected_cols), count_col
        )

    profiles = count_parent_rows(
        "learners", "user_id", PROFILE_COLUMNS, "profile_copies"
    )
    schedules = count_parent_rows(
        "cohorts", "cohort_code", SCHEDULE_COLUMNS, "schedule_copies"
    )
    return _multiply_copy_counts(
        _join_parents(df, tables, profiles, schedules), columns
    )


def build_extract(tables: TableMap) -> DataFrame:
    """Join each enrollment to every matching account, profile, opportunity and cohort."""
    profiles = tables["learners"].select("user_id", *PROFILE_COLUMNS)
    schedules = tables["cohorts"].select("cohort_code", *SCHEDULE_COLUMNS)
    df = _join_parents(applications(tables["enrollments"]), tables, profiles, schedules)
    return df.select(*MASTER_COLUMNS)


def build_weighted_extract(tables: TableMap, columns: Sequence[str]) -> DataFrame:
    """Build a projection of the extract for counting, with each row weighted by ``copies``."""
    df = applications(tables["enrollments"]).withColumn("copies", lit(1))
    return _join_parents_with_counts(df, tables, columns)


def build_distinct_extract(tables: TableMap) -> DataFrame:
    """Return the extract's distinct rows with their occurrence counts in ``copies``."""
    return _join_parents_with_counts(
        count_identical_rows(_join_opportunity_codes(tables)), tables, MASTER_COLUMNS
    )


def build_duplicate_key_filters(tables: TableMap) -> DuplicateKeyFilters:
    """Build and materialize duplicate-key filters for applications, profiles and schedules.

    This costs one extra scan of each table, but lets non-matching rows skip conflict detection.
    """
    key_filters = {
        "applications": Sieve.of_repeats(_join_opportunity_codes(tables), MASTER_KEY),
        "profiles": Sieve.of_repeats(tables["learners"], "user_id"),
        "schedules": Sieve.of_repeats(tables["cohorts"], "cohort_code"),
    }
    materialized = materialize_all(
        {name: key_filter.words for name, key_filter in key_filters.items()}
    )
    return {
        name: Sieve(key_filter.on, materialized[name])
        for name, key_filter in key_filters.items()
    }


def build_master_with_counts(
    tables: TableMap,
    duplicate_filters: DuplicateKeyFilters | None = None,
    columns: Sequence[str] = MASTER_COLUMNS,
) -> DataFrame:
    """Build the master, with each row's occurrence count in the extract as ``copies``.

    Without ``duplicate_filters``, this is one lazy plan that scans each table once. With them, it
    trades extra reads for less shuffling: only duplicate keys go through deduplication, and
    schedules are broadcast if small enough.
    """
    duplicate_filters = duplicate_filters or {}
    keyed_applications = _join_opportunity_codes(tables).filter(
        isnotnull("opportunity_code")
    )
    profiles = tables["learners"].select("user_id", *PROFILE_COLUMNS)
    schedules = tables["cohorts"].select("cohort_code", *SCHEDULE_COLUMNS)
    if duplicate_filters and can_broadcast(schedules):
        schedules = broadcast(schedules)
    df = _join_parents(
        deduplicate_consistent_keys(
            keyed_applications,
            MASTER_KEY,
            "copies",
            duplicate_filters.get("applications"),
        ),
        tables,
        deduplicate_consistent_keys(
            profiles, "user_id", "profile_copies", duplicate_filters.get("profiles")
        ),
        deduplicate_consistent_keys(schedules, "cohort_code", "schedule_copies"),
    )
    return _multiply_copy_counts(df, columns)


def build_master(
    tables: TableMap, duplicate_filters: DuplicateKeyFilters | None = None
) -> DataFrame:
    """Build the master from the cleaned tables.

    Pass the result of :func:`build_duplicate_key_filters` to reduce shuffling.
    """
    return build_master_with_counts(tables, duplicate_filters).drop("copies")


def build_partitioned_master(
    tables: TableMap, duplicate_filters: DuplicateKeyFilters, layout: TableLayout
) -> DataFrame:
    """Return the output of :func:`build_master_with_counts`, range-partitioned for writing.

    If opportunities can be broadcast, their columns are joined after the last shuffle. That shuffle
    co-locates each user's rows, so repeated account and profile values compress to one copy.
    """
    if not can_broadcast(tables["opportunities"]):
        return layout.ranged(build_master_with_counts(tables, duplicate_filters))
    narrow_cols = [
        column for column in MASTER_COLUMNS if column not in OPPORTUNITY_COLUMNS
    ]
    tables = {**tables, "opportunities": broadcast(tables["opportunities"])}
    df = build_master_with_counts(
        tables, duplicate_filters, [*narrow_cols, "opportunity_id"]
    )
    user_layout = TableLayout(sort=("user_id", "opportunity_id", "cohort_code"))
    df = user_layout.ranged(df, tables["enrollments"].count())
    joined = join_lookup(df, tables["opportunities"], "opportunity_id")
    return joined.select(*MASTER_COLUMNS, "copies")


def rejected_rows(
    tables: TableMap, duplicate_filters: DuplicateKeyFilters | None = None
) -> DataFrame:
    """Return the distinct extract rows excluded from the master, with ``copies`` and ``reason``.

    A key can only conflict if it is duplicated in applications, or if its user or cohort has
    conflicting records. Key counts identify these few candidates, and only their rows are compared.
    """
    duplicate_filters = duplicate_filters or build_duplicate_key_filters(tables)
    df = _join_opportunity_codes(tables)
    for name, key_filter in duplicate_filters.items():
        df = key_filter.flagged(df, name)
    df = df.filter(isnull("opportunity_code") | greatest(*duplicate_filters)).drop(
        *duplicate_filters
    )
    profiles = duplicate_filters["profiles"].suspects(tables["learners"])
    profiles = profiles.select("user_id", *PROFILE_COLUMNS).distinct()
    schedules = tables["cohorts"].select("cohort_code", *SCHEDULE_COLUMNS).distinct()
    duplicate_counts = {
        "profiles": duplicate_keys(profiles, "user_id"),
        "schedules": duplicate_keys(schedules, "cohort_code"),
        "applications": duplicate_composite_keys(df, MASTER_KEY),
    }
    for name, counts in materialize_all(duplicate_counts).items():
        key = counts.columns[:-1]
        df = join_lookup(df, counts.toDF(*key, name), key, "left")
    is_invalid = (
        isnull("opportunity_code") | coalesce("profiles", "schedules").isNotNull()
    )
    candidates = materialize(
        count_identical_rows(df.filter(is_invalid | isnotnull("applications")))
    )

    conflicting_keys = duplicate_composite_keys(candidates, MASTER_KEY)
    checked = join_lookup(candidates, conflicting_keys, MASTER_KEY, "left")
    rejected = checked.filter(is_invalid | isnotnull("duplicate_count"))
    parents = {
        name: Sieve.of(candidates, key).suspects(tables[name])
        for name, key in _PARENT_KEYS.items()
    }
    joined = _join_parents_with_counts(rejected, {**tables, **parents}, MASTER_COLUMNS)
    reason = when(any_null(MASTER_KEY), "null_key").otherwise("conflicting_key")
    return joined.withColumn("reason", reason)


def get_referenced_cohorts(tables: TableMap, enrollments: DataFrame) -> DataFrame:
    """Return the cleaned cohorts referenced by ``enrollments``."""
    cohort_keys = enrollments.select(col("assigned_cohort").alias("cohort_code"))
    return filter_by_batch_keys(tables["cohorts"], cohort_keys, "cohort_code")


def filter_tables_by_users(tables: TableMap, users: DataFrame) -> dict[str, DataFrame]:
    """Filter cleaned accounts, learners and enrollments to the given ``user_id`` values.

    Learners and enrollments are filtered approximately. Their few false positives are dropped
    when they are joined to accounts.
    """
    enrollments = tables["enrollments"].withColumn("user_id", user_key("enrollment_id"))
    user_tables = {
        "accounts": tables["accounts"],
        "learners": tables["learners"],
        "enrollments": enrollments,
    }
    user_filter = Sieve.of(users, "user_id")
    filtered = {name: user_filter.suspects(df) for name, df in user_tables.items()}
    filtered["enrollments"] = filtered["enrollments"].drop("user_id")
    return {
        **filtered,
        "accounts": join_lookup(filtered["accounts"], users, "user_id", "left_semi"),
    }


def check_uuid_normalization(master: DataFrame) -> DataFrame:
    """Add ``user_uuid``, ``well_formed`` and the ``outcome`` of converting each user ID to a UUID.

    Two IDs can normalize to the same UUID, so keys that were unique as strings can collide.
    """
    key = ["user_uuid", *MASTER_KEY[1:]]
    converted = master.withColumns(
        {
            "user_uuid": canonical_uuid(col("user_id")),
            "well_formed": is_well_formed_uuid(col("user_id")),
        }
    )
    keys = converted.select(*key)
    candidates = Sieve.of_repeats(keys, key).suspects(keys).dropna(subset="user_uuid")
    collisions = materialize(duplicate_composite_keys(candidates, key))
    outcome = (
        when(isnull("user_uuid"), "not_a_uuid")
        .when(isnotnull("duplicate_count"), "key_collision")
        .otherwise("loaded")
    )
    if can_broadcast(collisions):
        checked = join_lookup(converted, broadcast(collisions), key, "left")
    else:
        collision_filter = Sieve.of(collisions, key)
        checked = join_lookup(
            collision_filter.suspects(converted), collisions, key, "left"
        )
        checked = checked.unionByName(
            collision_filter.others(converted), allowMissingColumns=True
        )
    return checked.withColumn("outcome", outcome).drop("duplicate_count")


def repartition_master_rows(
    df: DataFrame, master: DataFrame, layout: TableLayout
) -> DataFrame:
    """Repartition rows of a stored master.

    If the long texts can be broadcast, a surrogate key replaces them during the shuffle.
    """
    text_lookup = (
        master.select(*LONG_TEXT_COLUMNS)
        .distinct()
        .withColumn("_texts", monotonically_increasing_id())
    )
    text_lookup = materialize(text_lookup)
    if not can_broadcast(text_lookup):
        return layout.ranged(df)
    encoded = join_lookup(
        df, broadcast(text_lookup), LONG_TEXT_COLUMNS, match_nulls=True
    ).drop(*LONG_TEXT_COLUMNS)
    partitioned = layout.ranged(encoded, master.count())
    return join_lookup(partitioned, broadcast(text_lookup), "_texts").select(
        *df.columns
    )


def check_append_batch(batch: DataFrame, master: DataFrame) -> DataFrame:
    """Return ``batch_rows`` and the append ``outcome`` per key in a batch of distinct master rows."""
    key_counts = count_identical_rows(batch.select(*MASTER_KEY), "batch_rows")
    existing = bloom_filter_by_batch_keys(master, batch, MASTER_KEY)
    existing = existing.select(*MASTER_KEY, lit(True).alias("loaded"))
    outcome = (
        when(any_null(MASTER_KEY), "null_key")
        .when(col("loaded"), "already_loaded")
        .when(col("batch_rows") > 1, "conflict")
        .otherwise("appended")
    )
    checked = key_counts.join(existing, list(MASTER_KEY), "left")
    return checked.select(*MASTER_KEY, "batch_rows", outcome.alias("outcome"))


def build_master_for_diff(tables: TableMap) -> DataFrame:
    """Build the master with each long text replaced by the minimum opportunity ID that has it.

    For masters built from the same opportunities table, the IDs differ exactly where the texts do.
    """
    text_ids = {
        column: F.min("opportunity_id").over(Window.partitionBy(column))
        for column in LONG_TEXT_COLUMNS
    }
    encoded_tables = {
        **tables,
        "opportunities": materialize(tables["opportunities"].withColumns(text_ids)),
    }
    return build_master(encoded_tables, build_duplicate_key_filters(encoded_tables))


def diff_masters(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed between two masters, with the changed columns."""
    value_cols = [column for column in MASTER_COLUMNS if column not in MASTER_KEY]
    old, new = col("old"), col("new")
    joined = before.select(*MASTER_KEY, struct(*value_cols).alias("old")).join(
        after.select(*MASTER_KEY, struct(*value_cols).alias("new")),
        list(MASTER_KEY),
        "full",
    )
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = (
        when(~old[column].eqNullSafe(new[column]), column) for column in value_cols
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *MASTER_KEY,
        change_kind.alias("change_kind"),
        when(change_kind == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        old["status"].alias("old_status"),
        new["status"].alias("new_status"),
    )
