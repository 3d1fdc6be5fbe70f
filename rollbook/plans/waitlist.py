"""Assign waiting applications to cohorts with free seats, first come, first served.

A cohort may serve several opportunities, so their queues compete for seats. As in deferred
acceptance (Gale and Shapley, 1962), unmatched requests propose to cohorts in bulk, each cohort
tentatively accepts the earliest up to its capacity, and rejected requests retry in the next round.
A full cohort's cutoff only moves earlier, so a request past the cutoff of every eligible cohort
can never be matched. The algorithm avoids joining each request to all of its cohorts and sorting
a queue in a single task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    every,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.functions.logic import is_true
from rollbook.operators.frames import TableMap
from rollbook.operators.joins import join_lookup, filter_by_batch_keys
from rollbook.operators.ranking import with_preceding_sum
from rollbook.plans.cohorts import get_first_arrivals, sizes
from rollbook.plans.master import applications
from rollbook.schemas import APPLIED, WAITLISTED
from rollbook.sources.folders import materialize, materialize_all

REQUEST_COLUMNS = ["user_id", "opportunity_id", "requested_at"]


def _queue_order() -> Column:
    """Return the queue sort key: request time with nulls last, then the request key."""
    return struct(
        isnull("requested_at").alias("undated"), "requested_at", *REQUEST_COLUMNS[:2]
    )


def get_waiting_requests(tables: TableMap) -> DataFrame:
    """Return pairs of known users and opportunities whose enrollments all await a cohort."""
    is_waiting = isnull("cohort_code") & is_true(
        col("status").isin(APPLIED, WAITLISTED)
    )
    grouped = applications(tables["enrollments"]).groupBy(*REQUEST_COLUMNS[:2])
    requests_df = grouped.agg(
        F.min("apply_date").alias("requested_at"), every(is_waiting).alias("waits")
    )
    for table, join_key in (
        ("opportunities", "opportunity_id"),
        ("accounts", "user_id"),
    ):
        requests_df = join_lookup(
            requests_df.filter("waits"),
            tables[table].select(join_key),
            join_key,
            "left_semi",
        )
    return requests_df.select(*REQUEST_COLUMNS)


def get_available_cohorts(tables: TableMap, min_start_date: date) -> DataFrame:
    """Return each opportunity's cohorts with ``free`` seats that start on or after a given date."""
    start_dates_df = (
        tables["cohorts"].groupBy("cohort_code").agg(F.min("start_date").alias("start"))
    )
    upcoming_df = sizes(tables["cohorts"]).join(start_dates_df, "cohort_code")
    upcoming_df = materialize(upcoming_df.filter(col("start") >= min_start_date))
    assigned_df = materialize(
        filter_by_batch_keys(
            applications(tables["enrollments"]), upcoming_df, "cohort_code"
        )
    )
    occupancy_df = get_first_arrivals(assigned_df).groupBy("cohort_code").count()
    free_seats = (col("size") - zeroifnull("count")).alias("free")
    capacity_df = upcoming_df.join(occupancy_df, "cohort_code", "left").select(
        "cohort_code", free_seats
    )
    opportunity_cohorts_df = assigned_df.select(
        "opportunity_id", "cohort_code"
    ).distinct()
    return opportunity_cohorts_df.join(capacity_df.filter("free > 0"), "cohort_code")


def place(requests_df: DataFrame, offers_df: DataFrame) -> DataFrame:
    """Return every request with its assigned ``cohort_code``, or null if unmatched."""
    requests_df, offers_df = materialize_all(
        {"requests": requests_df, "offered": offers_df}
    ).values()
    accepted_df = requests_df.limit(0).withColumn(
        "cohort_code", lit(None).cast("string")
    )
    while True:
        cutoffs_df = materialize(_compute_seat_cutoffs(offers_df, accepted_df))
        waiting_df = materialize(
            _filter_eligible_requests(
                requests_df.join(accepted_df, REQUEST_COLUMNS[:2], "left_anti"),
                cutoffs_df,
            )
        )
        if waiting_df.isEmpty():
            return requests_df.join(
                accepted_df.drop("requested_at"), REQUEST_COLUMNS[:2], "left"
            )
        accepted_df = materialize(
            _accept_earliest_applicants(
                accepted_df.unionByName(_build_proposals(waiting_df, cutoffs_df)),
                offers_df,
            )
        )


def _add_queue_position(requests_df: DataFrame, partition_key: str) -> DataFrame:
    weighted_df = requests_df.withColumn("one", lit(1))
    return with_preceding_sum(
        weighted_df, partition_key, [_queue_order()], "one", "number"
    ).drop("one")


def _compute_seat_cutoffs(offers_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return each offer's ``seats`` open to proposals and the ``cutoff`` a request must precede.

    A cohort with spare capacity opens only its remaining seats. A full cohort reopens all offered
    seats, using the sort key of its last accepted request as the cutoff.
    """
    occupancy_df = accepted_df.groupBy("cohort_code").agg(
        count("*").alias("held"), F.max(_queue_order()).alias("last")
    )
    remaining_seats = col("free") - zeroifnull("held")
    return offers_df.join(occupancy_df, "cohort_code", "left").select(
        "opportunity_id",
        "cohort_code",
        when(remaining_seats > 0, remaining_seats)
        .otherwise(col("free"))
        .alias("seats"),
        struct((remaining_seats > 0).alias("has_room"), "last").alias("cutoff"),
    )


def _filter_eligible_requests(
    requests_df: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    max_cutoffs_df = cutoffs_df.groupBy("opportunity_id").agg(
        F.max("cutoff").alias("cutoff")
    )
    is_eligible = col("cutoff.has_room") | (_queue_order() < col("cutoff.last"))
    return join_lookup(
        requests_df, max_cutoffs_df, "opportunity_id", "left_semi", only_if=is_eligible
    )


def _build_proposals(waiting_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Distribute each queue across its cohorts' seats, least restrictive cutoff first."""
    queue_sizes_df = waiting_df.groupBy("opportunity_id").count()
    candidates_df = join_lookup(cutoffs_df, queue_sizes_df, "opportunity_id")
    cohort_order = [
        desc("cutoff"),
        xxhash64("opportunity_id", "cohort_code"),
        "cohort_code",
    ]
    offset = col("first")
    queue_size = col("count")
    positions = sequence(offset, least(offset + col("seats"), queue_size) - 1)
    seats_df = (
        with_preceding_sum(
            candidates_df, "opportunity_id", cohort_order, "seats", "first"
        )
        .filter(offset < queue_size)
        .select("opportunity_id", "cohort_code", explode(positions).alias("number"))
    )
    proposals_df = _add_queue_position(waiting_df, "opportunity_id").join(
        seats_df, ["opportunity_id", "number"]
    )
    return proposals_df.select(*REQUEST_COLUMNS, "cohort_code")


def _accept_earliest_applicants(
    applicants_df: DataFrame, offers_df: DataFrame
) -> DataFrame:
    capacity_df = offers_df.select("cohort_code", "free").distinct()
    within_capacity = col("number") < col("free")
    ranked_df = _add_queue_position(applicants_df, "cohort_code")
    return join_lookup(
        ranked_df, capacity_df, "cohort_code", "left_semi", only_if=within_capacity
    ).drop("number")
