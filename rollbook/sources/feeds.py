"""Split change feeds into batches and filter out updates that were already applied.

Timestamps are unreliable for tracking progress because they can tie, jump or start at zero.
Instead, a *ledger* table records the IDs a job has applied and is committed with their changes.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from rollbook.operators.frames import cached, union_all
from rollbook.operators.joins import join_lookup, filter_by_batch_keys
from rollbook.sources.warehouse import Transaction, Snapshot


@dataclass(frozen=True)
class ArrivalBatch:
    """A batch of rows with ``after < column <= until``. Bounds are in epoch microseconds."""

    column: str
    after: int | None
    until: int

    def of(self, feed_df: DataFrame) -> DataFrame:
        """Filter a feed to this batch. Rows with a null timestamp belong to the first batch."""
        arrival_time = col(self.column)
        upper_bound = timestamp_micros(lit(self.until))
        if self.after is None:
            return feed_df.filter(arrival_time.isNull() | (arrival_time <= upper_bound))
        return feed_df.filter(
            (arrival_time > timestamp_micros(lit(self.after)))
            & (arrival_time <= upper_bound)
        )


def split_into_arrival_batches(
    feeds: Iterable[DataFrame], num_batches: int, timestamp_col: str = "received_at"
) -> list[ArrivalBatch]:
    """Split feeds into ``num_batches`` batches with similar numbers of distinct arrival times.

    Rows with the same timestamp stay together, so too few distinct timestamps yield fewer batches.
    """
    arrival_micros = zeroifnull(unix_micros(timestamp_col)).alias("arrival")
    timestamps_df = union_all(
        feed_df.select(arrival_micros) for feed_df in feeds
    ).distinct()
    fractions = [(index + 1) / num_batches for index in range(num_batches)]
    quantiles, max_arrival = timestamps_df.agg(
        percentile_approx("arrival", fractions, 100 * num_batches), F.max("arrival")
    ).first()
    if max_arrival is None:
        return []
    upper_bounds = [
        *sorted({bound for bound in quantiles[:-1] if bound < max_arrival}),
        max_arrival,
    ]
    return [
        ArrivalBatch(timestamp_col, start, end)
        for start, end in zip([None, *upper_bounds], upper_bounds)
    ]


def filter_unapplied_updates(
    snapshot: Snapshot, ledger: str, updates: DataFrame
) -> DataFrame:
    """Return the updates whose ID is not in the ledger.

    The ledger scan is limited to the updates' ID range, which skips nearly all of its files as
    long as IDs increase over time.
    """
    if not snapshot.has(ledger):
        return updates
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    applied_df = snapshot.read(ledger).filter(col("update_id").between(min_id, max_id))
    return join_lookup(
        updates,
        filter_by_batch_keys(applied_df, updates, "update_id"),
        "update_id",
        "left_anti",
    )


def note_applied(release: Transaction, ledger: str, updates: DataFrame) -> None:
    """Record the update IDs in the ledger."""
    release.log(ledger, updates.select("update_id"))


@contextmanager
def first_deliveries(
    release: Transaction, ledger: str, updates: DataFrame
) -> Iterator[DataFrame]:
    """Deduplicate the unapplied updates, record them in the ledger and yield them."""
    with cached(
        filter_unapplied_updates(release, ledger, updates).distinct()
    ) as new_updates_df:
        note_applied(release, ledger, new_updates_df)
        yield new_updates_df
