"""Buffer enrollment changes until their late-arriving account is received.

A stream-stream join would have to evict unmatched changes eventually. Pending changes are stored
in a table instead, where they are retained indefinitely and can be queried.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from rollbook.functions.identifiers import user_key
from rollbook.functions.text import is_blank
from rollbook.operators.joins import join_lookup, filter_by_batch_keys
from rollbook.sources.folders import materialize
from rollbook.sources.raw import read_table
from rollbook.sources.warehouse import Transaction, Warehouse
from rollbook.streaming.replay import replay
from rollbook.streaming.sinks import create_tables_if_missing, build_batch_writer

MATCHES_TABLE = "late_account_matches"
ARRIVALS_TABLE = "late_account_arrivals"
CHANGE_SCHEMA = {"update_id": "bigint", "user_id": "string", "received_at": "timestamp"}
TABLE_SCHEMAS = {
    MATCHES_TABLE: {
        **CHANGE_SCHEMA,
        "account_received_at": "timestamp",
        "outcome": "string",
    },
    ARRIVALS_TABLE: {"user_id": "string", "account_received_at": "timestamp"},
}


def match_accounts(release: Transaction, events_df: DataFrame) -> None:
    """Upsert match outcomes for new changes, and for stored changes whose account just arrived.

    ``events_df`` follows ``CHANGE_SCHEMA``; a row with a null ``update_id`` is an account arrival.
    A redelivered change only overwrites its own row.
    """

    def get_earliest_arrivals(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.min(timestamp_col).alias("account_received_at")
        )

    new_arrivals_df = release.log(
        ARRIVALS_TABLE,
        get_earliest_arrivals(events_df.filter(isnull("update_id")), "received_at"),
    )
    stored_changes_df = filter_by_batch_keys(
        release.read(MATCHES_TABLE), new_arrivals_df, "user_id"
    )
    changes_df = (
        stored_changes_df.select(*CHANGE_SCHEMA)
        .unionByName(events_df.filter(isnotnull("update_id")))
        .distinct()
    )
    arrivals_df = get_earliest_arrivals(
        filter_by_batch_keys(release.read(ARRIVALS_TABLE), events_df, "user_id"),
        "account_received_at",
    )
    outcome = (
        when(isnull("account_received_at"), "waiting")
        .when(col("account_received_at") <= col("received_at"), "ready")
        .otherwise("released")
    )
    matches_df = join_lookup(changes_df, arrivals_df, "user_id", "left").withColumn(
        "outcome", outcome
    )
    release.upsert(MATCHES_TABLE, matches_df, ["update_id"])


def matching_writer(
    enrollment_updates: DataFrame,
    account_updates: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Build a writer that maintains ``late_account_matches`` for users missing from ``accounts``."""
    create_tables_if_missing(warehouse, TABLE_SCHEMAS)
    user_id = user_key("enrollment_id")
    changes_df = enrollment_updates.filter(~is_blank(user_id))
    events_df = changes_df.select(
        "update_id", user_id.alias("user_id"), "received_at"
    ).unionByName(
        account_updates.select("user_id", "received_at"), allowMissingColumns=True
    )

    def process_batch(release: Transaction, batch_df: DataFrame) -> None:
        known_users_df = filter_by_batch_keys(
            accounts.select("user_id"), batch_df, "user_id"
        )
        match_accounts(
            release,
            materialize(join_lookup(batch_df, known_users_df, "user_id", "left_anti")),
        )

    return build_batch_writer(events_df, warehouse, MATCHES_TABLE, process_batch)


def stream_late_account_matching(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Match enrollment changes of unknown users to their accounts, with no limit on lateness."""
    warehouse = Warehouse(spark, warehouse_dir)
    accounts = read_table(spark, data_dir, "accounts")
    writer_factory = partial(matching_writer, accounts=accounts, warehouse=warehouse)
    replay(
        warehouse,
        MATCHES_TABLE,
        data_dir,
        ["enrollment_updates", "account_updates"],
        writer_factory,
        num_batches,
    )
    return warehouse.read(MATCHES_TABLE)
