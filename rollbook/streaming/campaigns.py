"""Monthly marketing totals, aggregated incrementally from incoming ad reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import DataStreamWriter

from rollbook.operators.duplicates import deduplicate
from rollbook.operators.frames import cached
from rollbook.operators.joins import join_lookup, filter_by_batch_keys
from rollbook.operators.linking import hash_text
from rollbook.plans.cleaning import clean_campaigns
from rollbook.plans.marketing import campaign_totals
from rollbook.schemas import CAMPAIGNS
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import (
    malformed_records,
    parse_records,
    get_valid_records,
    split_lines,
)
from rollbook.sources.warehouse import Transaction, Warehouse
from rollbook.streaming.replay import replay
from rollbook.streaming.sinks import (
    merge_totals,
    create_tables_if_missing,
    get_ledger_table_name,
    build_batch_writer,
)

TOTALS_TABLE = "campaign_totals"
QUARANTINE_TABLE = "campaign_totals_quarantine"
KEY_SCHEMA = {
    "ad_account_name": "string",
    "result_type": "string",
    "report_month": "date",
}
TABLE_SCHEMAS = {
    TOTALS_TABLE: {
        **KEY_SCHEMA,
        "campaign_rows": "bigint",
        "spend": "decimal(28,6)",
        "results": "bigint",
    },
    QUARANTINE_TABLE: {"file_name": "string", "record": "string"},
    get_ledger_table_name(TOTALS_TABLE): {"digest": "binary"},
}


def add_campaign_files(release: Transaction, files: DataFrame) -> None:
    """Add the cleaned records of new files to the totals and quarantine malformed records."""
    with cached(parse_records(split_lines(files), CAMPAIGNS)) as records_df:
        deltas_df = (
            clean_campaigns(get_valid_records(records_df))
            .withColumn("report_month", trunc("reporting_starts", "month"))
            .groupBy(*KEY_SCHEMA)
            .agg(*campaign_totals())
        )
        run_concurrently(
            release.spark,
            partial(
                release.replace,
                TOTALS_TABLE,
                merge_totals(release.read(TOTALS_TABLE), deltas_df, list(KEY_SCHEMA)),
            ),
            partial(release.log, QUARANTINE_TABLE, malformed_records(records_df)),
        )


def campaign_writer(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that maintains ``campaign_totals``, deduplicating files by content hash.

    A file can be redelivered at any time, so each file's 32-byte digest is retained indefinitely.
    """
    create_tables_if_missing(warehouse, TABLE_SCHEMAS)

    def process_batch(release: Transaction, batch_df: DataFrame) -> None:
        seen_digests_df = filter_by_batch_keys(
            release.read(get_ledger_table_name(TOTALS_TABLE)), batch_df, "digest"
        )
        with cached(
            join_lookup(
                deduplicate(batch_df, "digest"), seen_digests_df, "digest", "left_anti"
            )
        ) as new_files_df:
            release.log(
                get_ledger_table_name(TOTALS_TABLE), new_files_df.select("digest")
            )
            add_campaign_files(release, new_files_df.drop("digest"))

    hashed_files_df = files.withColumn("digest", hash_text("file_text"))
    return build_batch_writer(hashed_files_df, warehouse, TOTALS_TABLE, process_batch)


def stream_campaign_exports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Update monthly marketing totals as ad reports land, skipping duplicate files."""
    warehouse = Warehouse(spark, warehouse_dir)
    writer_factory = partial(campaign_writer, warehouse=warehouse)
    replay(
        warehouse,
        TOTALS_TABLE,
        data_dir,
        ["campaign_exports"],
        writer_factory,
        num_batches,
    )
    return warehouse.read(TOTALS_TABLE)
