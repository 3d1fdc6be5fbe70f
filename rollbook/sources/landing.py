"""Write incoming files to a landing directory and resolve their original names from their paths.

File names can have any length and contain any character, so each file is stored under a hash of
its name. The original names are kept in a lookup table in the same directory, hidden from readers.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    replace,
    sha2,
    url_decode,
)

from rollbook.operators.joins import join_lookup
from rollbook.session import run_concurrently, get_shuffle_partitions
from rollbook.sources.folders import Folder

_NAMES_FOLDER = "_names"
_DELIVERY_DIGEST_PATTERN = r"/delivery=([0-9a-f]{64})/[^/]*\z"


def land_files(files_df: DataFrame, path: str) -> None:
    """Write each ``file_text`` plus a newline as a file in a new directory, from the executors."""
    spark = files_df.sparkSession
    hashed_df = files_df.withColumn("delivery", sha2("file_name", 256))
    contents_df = hashed_df["delivery", "file_text"].repartition(
        get_shuffle_partitions(spark), "delivery"
    )
    run_concurrently(
        spark,
        partial(contents_df.write.partitionBy("delivery").text, f"{path}/files"),
        partial(
            hashed_df["delivery", "file_name"].write.parquet, f"{path}/{_NAMES_FOLDER}"
        ),
    )


def read_landed_file_names(
    spark: SparkSession, landing_dirs: Sequence[str]
) -> DataFrame:
    """Return the ``delivery`` hash and ``file_name`` of each file landed in ``landing_dirs``."""
    lookup_paths = [
        f"{path}/{_NAMES_FOLDER}/*"
        for path in landing_dirs
        if Folder(spark, path).has(_NAMES_FOLDER)
    ]
    return spark.read.schema("delivery string, file_name string").parquet(*lookup_paths)


def with_file_names(
    scan_df: DataFrame, names_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the original ``file_name``, falling back to the physical name, plus ``columns``."""
    selected_df = scan_df.select(
        regexp_extract("_metadata.file_path", _DELIVERY_DIGEST_PATTERN, 1).alias(
            "delivery"
        ),
        # Spark returns URI-encoded names; escape "+" so that it is not decoded as a space.
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "own_name"
        ),
        *columns,
    )
    file_name = coalesce("file_name", "own_name").alias("file_name")
    return join_lookup(selected_df, names_df, "delivery", "left").select(
        file_name, *selected_df.columns[2:]
    )
