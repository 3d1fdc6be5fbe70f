"""Physical Parquet layout of a stored table, used for data skipping in place of indexes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

# String IDs and timestamps compress poorly with Snappy, which has no entropy coding.
COMPRESSION = "zstd"

BUCKET_COLUMN = "_bucket"

# Approximate number of wide rows that one task can sort in memory.
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class TableLayout:
    """Partitioning, sort order and Bloom filter settings that let equality filters skip data.

    Attributes:
        partition: Column to partition the files by.
        buckets: Hash ``partition`` into this many buckets instead of partitioning by value. Useful
            for free text: the partition count stays bounded, and nulls, empty strings and values
            that differ only in case stay distinct.
        sort: Sort order within each file, and across files if :meth:`ranged` is applied first. A
            filter on the first sort column can then skip whole files using min/max statistics.
        bloom: High-cardinality columns that get a Bloom filter in each row group.
    """

    partition: str | None = None
    buckets: int | None = None
    sort: Sequence[str] = ()
    bloom: Sequence[str] = ()

    def _bucket(self, value: Column) -> Column:
        return pmod(F.hash(value.cast("string")), lit(self.buckets))

    def ranged(self, df: DataFrame, estimated_rows: int = 0) -> DataFrame:
        """Range-partition ``df`` for evenly sized files, or rebalance it if there is no sort order.

        Spark sizes tasks by shuffle bytes, so pass ``estimated_rows`` if the rows will be widened
        afterwards.
        """
        range_cols = [col(column) for column in self.sort]
        if self.partition:
            partition_col = col(self.partition)
            range_cols.insert(
                0, self._bucket(partition_col) if self.buckets else partition_col
            )
        num_partitions = estimated_rows // ROWS_PER_TASK + 1
        if (
            self.sort
            and num_partitions > df.sparkSession.sparkContext.defaultParallelism
        ):
            return df.repartitionByRange(num_partitions, *range_cols)
        return df.repartitionByRange(*range_cols) if self.sort else df.hint("rebalance")

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder, sorting only within partitions to avoid a shuffle."""
        partition_cols = [self.partition] if self.partition else []
        if self.buckets:
            df = df.withColumn(BUCKET_COLUMN, self._bucket(col(self.partition)))
            partition_cols = [BUCKET_COLUMN]
        if self.sort:
            df = df.sortWithinPartitions(*partition_cols, *self.sort)
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true" for column in self.bloom
        }
        if self.bloom:
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
        options["compression"] = COMPRESSION
        df.write.options(**options).parquet(path, partitionBy=partition_cols or None)

    def equals(self, column: str, value: object) -> Column:
        """Build a ``column = value`` predicate that also prunes hash buckets where possible."""
        predicate = col(column) == lit(value)
        if self.buckets and column == self.partition:
            return predicate & (col(BUCKET_COLUMN) == self._bucket(lit(value)))
        return predicate
