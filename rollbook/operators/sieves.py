"""Bloom filters that prune rows before an exact join or aggregation, without a shuffle.

A :class:`Sieve` is a Bloom filter stored as a DataFrame. Its size is bounded, so it can always be
broadcast. It has no false negatives, and its false positive rate grows with the number of keys.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from rollbook.operators.frames import ColumnNames, as_list

# Maximum number of 64-bit words in a Bloom filter, stored one per row.
WORDS = 2**20


def fingerprint(on: ColumnNames) -> Column:
    """Return a 64-bit key hash. Equal keys of the same types hash equally; collisions are rare."""
    return xxhash64(*as_list(on))


def _word(digest: Column) -> Column:
    return shiftrightunsigned(digest, 24) % WORDS


def _bits(digest: Column) -> Column:
    bit_positions = (
        shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12, 18)
    )
    one = lit(1).cast("bigint")
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )


def _build_bitmap_words(df: DataFrame, digest: Column) -> DataFrame:
    return df.groupBy(_word(digest).alias("_word")).agg(
        bit_or(_bits(digest)).alias("_bits")
    )


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over the key columns ``on``. Matching is null-safe."""

    on: ColumnNames
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, on: ColumnNames) -> "Sieve":
        """Build a Bloom filter of all keys in ``df``."""
        return cls(on, _build_bitmap_words(df, fingerprint(on)))

    @classmethod
    def of_repeats(cls, df: DataFrame, on: ColumnNames) -> "Sieve":
        """Build a Bloom filter of the duplicate keys in ``df``. Only key hashes are shuffled."""
        counts_df = df.groupBy(fingerprint(on).alias("digest")).count()
        return cls(
            on, _build_bitmap_words(counts_df.filter(col("count") > 1), col("digest"))
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        digest = fingerprint(self.on)
        all_bits_set = bitwise_not("_bits").bitwiseAND(_bits(digest)) == 0
        return df.join(
            broadcast(self.words), (col("_word") == _word(digest)) & all_bits_set, how
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return rows whose key might be in the filter, including false positives."""
        return self._joined(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of :meth:`suspects`: rows whose key is definitely absent."""
        return self._joined(df, "left_anti")

    def flagged(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column that is true for the rows matched by :meth:`suspects`."""
        return self._joined(df, "left").select(
            *df.columns, isnotnull("_word").alias(name)
        )
