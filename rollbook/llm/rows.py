"""Helpers for adding operator results to DataFrames with arbitrary schemas.

Operators add their results as columns, overwriting input columns of the same name. All other
columns pass through unchanged, because temporary column names are chosen to avoid collisions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    shiftrightunsigned,
    to_json,
    xxhash64,
)

from rollbook.llm.execution import text_or_empty
from rollbook.operators.frames import get_other_columns
from rollbook.operators.joins import join_lookup

MAX_ID = (1 << 63) - 1


def id_nulls_last(column: str = "doc_id") -> Column:
    """Cast an id to long, replacing nulls with ``MAX_ID`` so that they sort last."""
    return coalesce(col(column).cast("long"), lit(MAX_ID))


def document_keys() -> dict[str, Column]:
    """Return a composite key to identify and order documents, even with duplicate or null ids."""
    return {"doc": id_nulls_last(), "tie": xxhash64(text_or_empty())}


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / (1 << 52)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary name that is not a substring of any existing column name."""
    name = "_work_"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns."""
    name = unused_column_name(df)
    struct_df = df.withColumn(name, struct)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def join_results(
    df: DataFrame, keys: Mapping[str, Column], results: DataFrame
) -> DataFrame:
    """Add the non-key columns of ``results`` to ``df`` with a null-safe left join on ``keys``."""
    prefix = unused_column_name(df)
    keyed = df.withColumns({prefix + name: key for name, key in keys.items()})
    renamed = results.toDF(*(prefix + name for name in results.columns))
    joined = join_lookup(
        keyed, renamed, [prefix + name for name in keys], "left", match_nulls=True
    )
    result_columns = {
        name: col(prefix + name) for name in get_other_columns(results, list(keys))
    }
    return joined.withColumns(result_columns).drop(*renamed.columns)


def select_one_row_per_key(
    docs: DataFrame, keys: Mapping[str, Column], selected_keys: DataFrame
) -> DataFrame:
    """Return one full row for each key in ``selected_keys``. Keys must not be null.

    Ties are broken by a hash of the row content, so the result does not depend on row order.
    """
    rows = docs.select(*named(keys), F.struct("*").alias("row"))
    deduped = rows.groupBy(*keys).agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return deduped.join(selected_keys, list(keys), "left_semi").select("row.*")
