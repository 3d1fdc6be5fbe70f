"""Table operations that each commit their own transaction. Returned tables are read from storage."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rollbook.operators.checks import enforce_key
from rollbook.operators.cleaning import delete_where
from rollbook.operators.columns import require_columns
from rollbook.schemas import get_column_types
from rollbook.sources.layout import TableLayout
from rollbook.sources.warehouse import Warehouse

LOOKUP_BUCKETS = 16


def create_table(
    warehouse: Warehouse,
    table_name: str,
    schema: StructType,
    layout: TableLayout = TableLayout(),
) -> DataFrame:
    """Create an empty table with the given schema if it does not exist."""
    with warehouse.release() as release:
        release.create(table_name, get_column_types(schema), layout)
    return release.read(table_name)


def clone_schema(df: DataFrame, warehouse: Warehouse, table_name: str) -> DataFrame:
    """Create an empty table with the schema of ``df`` if it does not exist."""
    return create_table(warehouse, table_name, df.schema)


def append_by_position(
    df: DataFrame, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Append all rows to an existing table, matching columns by position."""
    with warehouse.release() as release:
        release.append(table_name, df.toDF(*release.read(table_name).columns))
    return release.read(table_name)


def append_by_name(
    df: DataFrame, warehouse: Warehouse, table_name: str, key: Sequence[str] = ()
) -> DataFrame:
    """Append rows to an existing table by column name, cast to its types; missing columns are null.

    If ``key`` is given, the append commits only if the key is non-null and unique across existing
    and new rows.
    """
    with warehouse.release() as release:
        existing_df = release.read(table_name)
        require_columns(existing_df, df.columns)
        aligned_cols = (
            (col(name) if name in df.columns else lit(None)).cast(dtype).alias(name)
            for name, dtype in existing_df.dtypes
        )
        release.append(table_name, df.select(*aligned_cols))
        if key:
            enforce_key(release.read(table_name), key, table_name)
    return release.read(table_name)


def full_refresh(
    df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    key: Sequence[str] = (),
    layout: TableLayout = TableLayout(),
) -> DataFrame:
    """Overwrite the table. If ``key`` is given, commit only if it is non-null and unique."""
    with warehouse.release() as release:
        written_df = release.replace(table_name, df, layout)
        return enforce_key(written_df, key, table_name) if key else written_df


def write_for_lookup(
    df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    partition: str,
    sort: Sequence[str] = (),
    bloom: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table with a layout that lets equality lookups on the given columns skip data."""
    layout = TableLayout(partition, LOOKUP_BUCKETS, sort, bloom)
    return full_refresh(layout.ranged(df), warehouse, table_name, layout=layout)


def migrate(
    warehouse: Warehouse,
    table_name: str,
    migration_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite a table with a named schema migration, unless it has already been applied."""
    marker_key = f"{table_name}_migrations"
    with warehouse.release() as release:
        applied_migrations = release.marks.get(marker_key, [])
        if migration_name not in applied_migrations:
            release.replace(
                table_name,
                transform(release.read(table_name)),
                release.tables[table_name].layout,
            )
            release.marks[marker_key] = [*applied_migrations, migration_name]
    return release.read(table_name)


def delete_rows(warehouse: Warehouse, table_name: str, predicate: Column) -> int:
    """Delete rows where ``predicate`` is true, record the count in ``marks`` and return it."""
    with warehouse.release() as release:
        existing_df = release.read(table_name)
        deleted_count = existing_df.filter(predicate).count()
        if deleted_count:
            release.replace(
                table_name,
                delete_where(existing_df, predicate),
                release.tables[table_name].layout,
            )
        release.marks[f"{table_name}_deleted_rows"] = deleted_count
    return deleted_count
