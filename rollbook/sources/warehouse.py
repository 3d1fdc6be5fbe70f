"""Atomic commits across Parquet tables.

Overwriting a Parquet folder is not atomic, so a job writes new folders and then commits a release:
a small, numbered manifest that lists the folders of every table. Readers use the latest manifest.
A job that fails or is stopped before committing leaves no visible changes and is safe to rerun.

    with warehouse.release() as release:
        release.replace("master", df)
        enforce_key(release.read("master"), key)
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, isnull, lit

from rollbook.operators.columns import SchemaChangeError
from rollbook.operators.joins import join_lookup
from rollbook.operators.sieves import Sieve
from rollbook.sources.folders import Folder, new_temp_path
from rollbook.sources.layout import BUCKET_COLUMN, TableLayout

log = logging.getLogger(__name__)

# Each upsert or log append writes a new folder; reaching this many triggers compaction.
MAX_UPSERTS = 16

# Below this total size, Spark can broadcast the upserted keys, so no Sieve pre-filter is needed.
SMALL_UPSERT_BYTES = 2**20

_PART_COLUMN = "_part"
_TOMBSTONE_COLUMN = "_removed"

# A rename can overwrite its target on a local filesystem, so serialize commits across threads.
_COMMIT_LOCK = Lock()


class ConcurrentModificationError(RuntimeError):
    """Raised when a commit is rejected because another job changed the same table or marker."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and data folders, oldest first. ``upserts`` replace earlier rows by ``key``."""

    columns: Mapping[str, str]
    layout: TableLayout = TableLayout()
    folders: Sequence[str] = ()
    upserts: Sequence[str] = ()
    key: Sequence[str] = ()

    def only(self, folders: Sequence[str]) -> "StoredTable":
        """Return a copy of the table metadata restricted to ``folders``."""
        return replace(
            self, folders=folders, upserts=[f for f in self.upserts if f in folders]
        )


class Snapshot:
    """The tables as of one release, and the markers (``marks``) that jobs use to track progress."""

    def __init__(
        self,
        warehouse: "Warehouse",
        number: int,
        tables: Mapping[str, StoredTable],
        marks: Mapping,
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.tables = dict(tables)
        self.marks = dict(marks)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read the table. Later releases do not affect the returned DataFrame."""
        return self._rows(name, lit(True))

    def lookup(self, name: str, column: str, value: object) -> DataFrame:
        """Read the rows where ``column = value``, skipping data where the table's layout allows."""
        return self._rows(name, self._table(name).layout.equals(column, value))

    def _table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise LookupError(f"{self.warehouse.root} has no table {name!r}")
        return self.tables[name]

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        columns = {
            **self._table(name).columns,
            _TOMBSTONE_COLUMN: "boolean",
            _PART_COLUMN: "string",
            BUCKET_COLUMN: "int",
        }
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in columns.items())
        if not folders:
            return self.spark.range(0).select(
                inline(array().cast(f"array<struct<{schema}>>"))
            )
        base_path = f"{self.warehouse.root}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders))

    def _rows(self, name: str, predicate: Column) -> DataFrame:
        table = self._table(name)
        df = self._scan(name, table.folders).filter(predicate)
        if table.upserts:
            df = self._unreplaced(name, df.filter(isnull(_TOMBSTONE_COLUMN)))
        return df.select(*table.columns)

    def _unreplaced(self, name: str, scanned_df: DataFrame) -> DataFrame:
        """Drop rows superseded by a later upsert of the same key (merge-on-read).

        A ``Sieve`` pre-filter lets most rows bypass the anti join. Joining only the keys of the
        remaining candidates identifies the few false positives, and a second ``Sieve`` retrieves
        those rows. This avoids a full-width shuffle of either the current or the superseded rows.
        """
        table = self._table(name)
        table_dir = Folder(self.spark, f"{self.warehouse.root}/{name}")
        upserts_df = self._scan(name, table.upserts)
        latest_parts_df = upserts_df.groupBy(*table.key).agg(
            F.max(_PART_COLUMN).alias("_newest")
        )

        def drop_superseded(df: DataFrame) -> DataFrame:
            is_superseded = col(_PART_COLUMN) < col("_newest")
            return join_lookup(
                df,
                latest_parts_df,
                table.key,
                "left_anti",
                match_nulls=True,
                only_if=is_superseded,
            )

        if sum(map(table_dir.size, table.upserts)) < SMALL_UPSERT_BYTES:
            return drop_superseded(scanned_df)
        version_key = [*table.key, _PART_COLUMN]
        part_ids = lit(
            [folder.removeprefix(f"{_PART_COLUMN}=") for folder in table.folders]
        )
        earlier_part = explode(
            F.filter(part_ids, lambda part: part < col(_PART_COLUMN))
        )
        superseded_filter = Sieve.of(
            upserts_df.select(*table.key, earlier_part.alias(_PART_COLUMN)), version_key
        )
        candidates_df = superseded_filter.suspects(scanned_df)
        false_positive_filter = Sieve.of(
            drop_superseded(candidates_df.select(*version_key)), version_key
        )
        return superseded_filter.others(scanned_df).unionByName(
            drop_superseded(false_positive_filter.suspects(candidates_df))
        )


class Transaction(Snapshot):
    """Staged changes that are invisible to other readers until committed.

    Each write method returns the rows it wrote, read back from storage. Different tables may be
    written from different threads.
    """

    def create(
        self, name: str, columns: Mapping[str, str], layout: TableLayout = TableLayout()
    ) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, StoredTable(dict(columns), layout))

    def widen(self, name: str, columns: Mapping[str, str]) -> None:
        """Add missing columns without rewriting data. They read as null for existing rows."""
        table = self._table(name)
        new_columns = {
            column: dtype
            for column, dtype in columns.items()
            if column not in table.columns
        }
        self.tables[name] = replace(table, columns={**table.columns, **new_columns})

    def narrow(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Restrict the schema to ``columns`` without rewriting data. Names and types must match."""
        table = self._table(name)
        if not columns.items() <= table.columns.items():
            raise SchemaChangeError(
                f"{name} has the columns {table.columns}, not all of {columns}"
            )
        self.tables[name] = replace(table, columns=dict(columns))
        return self.read(name)

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Overwrite the table's schema and data with ``df``."""
        return self._add(name, StoredTable(dict(df.dtypes), layout), df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows by column name, creating the table if it does not exist."""
        self.create(name, dict(df.dtypes))
        return self._add(name, self.tables[name], self._conformed(name, df))

    def log(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table that grows with every batch, compacting to bound its folder count."""
        if self.has(name) and len(self.tables[name].folders) >= MAX_UPSERTS:
            self._fold(name)
        return self.append(name, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Replace all stored rows for each key in ``df``, and delete the keys in ``remove``.

        Only changed rows are written, so the cost scales with the change, not the table size.
        """
        self.create(name, dict(df.dtypes))
        table = self.tables[name]
        if table.upserts and list(table.key) != list(key):
            self.compact(name)
        elif len(table.upserts) >= MAX_UPSERTS:
            self._fold(name)
        return self._upsert(name, df, key, remove)

    def _upsert(
        self, name: str, df: DataFrame, key: Sequence[str], remove: DataFrame | None
    ) -> DataFrame:
        changes_df = self._conformed(name, df)
        if remove is not None:
            tombstones_df = remove.select(*key, lit(True).alias(_TOMBSTONE_COLUMN))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        written_df = self._add(name, self.tables[name], changes_df)
        table = self.tables[name]
        upsert_folders = [*table.upserts, table.folders[-1]]
        self.tables[name] = replace(table, key=list(key), upserts=upsert_folders)
        return written_df

    def compact(self, name: str) -> DataFrame:
        """Rewrite a table fragmented by appends or upserts into a single folder."""
        layout = self._table(name).layout
        return self.replace(name, layout.ranged(self.read(name)), layout)

    def _fold(self, name: str) -> None:
        """Compact the newer half of a table's folders, plus preceding ones that are no larger.

        A large folder is therefore not rewritten until as much data has been written after it.
        """
        table = self.tables[name]
        table_dir = Folder(self.spark, f"{self.warehouse.root}/{name}")
        sizes = [table_dir.size(folder) for folder in table.folders]
        split_index = min(len(sizes) // 2, len(sizes) - 2)
        while split_index and sizes[split_index - 1] <= sum(sizes[split_index:]):
            split_index -= 1
        self.tables[name] = to_compact = table.only(table.folders[split_index:])
        compacted_df = table.layout.ranged(self.read(name))
        upserts_df = self._scan(name, to_compact.upserts)
        self.tables[name] = table.only(table.folders[:split_index])
        if split_index and to_compact.upserts:
            self._upsert(
                name,
                compacted_df.limit(0),
                table.key,
                upserts_df.select(*table.key).distinct(),
            )
        self.append(name, compacted_df)

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        columns = self.tables[name].columns
        if dict(df.dtypes) != dict(columns):
            raise SchemaChangeError(
                f"{name} has the columns {dict(columns)}, not {df.dtypes}"
            )
        return df.select(*columns)

    def _add(self, name: str, table: StoredTable, df: DataFrame) -> DataFrame:
        folder = f"{_PART_COLUMN}={len(table.folders):07d}-{uuid4().hex[:12]}"
        table.layout.write(df, f"{self.warehouse.root}/{name}/{folder}")
        self.tables[name] = replace(table, folders=[*table.folders, folder])
        return (
            self._scan(name, [folder])
            .filter(isnull(_TOMBSTONE_COLUMN))
            .select(*table.columns)
        )


class Warehouse:
    """A folder of versioned tables. ``root`` defaults to a new path in the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_temp_path(spark, "warehouse")).rstrip("/")
        self._releases = Folder(spark, f"{self.root}/_releases")

    def latest_number(self) -> int:
        """Return the latest release number, or 0. Uses exponential search, as numbers have no gaps."""
        number, step = 0, 1
        while step:
            if self._releases.has(_manifest_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Load the snapshot of a release, by default the latest."""
        number = self.latest_number() if number is None else number
        if number == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self._releases.read_text(_manifest_file_name(number)))
        tables = {
            name: StoredTable(**{**table, "layout": TableLayout(**table["layout"])})
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self, number, tables, manifest["marks"])

    def has(self, name: str) -> bool:
        """Return whether the table exists in the latest release."""
        return self.snapshot().has(name)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest release."""
        return self.snapshot().read(name)

    @contextmanager
    def release(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error.

        Jobs that modify different tables can run concurrently. Raises
        :class:`ConcurrentModificationError` if another job has modified any of the same tables or
        markers since the transaction began.
        """
        base = self.snapshot()
        release = Transaction(self, base.number, base.tables, base.marks)
        yield release
        if (release.tables, release.marks) != (base.tables, base.marks):
            with _COMMIT_LOCK:
                while not self._try_publish(base, release):
                    log.info(
                        "another job published to %s first; trying again", self.root
                    )

    def _try_publish(self, base: Snapshot, release: Transaction) -> bool:
        latest = (
            self.snapshot()
            if self._releases.has(_manifest_file_name(base.number + 1))
            else base
        )
        tables = _three_way_merge(base.tables, release.tables, latest.tables)
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "marks": _three_way_merge(base.marks, release.marks, latest.marks),
        }
        try:
            self._releases.create_text(
                _manifest_file_name(latest.number + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError:
            return False
        return True

    def superseded_folders(self, keep: int = 1) -> list[str]:
        """List folders referenced only by releases before the latest ``keep``, for a retention job."""
        latest = self.latest_number()
        last_release_by_path = {}
        for number in range(1, latest + 1):
            for name, table in self.snapshot(number).tables.items():
                last_release_by_path.update(
                    {f"{self.root}/{name}/{folder}": number for folder in table.folders}
                )
        return sorted(
            path
            for path, number in last_release_by_path.items()
            if number <= latest - max(keep, 1)
        )


def _manifest_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _three_way_merge(base: Mapping, ours: Mapping, theirs: Mapping) -> dict:
    """Apply the changes between ``base`` and ``ours`` on top of ``theirs``, raising on conflicts."""
    changed = {name for name in {*base, *ours} if ours.get(name) != base.get(name)}
    conflicts = sorted(name for name in changed if theirs.get(name) != base.get(name))
    if conflicts:
        raise ConcurrentModificationError(
            f"another job has changed {conflicts} meanwhile"
        )
    their_entries = {
        name: entry for name, entry in theirs.items() if name not in changed
    }
    return {
        **their_entries,
        **{name: entry for name, entry in ours.items() if name in changed},
    }
