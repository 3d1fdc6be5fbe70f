"""Helpers for storage shared by all executors. Nothing here deletes or overwrites data."""

import tempfile
from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import run_concurrently, is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/rollbook/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write to shared storage and read back, so ``df`` is computed once and survives executor loss."""
    path = new_temp_path(df.sparkSession, "intermediate")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(
    tables: Mapping[str, DataFrame], compression: str | None = None
) -> dict[str, DataFrame]:
    """Materialize multiple tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(materialize, df, compression) for df in tables.values())
    return dict(zip(tables, run_concurrently(spark, *writes)))


class Folder:
    """A Hadoop FileSystem wrapper for a directory of small control files and subdirectories."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path_type(self.path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._folder)

    def has(self, name: str) -> bool:
        """Return whether the named entry exists in the directory."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._folder)
        )

    def size(self, name: str) -> int:
        """Return the size of an entry in bytes, including any nested files."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def draft_name(self) -> str:
        """Return a unique temporary name for an in-progress write, hidden from Spark readers."""
        return f"_draft-{uuid4().hex}"

    def reveal(self, temp_name: str, name: str) -> None:
        """Atomically rename a temporary entry to ``name``, failing if it already exists."""
        if not self.has(name) and self._files.rename(
            self._entry(temp_name), self._entry(name)
        ):
            return
        error_type = FileExistsError if self.has(name) else OSError
        raise error_type(f"could not rename {temp_name} to {self.path}/{name}")

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_name = self.draft_name()
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_name, name)
