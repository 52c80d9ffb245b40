"""Batch and streaming reads from a directory of Parquet tables, using explicit schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crewbrief import schemas
from crewbrief.schemas import Table
from crewbrief.sources.files import FileSystem

# Spark's minimum file split size, which applies regardless of how expensive the rows are to parse.
_MIN_SPLIT_BYTES = 4 << 20
# Amount of compressed feed data whose parsing cost justifies a separate task.
_BYTES_PER_PARSING_TASK = 256 << 10
# Repartition keys for feeds that are expensive to parse. Duplicate replies stay in the same partition.
_REPARTITION_KEYS = {
    schemas.MASTER_FEED: ("seq",),
    schemas.SETTINGS_DOCS: ("seq",),
    schemas.WORK_FEED: ("pred_id", "podr_id", "body"),
}


def repartition_small_scan(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Repartition expensive rows by ``keys`` if ``path`` has so few splits that half the cores would be idle."""
    spark = df.sparkSession
    size_bytes = FileSystem(spark).size(path)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_PARSING_TASK
    )
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions >= 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
        else df
    )


class TableFolder:
    """A directory containing one ``<table>.parquet`` file or subdirectory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark)

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return self._files.exists(self._path(table))

    def size(self, table: Table) -> int:
        """Return the table's size in bytes, or 0 if it is missing. Readers use this to detect new files."""
        return self._files.size(self._path(table)) if self.has(table) else 0

    def scan(self, table: Table, after: int | None = None) -> DataFrame:
        """Read a table, optionally filtering a feed to ``seq > after``. A missing table reads as empty."""
        if not self.has(table):
            return table.empty(self.spark)
        df = self.spark.read.schema(table.ddl).parquet(self._path(table))
        return df if after is None else df.where(f"seq > {after:d}")

    def spread(self, table: Table, df: DataFrame) -> DataFrame:
        """Repartition the scan of a small feed so that its payloads are parsed in parallel."""
        is_expensive = table in _REPARTITION_KEYS and self.has(table)
        return (
            repartition_small_scan(df, self._path(table), *_REPARTITION_KEYS[table])
            if is_expensive
            else df
        )

    def read(self, table: Table, after: int | None = None) -> DataFrame:
        return self.spread(table, self.scan(table, after))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream that picks up newly added files."""
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a literal path to a single file but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")
