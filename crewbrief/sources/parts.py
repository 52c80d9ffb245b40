"""On-disk table layout: each table consists of *parts*, which are immutable Parquet directories.

A part holds either base rows or a *delta*: upserts and tombstones for a set of keys. Deltas are
merged on read, so write cost is proportional to the number of changed rows.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from crewbrief.functions.times import at, seconds_between
from crewbrief.operators.lookups import last_per_key, union_all
from crewbrief.schemas import Table
from crewbrief.sources.files import FileSystem

# Flags a delta row as a delete of its key.
TOMBSTONE_COLUMN = "_removed"
# Spark doesn't push timestamp_ntz filters down to Parquet, so tables with timed_by also store epoch seconds.
_EPOCH_SECOND_COLUMN = "_second"
# Rows per page in sorted tables. Parquet keeps min/max statistics per page, so lookups read whole pages.
PAGE_ROWS = 256

# Markers used in part directory names.
_CHANGES = "changes-"
_REMOVES = "removes-"
PACKED = "packed-"
_BUCKETS_PATTERN = re.compile(r"buckets(\d+)-")


def make_delta_label(version: int, removes: bool) -> str:
    """Build the label for a delta part. Labels sort lexicographically in version order."""
    return f"{_CHANGES}{version:010d}-{_REMOVES if removes else ''}"


def holds_changes(part: str) -> bool:
    return _CHANGES in part


def holds_removals(part: str) -> bool:
    return _REMOVES in part


def partition_value(part: str) -> str:
    """Return the partition value from a part's path, as a string."""
    return part.rpartition("=")[2]


class PartFolder:
    """The directory containing every part ever written for one table."""

    def __init__(self, spark: SparkSession, table: Table, folder: str):
        self.spark = spark
        self.table = table
        self.folder = folder

    def write(
        self, df: DataFrame, label: str = "", n_buckets: int | None = None
    ) -> list[str]:
        """Write ``df`` and return the new parts, which are not yet visible to readers."""
        table = self.table
        partition_col = self.table.partition_by
        part = f"write={label}{f'buckets{n_buckets}-' if n_buckets else ''}{uuid.uuid4().hex}"
        path = f"{self.folder}/{part}"
        if table.timed_by:
            df = df.withColumn(
                _EPOCH_SECOND_COLUMN, _to_epoch_seconds(col(table.timed_by))
            )
        if n_buckets:
            self._write_buckets(df, n_buckets, path)
            return [part]
        if partition_col is None:
            self._writer(
                df.orderBy(table.sorted_by) if table.sorted_by else df
            ).parquet(path)
            return [part]
        # Rebalance so that small partitions produce one file and large ones are split across tasks.
        df = table.with_partition(df).hint("rebalance", partition_col)
        self._writer(
            df.sortWithinPartitions(partition_col, table.sorted_by or partition_col)
        ).partitionBy(partition_col).parquet(path)
        return [
            f"{part}/{name}"
            for name in FileSystem(self.spark).names(path)
            if name.startswith(partition_col)
        ]

    def read(
        self, parts: list[str], initial_df: DataFrame | None, key_filter: Column | None
    ) -> list[DataFrame]:
        """Return the unchanged rows of the base parts and ``initial_df``, then the latest upserts if there are deltas.

        Base rows are anti-joined against only the changed keys, which avoids shuffling them as long as
        that key set is small. ``key_filter`` is an optional predicate on the key columns.
        """
        table, keys = self.table, list(self.table.keys)
        delta_parts = list(filter(holds_changes, parts))
        bucketed_parts = list(filter(_BUCKETS_PATTERN.search, parts))
        dfs = [] if initial_df is None else [initial_df]
        dfs += map(self._read_buckets, bucketed_parts)
        if unbucketed_parts := sorted(set(parts) - {*delta_parts, *bucketed_parts}):
            dfs.append(self.scan(unbucketed_parts).selectExpr(*table.columns))
        base_df = union_all(dfs) if dfs else table.empty(self.spark)
        base_df = base_df if key_filter is None else base_df.where(key_filter)
        if not delta_parts:
            return [base_df]

        delta_df = self.scan(delta_parts)
        latest_df = delta_df = (
            delta_df if key_filter is None else delta_df.where(key_filter)
        )
        if len({part.partition("/")[0] for part in delta_parts}) > 1:
            latest_df = last_per_key(latest_df, keys, ["write"])
        result_dfs = base_df.join(
            delta_df.select(*keys), keys, "left_anti"
        ), latest_df.where(~col(TOMBSTONE_COLUMN))
        return [df.selectExpr(*table.columns) for df in result_dfs]

    def read_times(self, parts: list[str], start: datetime, end: datetime) -> DataFrame:
        """Read rows with ``timed_by`` between ``start`` and ``end`` inclusive, skipping pages outside that range."""
        pruned_df = self.scan(parts).where(
            col(_EPOCH_SECOND_COLUMN).between(
                _to_epoch_seconds(at(start)), _to_epoch_seconds(at(end))
            )
        )
        return pruned_df.where(
            col(self.table.timed_by).between(at(start), at(end))
        ).selectExpr(*self.table.columns)

    def scan(self, parts: list[str]) -> DataFrame:
        """Read the raw rows of ``parts``, including the ``write`` column that identifies each row's write."""
        reader = self.spark.read.schema(
            f"{self.table.ddl}, {TOMBSTONE_COLUMN} boolean, {_EPOCH_SECOND_COLUMN} bigint, write string"
        )
        return reader.option("basePath", self.folder).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
            if self.table.sorted_by
            else df.write
        )

    def _write_buckets(self, df: DataFrame, n_buckets: int, path: str) -> None:
        keys = self.table.keys
        writer = (
            df.repartition(n_buckets, *keys)
            .write.bucketBy(n_buckets, *keys)
            .sortBy(*keys)
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=FileSystem(self.spark).qualified(path)
            )

    def _read_buckets(self, part: str) -> DataFrame:
        keys = ", ".join(self.table.keys)
        location = re.sub(
            r"['\\]",
            r"\\\g<0>",
            FileSystem(self.spark).qualified(f"{self.folder}/{part}"),
        )
        bucket_spec = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {_BUCKETS_PATTERN.search(part)[1]} BUCKETS"
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.table.ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique catalog table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it deletes no files.
        """
        table_name = f"crewbrief_{self.table.name}_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _to_epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(at(datetime(1970, 1, 1)), timestamp)
