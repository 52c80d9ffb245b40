"""Versioned table store built on immutable Parquet folders, with atomic multi-table commits.

A job changes several tables, and a crash between two writes must not lose or duplicate data. Every
write therefore goes to a new folder (a part), and a small version file then lists the parts of each
table, along with each feed's read offset. Nothing is ever overwritten or deleted.
"""

import copy
import json
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from crewbrief.operators.lookups import union_all, filter_new_keys
from crewbrief.operators.ranges import build_range_filter
from crewbrief.schemas import ARCHIVES, FEEDS, Table
from crewbrief.session import run_in_parallel
from crewbrief.sources.files import FileSystem
from crewbrief.sources.folder import TableFolder
from crewbrief.sources.parts import (
    PACKED,
    TOMBSTONE_COLUMN,
    PartFolder,
    make_delta_label,
    holds_changes,
    holds_removals,
    partition_value,
)

_LAYOUT_VERSION = 3
# Sentinel part name for a table's initial data in the input folder.
_INPUT_PART = "input"
_BUCKET_BYTES = 256 << 20

MarkValue = int | str | dict


class Store:
    """Versioned tables with initial data in ``input_dir`` and changes written to ``state_dir``.

    A store reads one version: the latest when it was opened, or the given one, where 0 is the
    input data only. Its own commits advance that version. A state folder supports a single writer;
    a commit fails if another store has committed first. Threads may share a store: their transactions
    can overlap as long as only one modifies a table's existing rows. To ensure this, jobs on the master
    tables hold ``master_lock`` and jobs on the briefing tables hold ``lock``, acquired in that order.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        state_dir: str,
        version: int | None = None,
    ):
        self.spark = spark
        self.inputs = TableFolder(spark, input_dir)
        self.folder = str(state_dir).rstrip("/")
        self.master_lock = threading.Lock()
        self.lock = threading.Lock()
        self._committing = threading.Lock()
        self.landing = {feed: threading.Lock() for feed in FEEDS}
        self._files = FileSystem(spark)
        if not self._files.exists(self.inputs.folder):
            raise FileNotFoundError(self.inputs.folder)
        self.version = self._newest_version() if version is None else version
        # Per table: its parts, each with the data version of its latest rows, and the version of the last full replace.
        self._state = {
            "layout": _LAYOUT_VERSION,
            "tables": {},
            "replaced": {},
            "marks": {},
        }
        if self.version:
            self._state = json.loads(
                self._files.read_text(self._version_file(self.version))
            )
        if self._state.get("layout") != _LAYOUT_VERSION:
            raise ValueError(
                f"{self.folder} was written in another layout; start a new state"
            )

    def at_version(self, version: int | None) -> "Store":
        return Store(self.spark, self.inputs.folder, self.folder, version)

    def snapshot(self) -> "Store":
        """Return a copy for reading, pinned to the current version and isolated from other threads' commits."""
        with self._committing:
            return copy.copy(self)

    def read(self, table: Table) -> DataFrame:
        """Read the table, including archived rows. A missing table is empty. Later commits don't affect the result."""
        rows = self.read_working(table)
        archive = ARCHIVES.get(table)
        return (
            rows.unionByName(table.conform(self.read(archive)))
            if archive and self.parts(archive)
            else rows
        )

    def read_working(self, table: Table) -> DataFrame:
        return self.read_parts(table, self.parts(table))

    def read_days(self, table: Table, start: date, end: date = date.max) -> DataFrame:
        """Read job-written rows in an inclusive date range from a date-partitioned table, pruning other partitions."""
        return self.read_parts(table, self._days(table, start, end))

    def read_times(
        self, table: Table, start: datetime, end: datetime = datetime.max
    ) -> DataFrame:
        """Read job-written rows in the given time range from a timestamped table."""
        parts = (
            self._days(table, start.date(), end.date())
            if table.partition_by
            else self.parts_since(table, 0)
        )
        return (
            self._part_folder(table).read_times(parts, start, end)
            if parts
            else table.empty(self.spark)
        )

    def search(self, table: Table, lookup_keys: DataFrame) -> DataFrame:
        """Read a superset of the rows whose sort key is in ``lookup_keys``, skipping unrelated Parquet pages."""
        parts = self.parts(table)
        return self.read_parts(
            table,
            parts,
            build_range_filter(lookup_keys, table.sorted_by) if parts else None,
        )

    def read_parts(
        self, table: Table, parts: list[str], predicate: Column | None = None
    ) -> DataFrame:
        return union_all(self.read_layers(table, parts, predicate))

    def read_layers(
        self, table: Table, parts: list[str], predicate: Column | None = None
    ) -> list[DataFrame]:
        """Read unchanged rows and any changed rows separately, since a union would prevent a bucketed join."""
        initial_rows = (
            self.inputs.read(table, after=self.mark(_copied_offset_key(table)))
            if _INPUT_PART in parts
            else None
        )
        return self._part_folder(table).read(
            [part for part in parts if part != _INPUT_PART], initial_rows, predicate
        )

    def keys_in(self, table: Table, parts: list[str]) -> DataFrame:
        """Return the keys inserted, updated or deleted in ``parts``. The result may contain duplicates."""
        keys = self.read_parts(
            table, [part for part in parts if not holds_changes(part)]
        ).select(*table.keys)
        delta_parts = list(filter(holds_changes, parts))
        return (
            keys.union(self._part_folder(table).scan(delta_parts).select(*table.keys))
            if delta_parts
            else keys
        )

    def parts(self, table: Table) -> list[str]:
        """List the table's part folders, relative to the table folder."""
        return list(self._versions(table))

    def parts_since(self, table: Table, version: int) -> list[str]:
        """List the parts with rows added or changed after ``version``. They may also contain a few older rows."""
        return [
            part
            for part, data_version in self._versions(table).items()
            if data_version > version
        ]

    def replaced_since(self, table: Table, version: int) -> bool:
        return self._state["replaced"].get(table.name, 0) > version

    def has_written(self, table: Table) -> bool:
        """Return whether the table is entirely in the store's layout, with no dependency on the input folder."""
        return _INPUT_PART not in self.parts(table)

    def mark(self, name: str) -> MarkValue | None:
        """Return a bookmark that a job committed atomically with its output."""
        return self._state["marks"].get(name)

    def commits(self) -> DataFrame:
        """Return a streaming DataFrame with no columns and one row per committed version."""
        return self.spark.readStream.text(
            f"{self.folder}/versions/*.json", wholetext=True
        ).select()

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Collect changes, then write them in parallel and commit them atomically as one version."""
        txn = Transaction(self)
        start_version = self.version
        yield txn
        parts_per_write = run_in_parallel(
            self.spark, (partial(self._write, *entry) for entry in txn.writes.items())
        )
        with self._committing:
            state = {name: copy.copy(value) for name, value in self._state.items()}
            version = self.version + 1
            for (table, write), new_parts in zip(
                txn.writes.items(), parts_per_write, strict=True
            ):
                if self._conflicts(table, write, start_version):
                    raise RuntimeError(
                        f"{table.name} was rewritten by another transaction meanwhile"
                    )
                part_versions = self._versions(table)
                if write.replaced or new_parts:
                    retained_parts = {
                        part: part_versions[part]
                        for part in part_versions
                        if part not in write.replaced
                    }
                    state["tables"][table.name] = retained_parts | dict.fromkeys(
                        new_parts, min(version, write.no_newer_than)
                    )
                if write.is_whole:
                    state["replaced"][table.name] = version
            state["marks"] |= {
                name: mark() if callable(mark) else mark
                for name, mark in txn.marks.items()
            }
            if state != self._state:
                self._files.publish_text(
                    self._version_file(version), json.dumps(state, indent=1)
                )
                self._state, self.version = state, version

    def _conflicts(self, table: Table, write: "Write", start_version: int) -> bool:
        modified_concurrently = self.replaced_since(table, start_version) or any(
            map(holds_changes, self.parts_since(table, start_version))
        )
        modifies_existing = bool(write.replaced) or holds_changes(write.label)
        return (
            modifies_existing and modified_concurrently
        ) or not write.replaced <= set(self.parts(table))

    def _write(self, table: Table, write: "Write") -> list[str]:
        folder, n_buckets = self._part_folder(table), None
        if table.bucketed and not holds_changes(write.label):
            part_sizes = (
                self._files.size(f"{folder.folder}/{part}")
                for part in self.parts(table)
                if part != _INPUT_PART
            )
            size = max(sum(part_sizes), self.inputs.size(table))
            n_buckets = max(
                self.spark.sparkContext.defaultParallelism, size // _BUCKET_BYTES
            )
        return folder.write(write.rows, write.label, n_buckets)

    def _days(self, table: Table, start: date, end: date) -> list[str]:
        return [
            part
            for part in self.parts_since(table, 0)
            if str(start) <= partition_value(part) <= str(end)
        ]

    def _versions(self, table: Table) -> dict[str, int]:
        if (versions := self._state["tables"].get(table.name)) is None:
            return {_INPUT_PART: 0} if self.inputs.has(table) else {}
        return versions

    def _part_folder(self, table: Table) -> PartFolder:
        return PartFolder(self.spark, table, f"{self.folder}/tables/{table.name}")

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/versions/{version:010d}.json"

    def _newest_version(self) -> int:
        latest_file = self._files.last_match(f"{self.folder}/versions/*.json")
        return int(latest_file.removesuffix(".json")) if latest_file else 0


def _copied_offset_key(feed: Table) -> str:
    """Return the bookmark key for the last input ``seq`` copied to the feed's working table or archive."""
    return f"copied/{feed.name}"


@dataclass(frozen=True)
class Write:
    """A pending write: rows for a new part and the parts they replace. Moved rows keep their data version."""

    rows: DataFrame
    replaced: frozenset[str] = frozenset()
    label: str = ""
    is_whole: bool = False
    no_newer_than: float = float("inf")


class Transaction:
    """Pending changes for one store version, with at most one write per table."""

    def __init__(self, store: Store):
        self.store = store
        self.writes: dict[Table, Write] = {}
        self.marks: dict[str, MarkValue | Callable[[], MarkValue]] = {}

    def replace(self, table: Table, rows: DataFrame) -> None:
        self._add(
            table,
            Write(
                table.conform(rows), frozenset(self.store.parts(table)), is_whole=True
            ),
        )

    def replace_parts(
        self, table: Table, parts: Iterable[str], rows: DataFrame
    ) -> None:
        self._add(table, Write(table.conform(rows), frozenset(parts)))

    def append(self, table: Table, rows: DataFrame) -> None:
        if any(map(holds_removals, self.store.parts(table))):
            # Only a later delta overrides a key's tombstone, so upsert instead of appending.
            self.upsert(table, rows)
        else:
            self._add(table, Write(table.conform(rows)))

    def insert(
        self, table: Table, rows: DataFrame, among: Column | DataFrame | None = None
    ) -> None:
        """Append only the rows whose key is not already in the table, so that reruns are idempotent.

        ``among`` narrows the check: pass the existing rows that could match these keys, or a predicate for them.
        """
        if self.store.parts(table):
            if not isinstance(among, DataFrame):
                existing_rows = (
                    self.store.search(table, rows)
                    if table.sorted_by
                    else self.store.read(table)
                )
                among = existing_rows if among is None else existing_rows.where(among)
            rows = filter_new_keys(rows, among, table.keys)
        self.append(table, rows)

    def upsert(
        self, table: Table, rows: DataFrame, deleted_rows: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, replacing existing rows and inserting new ones (merge-on-read).

        Writes only ``rows`` and tombstones for ``deleted_rows``. Keys must be non-null and unique.
        """
        delta_df = table.conform(rows).withColumn(TOMBSTONE_COLUMN, lit(False))
        if deleted_rows is not None:
            tombstones = deleted_rows.select(
                *table.keys, lit(True).alias(TOMBSTONE_COLUMN)
            )
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        self._add(
            table,
            Write(
                delta_df,
                label=make_delta_label(self.store.version, deleted_rows is not None),
            ),
        )

    def delete(self, table: Table, rows: DataFrame) -> None:
        """Delete existing rows by writing tombstones for the keys in ``rows``."""
        if self.store.parts(table):
            tombstones = table.conform(rows).withColumn(TOMBSTONE_COLUMN, lit(True))
            self._add(
                table,
                Write(
                    tombstones, label=make_delta_label(self.store.version, removes=True)
                ),
            )

    def rewrite(self, table: Table, rows: DataFrame) -> None:
        """Like :meth:`upsert`, but rewrite the affected partitions (copy-on-write) so readers don't need to merge.

        ``rows`` is read more than once and should be checkpointed.
        """
        rows, parts = table.conform(rows), self.store.parts(table)
        if table.partition_by and self.store.has_written(table):
            partition_values = (
                table.with_partition(rows)
                .select(table.partition_by)
                .distinct()
                .collect()
            )
            affected_partitions = {str(value) for (value,) in partition_values}
            parts = [
                part for part in parts if partition_value(part) in affected_partitions
            ]
        unchanged_rows = self.store.read_parts(table, parts).join(
            rows.select(*table.keys), list(table.keys), "left_anti"
        )
        self.replace_parts(table, parts, unchanged_rows.unionByName(rows))

    def pack(
        self, table: Table, max_uncompacted: int, mark_compacted: bool = True
    ) -> None:
        """Compact partitions with over ``max_uncompacted`` uncompacted parts, and merge deltas at the same threshold.

        If ``mark_compacted`` is false, the output still counts as uncompacted and is included in the next compaction.
        """
        parts = self.store.parts(table)
        partitions = defaultdict(list)
        parts_to_compact = set()
        for part in set(parts) - {_INPUT_PART}:
            partitions[table.partition_by and partition_value(part)].append(part)
        too_many_deltas = sum(map(holds_changes, parts)) > max_uncompacted
        for partition_parts in partitions.values():
            uncompacted = [part for part in partition_parts if PACKED not in part]
            if not any(map(holds_changes, partition_parts)):
                parts_to_compact.update(
                    uncompacted if len(uncompacted) > max_uncompacted else ()
                )
            elif too_many_deltas or len(uncompacted) > max_uncompacted:
                parts_to_compact.update(
                    partition_parts if self.store.has_written(table) else parts
                )
        if parts_to_compact:
            rows = self.store.read_parts(table, sorted(parts_to_compact))
            label = PACKED if mark_compacted else ""
            self._add(
                table,
                Write(
                    rows,
                    frozenset(parts_to_compact),
                    label,
                    no_newer_than=self._age(table, parts_to_compact),
                ),
            )

    def archive(
        self,
        table: Table,
        parts: list[str],
        archived_rows: DataFrame,
        retained_rows: DataFrame,
        input_offset: int | None = None,
    ) -> None:
        """Split the rows of ``parts`` between the table's archive and the working table.

        A feed's input keeps growing, so input rows with a ``seq`` above ``input_offset`` remain part of the feed.
        """
        data_version = self._age(table, parts)
        replaced_parts = frozenset(parts) - ({_INPUT_PART} if table in FEEDS else set())
        self._add(
            ARCHIVES[table],
            Write(
                ARCHIVES[table].conform(archived_rows),
                label=PACKED,
                no_newer_than=data_version,
            ),
        )
        self._add(
            table,
            Write(
                table.conform(retained_rows),
                replaced_parts,
                PACKED,
                no_newer_than=data_version,
            ),
        )
        if input_offset is not None:
            self.mark(_copied_offset_key(table), input_offset)

    def new_rows(self, table: Table) -> DataFrame | None:
        """Return the rows that this transaction has staged so far for append or upsert to the table."""
        write = self.writes.get(table)
        is_append_or_upsert = write and not (
            write.replaced or write.is_whole or holds_removals(write.label)
        )
        return write.rows.drop(TOMBSTONE_COLUMN) if is_append_or_upsert else None

    def mark(self, name: str, value: MarkValue | Callable[[], MarkValue]) -> None:
        """Set a bookmark. A callable ``value`` is evaluated at commit time."""
        self.marks[name] = value

    def _age(self, table: Table, parts: Iterable[str]) -> int:
        versions = self.store._versions(table)
        return max(versions.get(part, self.store.version) for part in parts)

    def _add(self, table: Table, write: Write) -> None:
        if table in self.writes:
            raise ValueError(f"{table.name} is already changed in this transaction")
        self.writes[table] = write
