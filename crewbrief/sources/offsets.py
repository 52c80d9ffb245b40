"""Offset tracking for incremental table reads. Each reader stores one offset per source.

A table has two sources: the input directory, where an external process may add replies, and the
parts committed by the jobs. The offsets are independent, so advancing one never skips rows from the other source.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crewbrief.operators.lookups import union_all
from crewbrief.schemas import ARCHIVES, FEEDS, Table
from crewbrief.sources.store import MarkValue, Store, Transaction

# First seq for replies ingested by the jobs themselves. Lower values are reserved for the input directory.
FIRST_INTERNAL_SEQ = 1 << 62


def is_internal_reply() -> Column:
    """Return a predicate for replies ingested by the jobs rather than through the input directory."""
    return col("seq") >= FIRST_INTERNAL_SEQ


def next_internal_seq(store: Store, feed: Table) -> int:
    return store.mark(f"landed/{feed.name}") or FIRST_INTERNAL_SEQ


def land(
    txn: Transaction, feed: Table, replies: DataFrame, row_index: Column, n_replies: int
) -> DataFrame:
    """Append ``replies`` to ``feed`` and return them with ``seq`` assigned from the zero-based ``row_index``.

    The caller must hold the store's ``landing`` lock for the feed until the transaction commits.
    """
    first_seq = next_internal_seq(txn.store, feed)
    null_columns = {
        name: lit(None) for name in feed.columns if name not in replies.columns
    }
    sequenced_df = replies.withColumns(
        null_columns | {"seq": row_index.cast("long") + first_seq}
    )
    txn.append(feed, sequenced_df)
    txn.mark(f"landed/{feed.name}", first_seq + n_replies)
    return sequenced_df


@dataclass(frozen=True)
class IncrementalBatch:
    """A batch of new or changed ``rows`` (None if there are none), or the full table if ``from_start`` is set.

    Feed rows are delivered exactly once. For other tables, rows may be redelivered after compaction
    and deletes are not reported.
    """

    table: Table
    reader: str
    rows: DataFrame | None
    from_start: bool
    _committed: dict
    _input: Callable[[], MarkValue] | None

    def commit(self, txn: Transaction, with_new_rows: bool = False) -> None:
        """Advance the offsets past this batch and, if ``with_new_rows``, past the rows ``txn`` adds to the table."""
        store, offset = txn.store, self._committed

        def get_offset_after_txn() -> MarkValue:
            concurrent_writes = _parts_written_since(
                store, self.table, offset["version"]
            )
            return (
                offset if concurrent_writes else offset | {"version": store.version + 1}
            )

        skip_txn_rows = with_new_rows and txn.new_rows(self.table) is not None
        txn.mark(self.reader, get_offset_after_txn if skip_txn_rows else offset)
        if self._input:
            txn.mark(_input_offset_key(self.reader), self._input())


def get_offsets(store: Store, reader: str) -> tuple[MarkValue | None, MarkValue | None]:
    return store.mark(reader), store.mark(_input_offset_key(reader))


def read_incremental(
    store: Store, table: Table, reader: str, follow_input: bool = True
) -> IncrementalBatch:
    """Return the rows ``reader`` hasn't consumed. Detecting them runs no Spark job and reopens no consumed parts.

    Streams that read the input directory directly pass ``follow_input=False`` to exclude that source.
    """
    snapshot = store.snapshot()
    store_offset, last_input_offset = (
        offset or {} for offset in get_offsets(snapshot, reader)
    )
    input_bytes = snapshot.inputs.size(table) if follow_input else None
    input_changed = follow_input and input_bytes != last_input_offset.get("bytes", 0)
    version = store_offset.get("version", 0)

    if table not in FEEDS:
        from_start = (
            not store_offset or input_changed or snapshot.replaced_since(table, version)
        )
        dfs = (
            [snapshot.read(table)]
            if from_start
            else _read_since(snapshot, table, version)
        )
        df = union_all(dfs) if dfs else None
        return IncrementalBatch(
            table,
            reader,
            df,
            from_start,
            {"version": snapshot.version},
            lambda: {"bytes": input_bytes},
        )

    start_seq = store_offset.get("seq", FIRST_INTERNAL_SEQ)
    end_seq = next_internal_seq(snapshot, table)
    internal_dfs = _read_since(snapshot, table, version) if start_seq < end_seq else []
    dfs = [df.where(col("seq") >= start_seq) for df in internal_dfs]
    get_input_offset = None
    if input_changed:
        new_input_df = snapshot.inputs.scan(table, after=last_input_offset.get("seq"))
        dfs.append(snapshot.inputs.spread(table, new_input_df))

        @cache
        def get_input_offset() -> MarkValue:
            max_seq = new_input_df.agg(F.max("seq")).first()[0]
            return {
                "bytes": input_bytes,
                "seq": last_input_offset.get("seq") if max_seq is None else max_seq,
            }

    df = union_all(dfs) if dfs else None
    return IncrementalBatch(
        table,
        reader,
        df,
        not store_offset,
        {"version": snapshot.version, "seq": end_seq},
        get_input_offset,
    )


def _input_offset_key(reader: str) -> str:
    return f"{reader}/input"


def _parts_written_since(
    store: Store, table: Table, version: int
) -> dict[Table, list[str]]:
    """Return the parts written since ``version``, including the archive's, as rows may be archived before being read."""
    source_tables = filter(None, (table, ARCHIVES.get(table)))
    return {
        source: parts
        for source in source_tables
        if (parts := store.parts_since(source, version))
    }


def _read_since(store: Store, table: Table, version: int) -> list[DataFrame]:
    return [
        table.conform(store.read_parts(*entry))
        for entry in _parts_written_since(store, table, version).items()
    ]
