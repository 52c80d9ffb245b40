"""Incrementally maintained materialized views, small or sorted, that let recurring jobs avoid full history scans.

A read merges the saved view with the source changes since the last save. The result is therefore always
up to date, whichever job wrote the source, and saving only makes the next read cheaper. The first save
scans the whole source, as does the first save after the source is overwritten.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from crewbrief import schemas
from crewbrief.functions.outcomes import is_closed, is_enrolled
from crewbrief.operators import journal, registries
from crewbrief.operators.lookups import lookup, union_all
from crewbrief.schemas import Table
from crewbrief.sources import replies
from crewbrief.sources.offsets import IncrementalBatch, read_incremental
from crewbrief.sources.store import Store, Transaction

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _OverwriteView(ABC):
    """A view that stays small enough to be overwritten on each save."""

    table: Table
    source: Table

    def read(self, store: Store) -> DataFrame:
        snapshot = store.snapshot()
        return self._current(snapshot, _read_source_changes(self, snapshot))

    def save(self, txn: Transaction) -> None:
        """Write the view as part of the transaction, including the source rows staged in it so far."""
        snapshot = txn.store.snapshot()
        staged_df = txn.new_rows(self.source)
        increment = _read_source_changes(self, snapshot)
        if increment.rows is not None or staged_df is not None:
            view_df = self._current(snapshot, increment)
            txn.replace(
                self.table,
                view_df if staged_df is None else self._after(view_df, staged_df),
            )
            increment.commit(txn, with_new_rows=True)

    def _current(self, snapshot: Store, increment: IncrementalBatch) -> DataFrame:
        if increment.from_start:
            return self._of(increment.rows)
        return (
            snapshot.read(self.table)
            if increment.rows is None
            else self._after(snapshot.read(self.table), increment.rows)
        )

    @abstractmethod
    def _of(self, source_df: DataFrame) -> DataFrame:
        """Compute the view from ``source_df`` alone."""

    @abstractmethod
    def _after(self, view_df: DataFrame, changed_df: DataFrame) -> DataFrame:
        """Apply inserted or updated source rows to ``view_df``."""


@dataclass(frozen=True)
class FilteredView(_OverwriteView):
    """The rows of ``source`` that match ``condition``. Intended for conditions that rows match only temporarily."""

    condition: Callable[[], Column]

    def _of(self, source_df: DataFrame) -> DataFrame:
        return source_df.where(self.condition())

    def _after(self, view_df: DataFrame, changed_df: DataFrame) -> DataFrame:
        keys = list(self.source.keys)
        return view_df.join(changed_df.select(*keys), keys, "left_anti").unionByName(
            self._of(changed_df)
        )


class MaxValueView(_OverwriteView):
    """A single row with the running maximum of each of the table's columns in ``source``, or null if there is none."""

    def _of(self, source_df: DataFrame) -> DataFrame:
        return source_df.selectExpr(
            *(f"max({name}) AS {name}" for name in self.table.columns)
        )

    def _after(self, view_df: DataFrame, changed_df: DataFrame) -> DataFrame:
        return self._of(view_df.unionByName(self.table.conform(changed_df)))


@dataclass(frozen=True)
class IndexView:
    """An index over ``source``, stored in files sorted by id. Each save appends only the new entries.

    ``entries`` maps source rows to index entries. ``combine`` aggregates entries, and its result must not
    depend on how they were batched or on duplicates.
    """

    table: Table
    source: Table
    entries: Transform
    combine: Transform = lambda df: df

    def around(self, store: Store, keys_df: DataFrame) -> DataFrame:
        """Return unaggregated entries for at least the ids in ``keys_df``, which should be cheap to recompute."""
        snapshot = store.snapshot()
        increment = _read_source_changes(self, snapshot)
        dfs = [] if increment.from_start else [snapshot.search(self.table, keys_df)]
        dfs += [] if increment.rows is None else [self.entries(increment.rows)]
        return union_all(dfs) if dfs else self.table.empty(store.spark)

    def find(self, store: Store, keys_df: DataFrame) -> DataFrame:
        """Return the aggregated entries that match a row of ``keys_df`` on all of its columns."""
        return self.combine(
            lookup(
                self.around(store, keys_df),
                keys_df.distinct(),
                keys_df.columns,
                "left_semi",
            )
        )

    def save(self, txn: Transaction) -> None:
        """Write the view as part of the transaction, including the source rows staged in it so far."""
        increment = _read_source_changes(self, txn.store)
        if dfs := [
            df for df in (increment.rows, txn.new_rows(self.source)) if df is not None
        ]:
            write = txn.replace if increment.from_start else txn.append
            write(self.table, self.combine(self.entries(union_all(dfs))))
            increment.commit(txn, with_new_rows=True)


def _read_source_changes(
    view: _OverwriteView | IndexView, store: Store
) -> IncrementalBatch:
    return read_incremental(store, view.source, f"view/{view.table.name}")


OPEN_ASSIGNMENTS = FilteredView(
    schemas.OPEN_ASSIGNMENTS, schemas.ASSIGNMENTS, lambda: is_enrolled() & ~is_closed()
)
AWAITED_DELIVERIES = FilteredView(
    schemas.AWAITED_DELIVERIES, schemas.DELIVERIES, journal.is_unacknowledged
)
HIGHEST_PERSON = MaxValueView(schemas.HIGHEST_PERSON, schemas.PERSONS)

PERSONS_BY_ID = IndexView(
    schemas.PERSONS_BY_ID,
    schemas.PERSONS,
    registries.with_id_hash,
    registries.newest_persons,
)
ASSIGNMENT_IDS = IndexView(
    schemas.ASSIGNMENT_IDS, schemas.ASSIGNMENTS, schemas.ASSIGNMENT_IDS.conform
)
JOURNAL_HEADS = IndexView(
    schemas.JOURNAL_HEADS,
    schemas.STATUS_JOURNAL,
    journal.as_heads,
    journal.combined_heads,
)
NEWEST_POLLS = IndexView(
    schemas.NEWEST_POLLS,
    schemas.SERVICE_REPLIES,
    replies.result_polls,
    replies.newest_polls,
)
LOOKUP_REPLIES = IndexView(
    schemas.LOOKUP_REPLIES,
    schemas.SERVICE_REPLIES,
    partial(replies.by_subject, kinds=replies.LOOKUP_KINDS),
)
STATUS_REPLIES = IndexView(
    schemas.STATUS_REPLIES,
    schemas.SERVICE_REPLIES,
    partial(replies.by_subject, kinds=["status"]),
)
