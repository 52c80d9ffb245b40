"""Match streaming unsent statuses with their acknowledgements, and flag those that time out."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from crewbrief import schemas
from crewbrief.functions.outcomes import result_code
from crewbrief.functions.times import at, add_seconds
from crewbrief.operators.journal import is_unsent, with_first_receipt
from crewbrief.operators.lookups import lookup, filter_new_keys
from crewbrief.session import checkpoint
from crewbrief.sources import replies, views
from crewbrief.sources.store import Store, Transaction
from crewbrief.streaming.sink import Clock, start_transactional_sink, wall_clock

ACK_TIMEOUT = timedelta(hours=1)

_ROW = list(schemas.STATUS_JOURNAL.keys)
_MESSAGE = list(schemas.OUTBOX.keys)
_PROCESSED_VERSION_KEY = "deliveries/version"


def start_delivery_match(
    store: Store,
    journal_df: DataFrame,
    replies_df: DataFrame,
    clock: Clock = wall_clock,
    interval: str | None = None,
) -> StreamingQuery:
    """Match statuses to receipts from the journal and service-reply streams, and from the jobs' writes to both tables.

    Either side may arrive first, and arbitrarily late. Both are stored in tables partitioned by day, and
    new rows on one side are as-of joined to only the adjacent days of the other: a stream-stream join would
    pair every repeat of a status with every receipt. A late receipt clears an overdue flag.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        snapshot = store.snapshot()
        tables = (schemas.STATUS_JOURNAL, schemas.SERVICE_REPLIES)
        new_parts = [
            snapshot.parts_since(table, snapshot.mark(_PROCESSED_VERSION_KEY) or 0)
            for table in tables
        ]
        events_df = batch_df.unionByName(
            _union_statuses_and_receipts(*map(snapshot.read_parts, tables, new_parts))
        )
        _match_receipts(txn, checkpoint(events_df.dropna(how="all").distinct()))
        if any(new_parts):
            txn.mark(_PROCESSED_VERSION_KEY, snapshot.version)

    stream_df = _union_statuses_and_receipts(journal_df, replies_df).unionByName(
        store.commits(), allowMissingColumns=True
    )
    return start_transactional_sink(
        store,
        "deliveries",
        stream_df,
        process_batch,
        interval,
        then=lambda: flag_overdue(store, clock()),
    )


def _union_statuses_and_receipts(
    journal_df: DataFrame, replies_df: DataFrame
) -> DataFrame:
    statuses_df = journal_df.where(is_unsent()).select(
        *_ROW, "status", result_code().alias("result"), "date_set"
    )
    return statuses_df.unionByName(
        replies.receipts(replies_df), allowMissingColumns=True
    )


def _ack_deadline() -> Column:
    return add_seconds(col("date_set"), int(ACK_TIMEOUT.total_seconds()))


def _match_receipts(txn: Transaction, events_df: DataFrame) -> None:
    store = txn.store
    event_time = coalesce("date_set", "fetched_at")
    min_time, max_time = events_df.agg(F.min(event_time), F.max(event_time)).first()
    if min_time is None:
        return
    date_range = (min_time - ACK_TIMEOUT).date(), (max_time + ACK_TIMEOUT).date()
    existing_df = store.read_days(schemas.DELIVERIES, *date_range)
    new_receipts_df = schemas.RECEIPTS.conform(events_df.dropna(subset="fetched_at"))
    new_statuses_df = filter_new_keys(
        events_df.dropna(subset="date_set").drop("fetched_at"), existing_df, _ROW
    )
    affected_df = lookup(
        existing_df, new_receipts_df.select(*_MESSAGE).distinct(), _MESSAGE, "left_semi"
    )
    candidates_df = checkpoint(
        affected_df.unionByName(new_statuses_df, allowMissingColumns=True)
    )

    receipts_df = store.read_days(schemas.RECEIPTS, *date_range).unionByName(
        new_receipts_df
    )
    receipts_df = lookup(
        receipts_df, candidates_df.select(*_MESSAGE).distinct(), _MESSAGE, "left_semi"
    )
    ack_time = when(col("received_at") <= _ack_deadline(), col("received_at"))
    matched_df = with_first_receipt(candidates_df, receipts_df).withColumn(
        "acknowledged_at", least("acknowledged_at", ack_time)
    )
    matched_df = checkpoint(matched_df)
    txn.append(schemas.RECEIPTS, new_receipts_df)
    txn.upsert(schemas.DELIVERIES, matched_df)
    views.AWAITED_DELIVERIES.save(txn)
    retries_df = store.read_days(schemas.DELIVERY_RETRIES, *date_range)
    txn.delete(
        schemas.DELIVERY_RETRIES,
        retries_df.join(matched_df.dropna(subset="acknowledged_at"), _ROW, "left_semi"),
    )


def flag_overdue(store: Store, as_of: datetime) -> None:
    """Add statuses with no receipt within ``ACK_TIMEOUT`` to the retry table, skipping those already in it."""
    overdue_df = views.AWAITED_DELIVERIES.read(store).where(_ack_deadline() < at(as_of))
    unflagged_df = checkpoint(
        filter_new_keys(overdue_df, store.read(schemas.DELIVERY_RETRIES), _ROW)
    )
    if not unflagged_df.isEmpty():
        with store.transaction() as txn:
            txn.append(schemas.DELIVERY_RETRIES, unflagged_df)


def get_delivery_states(store: Store) -> DataFrame:
    """Return every unsent journal row seen so far, with its state: ``acknowledged``, ``overdue`` or ``waiting``."""
    flags_df = store.read(schemas.DELIVERY_RETRIES).select(
        *_ROW, lit(True).alias("is_flagged")
    )
    state = when(isnotnull("acknowledged_at"), "acknowledged").when(
        col("is_flagged"), "overdue"
    )
    deliveries_df = store.read(schemas.DELIVERIES).join(flags_df, _ROW, "left")
    return deliveries_df.select(
        *_ROW, "date_set", "acknowledged_at", state.otherwise("waiting").alias("state")
    )
