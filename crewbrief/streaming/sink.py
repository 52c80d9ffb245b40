"""Apply a stream's micro-batches to a store exactly once."""

import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crewbrief.operators.lookups import union_all
from crewbrief.schemas import Table
from crewbrief.session import new_temp_path
from crewbrief.sources.offsets import read_incremental
from crewbrief.sources.store import Store, Transaction

Clock = Callable[[], datetime]


def wall_clock() -> datetime:
    return datetime.now().replace(microsecond=0)


def as_clock(time_source: datetime | Clock) -> Clock:
    return time_source if callable(time_source) else lambda: time_source


def start_periodic_job(
    spark: SparkSession, interval: str, job: Callable[[], None]
) -> StreamingQuery:
    """Run a job with no input stream, such as a poll, immediately and then on a processing-time trigger."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = ticks.writeStream.foreachBatch(lambda _tick, _batch_id: job())
    return (
        writer.option("checkpointLocation", new_temp_path(spark, "trigger"))
        .trigger(processingTime=interval)
        .start()
    )


def start_transactional_sink(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    then: Callable[[], None] | None = None,
    locks: Sequence[AbstractContextManager] = (),
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch`` inside a transaction.

    The query triggers every ``interval``, such as ``"1 minute"``; without one, it processes the
    available input and stops. The batch ID is committed together with the batch's changes, so an
    already committed batch is skipped when Spark replays it after a restart. ``then`` runs after
    every batch, including replays, so it must be idempotent. Both callbacks run while holding
    ``locks``, which defaults to the briefing tables' lock.
    """
    batch_id_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as lock_stack:
            for lock in locks or [store.lock]:
                lock_stack.enter_context(lock)
            if store.mark(batch_id_key) != batch_id:
                with store.transaction() as txn:
                    process_batch(txn, batch_df)
                    if txn.writes or txn.marks:
                        txn.mark(batch_id_key, batch_id)
            if then:
                then()

    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.folder}/streams/{name}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def start_feed_stream(
    store: Store,
    consumer_name: str,
    feed: Table,
    external_df: DataFrame | None,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    then: Callable[[], None] | None = None,
    locks: Sequence[AbstractContextManager] = (),
) -> StreamingQuery:
    """Run :func:`start_transactional_sink` on a feed's external response stream and the responses landed by jobs.

    Spark checkpoints the offset of ``external_df``. The offset of the landed responses is committed with
    each batch under ``consumer_name``, and every new store version triggers a batch that checks for more.
    ``then`` runs after the first batch and after each batch that contains responses.
    """
    callback_pending = True

    def process_sources(txn: Transaction, batch_df: DataFrame) -> None:
        nonlocal callback_pending
        landed = read_incremental(store, feed, consumer_name, follow_input=False)
        source_dfs = [] if external_df is None or batch_df.isEmpty() else [batch_df]
        if landed.rows is not None:
            source_dfs.append(landed.rows)
            landed.commit(txn)
        if source_dfs:
            callback_pending = True
            process_batch(txn, union_all(source_dfs))

    def run_pending_callback() -> None:
        nonlocal callback_pending
        if callback_pending and then:
            then()
        callback_pending = False

    if external_df is None:
        return start_transactional_sink(
            store,
            f"{consumer_name}_landed",
            store.commits(),
            process_sources,
            interval,
            run_pending_callback,
            locks,
        )
    combined_df = external_df.unionByName(
        store.commits(), allowMissingColumns=True
    ).dropna(subset="seq")
    return start_transactional_sink(
        store,
        consumer_name,
        combined_df,
        process_sources,
        interval,
        run_pending_callback,
        locks,
    )


def stop_gracefully(queries: Sequence[StreamingQuery]) -> None:
    """Stop each query after its current batch, so no service call is interrupted before its response is persisted."""
    for query in queries:
        last_progress = query.lastProgress
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and query.lastProgress == last_progress
        ):
            time.sleep(0.1)
        query.stop()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the rest."""
    try:
        while running := [query for query in queries if not query.awaitTermination(1)]:
            queries = running
    finally:
        for query in queries:
            query.stop()
