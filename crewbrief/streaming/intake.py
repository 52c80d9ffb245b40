"""Create assignments from a streaming work feed, which repeats the same items at every poll."""

from collections.abc import Callable, Iterable
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crewbrief import schemas
from crewbrief.plans import intake
from crewbrief.plans.poll import poll_at
from crewbrief.plans.run import Run
from crewbrief.sources.store import Transaction
from crewbrief.streaming.sink import Clock, start_feed_stream, wall_clock


def start_intake(
    run: Run,
    external_feed_df: DataFrame | None,
    clock: Clock = wall_clock,
    interval: str | None = None,
    then: Callable[[], None] | None = None,
    enrol_everyone: bool = False,
) -> StreamingQuery:
    """Run the intake job on the replies that polls land in the store, and on those in ``external_feed_df``.

    Items are deduplicated against the assignments table. There is no watermark, so an item is ingested
    exactly once, however late it arrives and however long it is repeated. The stream and the batch job
    share one offset into the landed replies, so each reply is processed by only one of them.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        intake.take_in(run.at(clock()), txn, batch_df, enrol_everyone)

    locks = [run.store.master_lock, run.store.lock]
    return start_feed_stream(
        run.store,
        intake.READER,
        schemas.WORK_FEED,
        external_feed_df,
        process_batch,
        interval,
        then,
        locks,
    )


def poll_and_ingest(
    run: Run,
    poll_times: Iterable[datetime],
    external_feed_df: DataFrame | None = None,
    polls_at_once: int = 1,
    interval: str = "500 milliseconds",
) -> None:
    """Poll at each of ``poll_times`` while an intake query ingests the replies, and block until all are processed.

    ``poll_times`` may block until each hour is reached. Intake runs as of the latest poll time, and
    enrols the person named in each item, even if its assignment belongs to someone else.
    """
    now = run.as_of
    query = start_intake(
        run, external_feed_df, lambda: now, interval, enrol_everyone=True
    )
    try:
        for batch_times in batched(poll_times, polls_at_once):
            now = max(batch_times)
            poll_at(run, batch_times)
            if error := query.exception():
                raise error
        query.processAllAvailable()
    finally:
        query.stop()
