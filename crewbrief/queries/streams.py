"""Run each streaming query until it has processed all available input files, and return its output.

``files_per_batch`` limits the number of input files per micro-batch. ``complete_until`` is the timestamp
through which all results have landed, or a clock that returns it. An assignment closes as soon as the
stream has read the results that decide it, and the others stay open until a later call. If it is omitted,
the input directory is assumed to be complete, and deadlines are evaluated up to ``as_of``.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crewbrief import schemas
from crewbrief.config import Endpoints
from crewbrief.functions.outcomes import is_not_deleted
from crewbrief.operators import sightings
from crewbrief.operators.lookups import lookup
from crewbrief.plans import poll
from crewbrief.queries.defaults import EXAMPLE_ENDPOINTS, RUN_TIME, open_run, open_store
from crewbrief.queries.intake import created_assignments
from crewbrief.sources import snapshots
from crewbrief.sources.transport import Transport
from crewbrief.streaming import deliveries, lifecycle, outcomes
from crewbrief.streaming.feed_health import start_feed_health
from crewbrief.streaming.intake import poll_and_ingest, start_intake
from crewbrief.streaming.master_data import start_merge
from crewbrief.streaming.sink import Clock, as_clock, await_all

# Each batch of recorded polls costs one scan of the recorded feed.
_RECORDED_POLLS_PER_BATCH = 48


def stream_merge(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge staff pages as they arrive, and return the staff table."""
    store = open_store(spark, data_dir, state_dir)
    form = snapshots.STAFF
    start_merge(
        store, store.inputs.stream(schemas.MASTER_FEED, files_per_batch), form
    ).awaitTermination()
    return store.read(form.table).select(
        *form.fields.values(), (~is_not_deleted()).alias("is_deleted"), "login"
    )


def stream_intake(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest work items as they arrive, and return the assignments created from them."""
    run = open_run(spark, data_dir, state_dir, as_of)
    store = run.store
    start_intake(
        run, store.inputs.stream(schemas.WORK_FEED, files_per_batch), lambda: as_of
    ).awaitTermination()
    enriched = lookup(
        created_assignments(store),
        store.read(schemas.JOB_TYPES).select("jp_id", "jpnum"),
        ["jp_id"],
    )
    enriched = lookup(
        enriched,
        store.read(schemas.PERSONS).select("personal_id", "person_id"),
        ["personal_id"],
    )
    return enriched.select(
        "jp_instructions_id",
        "work_date",
        "jpnum",
        "person_id",
        "jp_id",
        "personal_id",
        "sdo_mmember_id",
        "status",
    )


def stream_poll_intake(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    poll_times: Iterable[datetime] | None = None,
    endpoints: Endpoints = EXAMPLE_ENDPOINTS,
    transport: Transport | None = None,
    follow_input: bool = False,
) -> DataFrame:
    """Poll the active crews, stream the replies into intake, and return each item version with its enrolment.

    By default there is one poll per hour of the input work feed. Without a ``transport``, that feed is replayed
    in place of the service. With ``follow_input``, it is also ingested directly as an external feed.
    """
    run = open_run(spark, data_dir, state_dir, endpoints=endpoints, transport=transport)
    poll_schedule = poll.recorded_hours(run.store) if poll_times is None else poll_times
    external_feed = run.store.inputs.stream(schemas.WORK_FEED) if follow_input else None
    poll_and_ingest(
        run,
        poll_schedule,
        external_feed,
        polls_at_once=1 if transport else _RECORDED_POLLS_PER_BATCH,
    )
    return sightings.added_up(run.store.read(schemas.ITEM_SIGHTINGS))


def stream_outcomes(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    complete_until: datetime | Clock | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Close assignments as results arrive, and return the closings."""
    run = open_run(spark, data_dir, state_dir, as_of)
    replies = run.store.inputs.stream(schemas.SERVICE_REPLIES, files_per_batch)
    completeness_clock = as_clock(complete_until or as_of)
    outcomes.start_outcomes(
        run, replies, lambda: as_of, completeness_clock
    ).awaitTermination()
    outcomes.finalize_outcomes(run, complete_until and completeness_clock())
    return run.store.read(schemas.CLOSINGS)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count replies, failures and items per road and hour as the work feed arrives."""
    store = open_store(spark, data_dir, state_dir)
    start_feed_health(
        store, store.inputs.stream(schemas.WORK_FEED, files_per_batch)
    ).awaitTermination()
    return store.read(schemas.FEED_HEALTH)


def stream_delivery_match(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match unsent statuses with acknowledgements as both arrive, and return their state at ``as_of``."""
    store = open_store(spark, data_dir, state_dir)
    journal = store.inputs.stream(schemas.STATUS_JOURNAL, files_per_batch)
    replies = store.inputs.stream(schemas.SERVICE_REPLIES, files_per_batch)
    deliveries.start_delivery_match(
        store, journal, replies, lambda: as_of
    ).awaitTermination()
    deliveries.flag_overdue(store, as_of)
    return deliveries.get_delivery_states(store)


def stream_lifecycle(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    endpoints: Endpoints = EXAMPLE_ENDPOINTS,
    transport: Transport | None = None,
    send: bool = True,
    complete_until: datetime | Clock | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Create, close and report assignments as both feeds arrive, and return the state of each status message."""
    run = open_run(spark, data_dir, state_dir, as_of, endpoints, transport)
    feeds = (
        run.store.inputs.stream(feed, files_per_batch)
        for feed in (schemas.WORK_FEED, schemas.SERVICE_REPLIES)
    )
    completeness_clock = as_clock(complete_until or as_of)
    await_all(
        lifecycle.start_lifecycle(run, *feeds, lambda: as_of, completeness_clock, send)
    )
    lifecycle.finalize_lifecycle(run, send, complete_until and completeness_clock())
    return lifecycle.get_message_states(run, send)
