"""Outbound queries: signed learning-service requests, lookups, and status updates for the work-order service."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crewbrief import schemas
from crewbrief.config import Endpoints
from crewbrief.functions.outcomes import is_enrolled
from crewbrief.operators import enrolment, journal, requests, transitions
from crewbrief.operators.lookups import lookup, union_all
from crewbrief.plans import delivery, reconcile
from crewbrief.queries.defaults import EXAMPLE_ENDPOINTS, RUN_TIME, open_run, open_store
from crewbrief.session import checkpoint
from crewbrief.sources import services, settings
from crewbrief.sources.transport import Transport, call_service
from crewbrief.sources.work_items import extract_valid_items


def _find_missing_sessions(
    spark: SparkSession, data_dir: str, state_dir: str | None
) -> DataFrame:
    store = open_store(spark, data_dir, state_dir)
    items = extract_valid_items(store.read(schemas.WORK_FEED), ["jpnum"])
    return enrolment.find_missing_sessions(
        items, store.read(schemas.JOB_TYPES), store.read(schemas.BRIEFING_SESSIONS)
    )


def _filter_persons_to_look_up(persons: DataFrame) -> DataFrame:
    return persons.where(
        col("sdo_person_id").isNull() & (col("tpperson") != "")
    ).select("personal_id", "tpperson")


def session_spec(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the content, title, start and end of each briefing session that has yet to be created."""
    return requests.build_session_specs(
        _find_missing_sessions(spark, data_dir, state_dir), as_of
    ).drop("name")


def session_requests(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    endpoints: Endpoints = EXAMPLE_ENDPOINTS,
) -> DataFrame:
    """Build the signed requests that create the missing briefing sessions."""
    requests_df = requests.create_session_requests(
        _find_missing_sessions(spark, data_dir, state_dir), endpoints, as_of
    )
    return requests_df.select("jp_id", "work_date", "title", "sign", "url")


def sign_requests(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    endpoints: Endpoints = EXAMPLE_ENDPOINTS,
) -> DataFrame:
    """Build the distinct signed requests required by the stored state, excluding session creation."""
    store = open_store(spark, data_dir, state_dir)
    persons = store.read(schemas.PERSONS)
    unenrolled = store.read(schemas.ASSIGNMENTS).where(~is_enrolled())
    sessions = enrolment.get_stored_sessions(store.read(schemas.BRIEFING_SESSIONS))
    person_ids = persons.select("personal_id", "sdo_person_id").dropna()
    enrollable = lookup(
        lookup(unenrolled, sessions, enrolment.SESSION_KEY, "inner"),
        person_ids,
        ["personal_id"],
        "inner",
    )
    request_specs = {
        "find_person": (
            requests.find_person_requests,
            _filter_persons_to_look_up(persons).select("tpperson"),
        ),
        "add_to_group": (
            requests.add_to_group_requests,
            sessions.select("sdo_measure_id"),
        ),
        "enrol": (requests.enrol_requests, enrollable.select(*enrolment.ENROLMENT_KEY)),
        "get_result": (
            requests.get_result_requests,
            reconcile.open_assignments(store).select("sdo_mmember_id"),
        ),
    }
    return union_all(
        build_requests(keys_df.distinct(), endpoints).select(
            lit(kind).alias("kind"), "method", "url", "sign"
        )
        for kind, (build_requests, keys_df) in request_specs.items()
    )


def service_lookup(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    transport: Transport | None = None,
    endpoints: Endpoints = EXAMPLE_ENDPOINTS,
) -> DataFrame:
    """Look up each unlinked person by personnel number and return the service's raw reply.

    Each number is requested once, through ``transport`` if given, otherwise from the recorded
    replies. Replies are persisted before they are used.
    """
    store = open_store(spark, data_dir, state_dir)

    def fetch_replies(keys_df: DataFrame) -> DataFrame:
        if transport is not None:
            return call_service(
                requests.find_person_requests(keys_df, endpoints),
                transport,
                endpoints.connections,
            )
        recorded_replies = store.read(schemas.SERVICE_REPLIES).where(
            col("kind") == "person"
        )
        return services.replay_recorded_replies(
            keys_df.select("tpperson"), recorded_replies
        )

    unlinked_persons = _filter_persons_to_look_up(store.read(schemas.PERSONS))
    keys_df = unlinked_persons.select("tpperson")
    table = schemas.PERSON_LOOKUPS
    services.fetch_and_store_replies(
        store,
        table,
        keys_df,
        table.keys,
        fetch_replies,
        endpoints.calls_per_commit,
        store.read(table),
    )
    joined_df = lookup(unlinked_persons, store.read(table), table.keys)
    return joined_df.select("personal_id", "tpperson", "body", "error")


def journal_append(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Append missing initial statuses and reportable outcomes to the journal, and return the full journal."""
    run = open_run(spark, data_dir, state_dir, as_of)
    store = run.store
    existing_df = run.store.read(schemas.STATUS_JOURNAL)
    outcomes = checkpoint(
        transitions.get_reportable_outcomes(reconcile.decisions(store, as_of))
    )
    statuses = journal.build_initial_statuses(
        store.read(schemas.ASSIGNMENTS)
    ).unionByName(outcomes)
    with store.transaction() as txn:
        new_df = delivery.journal_statuses(run, txn, statuses)
    df = (
        existing_df.distinct()
        .withColumn("is_new", lit(False))
        .unionByName(new_df.withColumn("is_new", lit(True)))
    )
    return df.select(
        *schemas.STATUS_JOURNAL.keys,
        "status",
        "sdo_status_id",
        "date_set",
        "date_sent",
        "is_new",
    )


def journal_compact(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Write and return the compacted journal, with consecutive duplicate statuses collapsed."""
    store = open_store(spark, data_dir, state_dir)
    with store.transaction() as txn:
        txn.replace(
            schemas.COMPACT_JOURNAL,
            journal.compact_journal(store.read(schemas.STATUS_JOURNAL)),
        )
    return store.read(schemas.COMPACT_JOURNAL)


def status_outbox(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Queue one SOAP message per unsent status change, and return the outbox."""
    run = open_run(spark, data_dir, state_dir, as_of)
    delivery.queue_unsent(run)
    return run.store.read(schemas.OUTBOX)


def delivery_stamp(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the unsent journal rows that have a stored delivery receipt, with its timestamp. Read-only."""
    store = open_store(spark, data_dir, state_dir)
    unsent_df = checkpoint(delivery.unsent_rows(store).distinct())
    delivery_df = delivery.stamp_by_later_receipts(
        services.RecordedServices(store), unsent_df
    )
    return delivery_df.where(col("state") == "sent_now").drop("state")


def deliver_statuses(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Deliver unsent statuses if enabled in the settings, and return each journal row's delivery state."""
    run = open_run(spark, data_dir, state_dir, as_of)
    job_settings = settings.get_current_settings(
        settings.parse_job_settings_versions(run.store.read(schemas.SETTINGS_DOCS))
    )
    already_sent_df = (
        run.store.read(schemas.STATUS_JOURNAL).where(~journal.is_unsent()).distinct()
    )
    delivery_df = delivery.deliver_statuses(run, job_settings.work_enabled)
    df = already_sent_df.withColumn("state", lit("sent_before")).unionByName(
        delivery_df
    )
    return df.select(
        *schemas.STATUS_JOURNAL.keys, "status", "date_set", "date_sent", "state"
    )
