"""Intake queries: plan the poll, and derive persons, job types, sessions and assignments from work items."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from crewbrief import schemas
from crewbrief.config import Endpoints
from crewbrief.functions import outcomes
from crewbrief.operators import (
    enrolment,
    identity,
    journal,
    keys,
    log_events,
    registries,
    requests,
)
from crewbrief.operators.lookups import ARRIVAL_ORDER, first_per_key
from crewbrief.plans import cycle, intake, master_data, poll
from crewbrief.plans.enrolment_retry import retry_enrolments
from crewbrief.plans.intake import Intake
from crewbrief.queries.defaults import (
    EXAMPLE_ENDPOINTS,
    POLL_TIME,
    RUN_TIME,
    open_run,
    open_store,
)
from crewbrief.schemas import Table
from crewbrief.session import checkpoint, run_in_parallel
from crewbrief.sources import settings, views
from crewbrief.sources.services import RecordedServices
from crewbrief.sources.store import Store
from crewbrief.sources.transport import Transport
from crewbrief.sources.work_items import REQUEST_KEYS, extract_valid_items

_PERSON_FIELDS = ("personid", "tpperson", "displayname")


def _read_usable_items(store: Store, *fields: str) -> DataFrame:
    return extract_valid_items(store.read(schemas.WORK_FEED), fields)


def active_crews(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the crews to poll under the current settings, with their road and road group."""
    return poll.crews_to_poll(open_store(spark, data_dir, state_dir))


def crew_days(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    poll_time: datetime = POLL_TIME,
) -> DataFrame:
    """Return one row per active crew and polled day: today, plus tomorrow for evening polls."""
    return requests.crew_days(active_crews(spark, data_dir, state_dir), poll_time)


def request_keys(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the work-order service's identifiers for every stored crew and its enterprise."""
    crews = open_store(spark, data_dir, state_dir).read(schemas.CREWS)
    return requests.with_request_keys(crews.select(*schemas.CREWS.keys))


def work_request_encode(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    poll_time: datetime = POLL_TIME,
    endpoints: Endpoints = EXAMPLE_ENDPOINTS,
) -> DataFrame:
    """Plan a poll: write and return one SOAP request per active crew and day."""
    store = open_store(spark, data_dir, state_dir)
    planned_requests = requests.work_requests(
        poll.crews_to_poll(store), poll_time, endpoints.work_namespace
    )
    with store.transaction() as txn:
        txn.replace(schemas.WORK_REQUESTS, planned_requests)
    return store.read(schemas.WORK_REQUESTS)


def intake_ready(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    sync_ended: bool = False,
) -> DataFrame:
    """Report whether intake can start or must wait for the initial staff sync."""
    store = open_store(spark, data_dir, state_dir)
    current_settings = settings.get_current_settings(
        settings.parse_job_settings_versions(store.read(schemas.SETTINGS_DOCS))
    )
    return cycle.intake_readiness(
        store.read(schemas.STAFF), current_settings, sync_ended
    )


def _register_new_rows(store: Store, table: Table, new_rows: DataFrame) -> DataFrame:
    existing_rows = store.read(table)
    with store.transaction() as txn:
        txn.append(table, new_rows)
    return existing_rows.withColumn("is_new", lit(False)).unionByName(
        new_rows.withColumn("is_new", lit(True))
    )


def register_persons(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Insert new persons from the work items with dense surrogate keys, and return the full registry."""
    store = open_store(spark, data_dir, state_dir)
    new_rows = registries.build_new_persons(
        _read_usable_items(store, *_PERSON_FIELDS), store.read(schemas.PERSONS)
    )
    registry = _register_new_rows(store, schemas.PERSONS, new_rows)
    return registry.select(
        "personal_id", "person_id", "pred_id", "podr_id", "fio", "tpperson", "is_new"
    )


def register_job_types(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Insert stub rows for new job codes in the work items, and return the full catalogue."""
    store = open_store(spark, data_dir, state_dir)
    new_rows = registries.build_new_job_types(
        _read_usable_items(store, "jpnum"), store.read(schemas.JOB_TYPES)
    )
    return _register_new_rows(store, schemas.JOB_TYPES, new_rows)


def dense_keys(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the surrogate key that each new person in the work items would be assigned. Writes nothing."""
    store = open_store(spark, data_dir, state_dir)
    new_rows = registries.build_new_persons(
        _read_usable_items(store, *_PERSON_FIELDS), store.read(schemas.PERSONS)
    )
    return new_rows.select("person_id", "personal_id")


def next_key(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the next status index for each assignment in the journal."""
    status_journal = open_store(spark, data_dir, state_dir).read(schemas.STATUS_JOURNAL)
    return status_journal.groupBy("jp_instructions_id").agg(
        keys.next_key("status_index", start=0).alias("next_index")
    )


def content_lookup(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each work item's job type and whether it requires a briefing."""
    store = open_store(spark, data_dir, state_dir)
    items = _read_usable_items(store, "jpnum").select(
        "jp_instructions_id", *ARRIVAL_ORDER, "jpnum"
    )
    enriched = registries.with_job_type(
        first_per_key(items, ["jp_instructions_id"]), store.read(schemas.JOB_TYPES)
    )
    return enriched.select(
        "jp_instructions_id",
        "jpnum",
        "jp_id",
        "name",
        "sdo_content_id",
        outcomes.requires_briefing().alias("needs_briefing"),
    )


def person_link(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Resolve each worker's learning id, saving new links and logging persons who remain unlinked."""
    run = open_run(spark, data_dir, state_dir, as_of)
    stages = Intake(
        run,
        _read_usable_items(run.store, *_PERSON_FIELDS).drop(
            "jp_instructions_id", "work_date"
        ),
    )
    with run.store.transaction() as txn:
        stages.save_persons(txn)
        run.log(txn, log_events.unlinked_person_events(stages.links, as_of))
    links = stages.links.withColumnRenamed("personid", "person_id")
    return links.select(
        "person_id", "link_source", "sdo_person_id", "tpperson", "email"
    )


def backfill_contacts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill staff rows with the personnel number and email of newly linked persons."""
    store = open_store(spark, data_dir, state_dir)
    person_items = _read_usable_items(store, *_PERSON_FIELDS).drop(
        "jp_instructions_id", "work_date"
    )
    items = checkpoint(registries.deduplicate_items(person_items))
    persons = store.read(schemas.PERSONS)
    new_links = enrolment.filter_new_links(
        enrolment.link_people(items, persons, RecordedServices(store).find_persons)
    )
    staff = checkpoint(
        identity.backfill_contacts(
            store.read(schemas.STAFF), checkpoint(new_links), as_of
        )
    )
    with store.transaction() as txn:
        txn.upsert(schemas.STAFF, staff.where("updated"))
    return staff.select(*schemas.STAFF.keys, "tpperson", "email", "modified", "updated")


def register_sessions(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    endpoints: Endpoints = EXAMPLE_ENDPOINTS,
) -> DataFrame:
    """Get or create a session per job type and day, marking each as ``stored``, ``created`` or ``failed``."""
    run = open_run(spark, data_dir, state_dir, endpoints=endpoints)
    stored = enrolment.get_stored_sessions(run.store.read(schemas.BRIEFING_SESSIONS))
    stages = Intake(
        run,
        _read_usable_items(run.store, "jpnum").select(
            "jpnum", "work_date", *ARRIVAL_ORDER
        ),
    )
    with run.store.transaction() as txn:
        intake.save_sessions(run, txn, stages.new_sessions)
    state = when(col("sdo_measure_id").isNull(), "failed").otherwise("created")
    attempted = stages.attempted_sessions.select(*stored.columns, state.alias("state"))
    return stored.withColumn("state", lit("stored")).unionByName(attempted)


def enrol(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """For each work item without an enrolled assignment, return its enrolment or the reason it has none."""
    store = open_store(spark, data_dir, state_dir)
    services = RecordedServices(store)
    job_types = store.read(schemas.JOB_TYPES)
    stored_sessions = store.read(schemas.BRIEFING_SESSIONS)
    items = checkpoint(
        registries.deduplicate_items(_read_usable_items(store, *intake.ITEM_FIELDS))
    )
    missing_sessions = enrolment.find_missing_sessions(
        items, job_types, stored_sessions
    )
    tasks = (
        lambda: checkpoint(
            enrolment.link_people(
                items, store.read(schemas.PERSONS), services.find_persons
            )
        ),
        lambda: checkpoint(
            enrolment.create_sessions(missing_sessions, services.create_sessions)
        ),
    )
    links, new_sessions = run_in_parallel(spark, tasks)
    sessions = enrolment.get_stored_sessions(stored_sessions.unionByName(new_sessions))
    pending = enrolment.find_unassigned_items(
        items, store.read(schemas.ASSIGNMENTS).where(outcomes.is_enrolled())
    )
    enrolled = enrolment.enrol(pending, job_types, sessions, links, services.enrol)
    return enrolled.drop(*ARRIVAL_ORDER, "jp_id", "personal_id", "work_date")


def insert_assignments(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the work items that the next intake will insert: the first occurrence of each id with no assignment."""
    store = open_store(spark, data_dir, state_dir)
    items = _read_usable_items(store, "jpnum", "personid").select(
        "jp_instructions_id", *ARRIVAL_ORDER, *REQUEST_KEYS, "jpnum", "personid"
    )
    deduplicated = checkpoint(first_per_key(items, ["jp_instructions_id"]))
    return deduplicated.join(
        views.ASSIGNMENT_IDS.around(store, deduplicated),
        "jp_instructions_id",
        "left_anti",
    )


def initial_status(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the expected initial journal status of each stored assignment."""
    return journal.build_initial_statuses(
        open_store(spark, data_dir, state_dir).read(schemas.ASSIGNMENTS)
    )


def created_assignments(store: Store) -> DataFrame:
    """Return the assignments that are in the store but not in its input, each with its initial ``status``."""
    initial = store.at_version(0).read(schemas.ASSIGNMENTS)
    created = store.read(schemas.ASSIGNMENTS).join(
        initial, "jp_instructions_id", "left_anti"
    )
    status = outcomes.initial_status().alias("status")
    return created.select(
        "jp_instructions_id",
        "jp_id",
        "personal_id",
        "sdo_mmember_id",
        "work_date",
        status,
    )


def intake_assignments(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Run the intake job and return the assignments that it has created."""
    run = open_run(spark, data_dir, state_dir, as_of)
    intake.intake_assignments(run)
    return created_assignments(run.store)


def poll_work(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    poll_time: datetime = RUN_TIME,
    endpoints: Endpoints = EXAMPLE_ENDPOINTS,
    transport: Transport | None = None,
) -> DataFrame:
    """Merge pending snapshots, poll work for the resulting active crews, and return each call's outcome."""
    run = open_run(spark, data_dir, state_dir, poll_time, endpoints, transport)
    master_data.sync_master_data(run.store)
    return poll.poll_work(run)


def enrolment_retry(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    endpoints: Endpoints = EXAMPLE_ENDPOINTS,
    transport: Transport | None = None,
) -> DataFrame:
    """Retry the assignments stored without an enrolment, and report the reason for any that still fail."""
    return retry_enrolments(
        open_run(spark, data_dir, state_dir, as_of, endpoints, transport)
    )
