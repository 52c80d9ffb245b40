"""Queries that decode the work feed and the single-call service replies, and report on service health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewbrief import schemas
from crewbrief.plans import audit, poll
from crewbrief.queries.defaults import open_store
from crewbrief.reports import feeds
from crewbrief.sources import replies, settings, snapshots, work_items
from crewbrief.sources.store import Store


def _read_work_replies(store: Store, *fields: str) -> DataFrame:
    return work_items.decode_replies(store.read(schemas.WORK_FEED), fields)


def _read_distinct_work_replies(store: Store, *fields: str) -> DataFrame:
    feed = store.read(schemas.WORK_FEED)
    return work_items.decode_replies(work_items.deduplicate_replies(feed), fields)


def _read_service_replies(store: Store) -> DataFrame:
    return store.read(schemas.SERVICE_REPLIES)


def work_item_decode(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return one typed row per work item in every valid SOAP reply, including duplicates."""
    store = open_store(spark, data_dir, state_dir)
    items = work_items.explode_items(_read_work_replies(store, *work_items.ITEM_FIELDS))
    return items.select(
        "seq",
        "pos",
        *work_items.REQUEST_KEYS,
        "jp_instructions_id",
        *work_items.ITEM_FIELDS
    )


def person_decode(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Decode each person reply into its learning id and email, or its rejection reason."""
    store = open_store(spark, data_dir, state_dir)
    return replies.decode_persons(_read_service_replies(store)).drop("fetched_at")


def result_decode(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Decode each result reply into typed values, distinguishing failed calls from empty results."""
    store = open_store(spark, data_dir, state_dir)
    return replies.decode_results(_read_service_replies(store)).drop(
        "fetched_at", "body", "error"
    )


def created_id_decode(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the created id from each session and enrolment reply, or null if creation failed."""
    store = open_store(spark, data_dir, state_dir)
    return replies.decode_created_ids(_read_service_replies(store)).select(
        "seq", "kind", "created_id"
    )


def feed_errors(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Quarantine and return snapshot pages without rows and invalid work replies."""
    store = open_store(spark, data_dir, state_dir)
    pages = snapshots.parse_pages(store.read(schemas.MASTER_FEED))
    invalid_replies = work_items.decode_replies(store.read(schemas.WORK_FEED)).where(
        ~work_items.is_valid_reply()
    )
    with store.transaction() as txn:
        rejected = snapshots.build_page_quarantine_rows(pages).unionByName(
            work_items.build_work_quarantine_rows(invalid_replies)
        )
        txn.insert(schemas.QUARANTINE, rejected)
    is_reply_level_error = col("feed").isin("master", "work") & col("pos").isNull()
    return (
        store.read(schemas.QUARANTINE).where(is_reply_level_error).drop("pos", "body")
    )


def audit_log(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Log each snapshot's row count and all rejected feed records, and return the log."""
    store = open_store(spark, data_dir, state_dir)
    audit.audit_feeds(store)
    return store.read(schemas.LOG)


def first_per_key(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the first occurrence of each work item, with how often and for how long it recurred in polls."""
    feed = open_store(spark, data_dir, state_dir).read(schemas.WORK_FEED)
    return feeds.item_sightings(
        work_items.extract_valid_items(feed, ["jpnum", "personid"])
    )


def wire_dates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Strictly parse the work items' date strings and format them for both services."""
    store = open_store(spark, data_dir, state_dir)
    return feeds.parse_date_texts(
        work_items.explode_items(_read_distinct_work_replies(store, "targstartdate"))
    )


def intake_summary(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count crews polled and items received per work date and road group in the current settings."""
    store = open_store(spark, data_dir, state_dir)
    groups = settings.get_active_groups(
        settings.parse_job_settings_versions(store.read(schemas.SETTINGS_DOCS))
    )
    return feeds.intake_summary(
        _read_distinct_work_replies(store), store.read(schemas.ENTERPRISES), groups
    )


def poll_coverage(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report poll coverage per active crew and day, to help detect missed work."""
    store = open_store(spark, data_dir, state_dir)
    work_dates = store.read(schemas.WORK_FEED).select("work_date")
    return feeds.poll_coverage(
        _read_work_replies(store), poll.crews_to_poll(store), work_dates
    )


def feed_outages(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the work-order service's outage intervals per road, at hourly granularity."""
    store = open_store(spark, data_dir, state_dir)
    return feeds.outages(_read_work_replies(store), store.read(schemas.ENTERPRISES))
