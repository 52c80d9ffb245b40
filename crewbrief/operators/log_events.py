"""Build log table rows for job activity and rejected input.

An event is keyed by its name, reference and timestamp. All three come from the data or the run time,
never the wall clock, so reruns are idempotent: they produce the same events and append no duplicates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    format_string,
    isnull,
    lit,
    size,
    when,
)

from crewbrief.codes import MODULE_ID, LogCode
from crewbrief.functions.times import at

_SECTION_CODES = {
    "master": LogCode.MASTER_DATA,
    "work": LogCode.WORK_ORDERS,
    "learning": LogCode.LEARNING,
}


def _build_events(
    df: DataFrame,
    code: int | Column,
    event: str,
    ref_columns: list[str],
    message: Column,
    logged_at: datetime | None = None,
) -> DataFrame:
    return df.select(
        (col("fetched_at") if logged_at is None else at(logged_at)).alias("logged_at"),
        lit(MODULE_ID).alias("module_id"),
        lit(code).alias("code"),
        lit(event).alias("event"),
        concat_ws(":", *ref_columns).alias("ref"),
        message.alias("message"),
    )


def run_event(
    spark: SparkSession, as_of: datetime, event: str, ref: str, message: str
) -> DataFrame:
    """Build a single run-level event."""
    single_row = spark.range(1, numPartitions=1).select(lit(ref).alias("ref"))
    return _build_events(
        single_row, LogCode.MODULE, event, ["ref"], lit(message), as_of
    )


def bad_settings_events(versions: DataFrame) -> DataFrame:
    message = format_string("Document %s skipped: %s", "docform_id", "problem")
    return _build_events(
        versions.dropna(subset="problem"),
        LogCode.MODULE,
        "bad_settings",
        ["seq"],
        message,
    )


def section_switch_events(section_changes: DataFrame) -> DataFrame:
    code = coalesce(
        *(
            when(col("section") == section, code)
            for section, code in _SECTION_CODES.items()
        )
    )
    message = format_string(
        "Document %s switches %s %s", "docform_id", "section", "switched"
    )
    return _build_events(
        section_changes.dropna(subset="switched"),
        code,
        "switch",
        ["seq", "section"],
        message,
    )


def bad_page_events(decoded_pages: DataFrame) -> DataFrame:
    message = concat_ws(
        ": ",
        format_string("Page of form %s has no rows", "form_id"),
        "problem",
        "error",
    )
    return _build_events(
        decoded_pages.dropna(subset="problem"),
        LogCode.MASTER_DATA,
        "bad_page",
        ["seq"],
        message,
    )


def rejected_row_events(rejected: DataFrame) -> DataFrame:
    message = format_string(
        "Row of form %s skipped: %s is '%s'", "form_id", "field_name", "field_value"
    )
    return _build_events(
        rejected, LogCode.MASTER_DATA, "rejected_row", ["seq", "pos"], message
    )


def snapshot_received_events(row_counts: DataFrame) -> DataFrame:
    message = format_string("Snapshot holds %s rows", "total")
    return _build_events(
        row_counts, LogCode.MASTER_DATA, "summary", ["form_id"], message
    )


def snapshot_merged_events(summary: DataFrame) -> DataFrame:
    """Build merge summary events. ``last_seq`` distinguishes runs when a snapshot's pages arrive incrementally."""
    message = format_string(
        "%s: %s inserted, %s updated, %s rejected of %s rows",
        "table_name",
        "inserted",
        "updated",
        "rejected",
        "total",
    )
    return _build_events(
        summary, LogCode.MASTER_DATA, "merged", ["table_name", "last_seq"], message
    )


def bad_work_reply_events(replies: DataFrame) -> DataFrame:
    prefix = format_string(
        "No work items for crew %s:%s on %s",
        "pred_id",
        "podr_id",
        col("work_date").cast("string"),
    )
    message = concat_ws(": ", prefix, "problem", "detail")
    return _build_events(
        replies.dropna(subset="problem"),
        LogCode.WORK_ORDERS,
        "bad_reply",
        ["seq"],
        message,
    )


def poll_intake_events(replies: DataFrame, as_of: datetime) -> DataFrame:
    """Build one event per work date counting crews polled and items received, from deduplicated replies."""
    totals = replies.groupBy("work_date").agg(
        count_distinct("pred_id", "podr_id").alias("crews"),
        F.sum(size("items") * col("copies")).alias("n_items"),
        F.sum(when(isnull("problem"), 0).otherwise(col("copies"))).alias("n_bad"),
        F.max("last_seq").alias("last_seq"),
    )
    message = format_string(
        "%s crews asked, %s items received, %s bad replies", "crews", "n_items", "n_bad"
    )
    return _build_events(
        totals, LogCode.WORK_ORDERS, "intake", ["work_date", "last_seq"], message, as_of
    )


def group_poll_events(polled: DataFrame) -> DataFrame:
    """Build one event per poll and road group counting crews polled and items received."""
    totals = polled.groupBy("fetched_at", "group_no").agg(
        count_distinct("pred_id", "podr_id").alias("crews"),
        F.sum("n_items").alias("n_items"),
    )
    message = format_string(
        "Road group %s: %s crews asked, %s items received",
        "group_no",
        "crews",
        "n_items",
    )
    return _build_events(totals, LogCode.WORK_ORDERS, "poll", ["group_no"], message)


def failed_enrolment_events(attempts: DataFrame, as_of: datetime) -> DataFrame:
    message = format_string(
        "Assignment %s is still not enrolled: %s", "jp_instructions_id", "outcome"
    )
    failed = attempts.where(col("outcome") != "enrolled")
    return _build_events(
        failed, LogCode.LEARNING, "not_enrolled", ["jp_instructions_id"], message, as_of
    )


def bad_person_reply_events(decoded_persons: DataFrame) -> DataFrame:
    rejected = decoded_persons.where(col("outcome") != "accepted")
    message = format_string(
        "Personnel number %s not resolved: %s", "tpperson", "outcome"
    )
    return _build_events(rejected, LogCode.LEARNING, "bad_person", ["seq"], message)


def unlinked_person_events(links: DataFrame, as_of: datetime) -> DataFrame:
    unlinked = links.where(col("link_source") == "none")
    message = format_string(
        "The learning service knows no personnel number of person '%s'", "personid"
    )
    return _build_events(
        unlinked, LogCode.LEARNING, "unlinked", ["personid"], message, as_of
    )


def deliveries(delivery_states: DataFrame, as_of: datetime) -> DataFrame:
    outcome = when(col("state") == "sent_now", "acknowledged").otherwise(
        "still pending"
    )
    message = format_string(
        "Status %s of assignment %s is %s", "status", "jp_instructions_id", outcome
    )
    ref_columns = ["jp_instructions_id", "status_index", "state"]
    return _build_events(
        delivery_states, LogCode.WORK_ORDERS, "delivery", ref_columns, message, as_of
    )
