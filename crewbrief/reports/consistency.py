"""Consistency checks between the stored tables, and against the latest work feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from crewbrief.codes import WorkStatus
from crewbrief.functions.outcomes import has_passed, is_closed, is_not_deleted
from crewbrief.functions.times import day_start
from crewbrief.operators.lookups import RECENCY_ORDER, last_per_key, lookup, union_all
from crewbrief.session import checkpoint
from crewbrief.sources.work_items import (
    DEDUP_KEYS,
    REQUEST_KEYS,
    decode_replies,
    is_valid_reply,
    has_item_id,
    explode_items,
)


def _find_orphans(
    relation: str, children: DataFrame, parents: DataFrame, join_keys: list[str]
) -> DataFrame:
    is_active = is_not_deleted() if "deleted" in parents.columns else lit(True)
    return (
        children.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("n_rows"))
        .join(parents.select(*join_keys, is_active.alias("live")), join_keys, "left")
        .where(~col("live").eqNullSafe(True))
        .select(
            lit(relation).alias("relation"),
            concat_ws(":", *join_keys).alias("parent_key"),
            when(col("live").isNull(), "missing").otherwise("deleted").alias("problem"),
            "n_rows",
        )
    )


def orphan_references(
    enterprises: DataFrame,
    crews: DataFrame,
    staff: DataFrame,
    persons: DataFrame,
    job_types: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Return each foreign key whose parent is missing or soft-deleted, with the count of active rows referencing it."""
    active_staff = staff.where(is_not_deleted())
    crew_keys = ["pred_id", "podr_id"]
    return union_all(
        [
            _find_orphans(
                "crew_enterprise",
                crews.where(is_not_deleted()),
                enterprises,
                ["pred_id"],
            ),
            _find_orphans("staff_enterprise", active_staff, enterprises, ["pred_id"]),
            _find_orphans("staff_crew", active_staff, crews, crew_keys),
            _find_orphans("person_crew", persons, crews, crew_keys),
            _find_orphans("assignment_person", assignments, persons, ["personal_id"]),
            _find_orphans("assignment_job_type", assignments, job_types, ["jp_id"]),
        ]
    )


def assignments_to_leavers(
    assignments: DataFrame, persons: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return the assignments of people whose staff rows were all soft-deleted before the start of the work date."""
    leavers = (
        staff.where(col("personid") != "")
        .groupBy(col("personid").alias("person_id"))
        .agg(
            F.max("deleted").alias("left_at"),
            bool_or(is_not_deleted()).alias("employed"),
        )
        .where(~col("employed"))
    )
    departures = lookup(persons, leavers, ["person_id"], "inner").select(
        "personal_id", "left_at"
    )
    return (
        lookup(assignments, departures, ["personal_id"], "inner")
        .where(col("left_at") < day_start(col("work_date")))
        .select(
            "jp_instructions_id",
            "personal_id",
            "work_date",
            "left_at",
            has_passed().alias("passed"),
        )
    )


def journal_audit(assignments: DataFrame, journal: DataFrame) -> DataFrame:
    """Audit the assignments against the status journal, returning one row per assignment id and ``problem``."""
    executed_entry = when(
        col("status") == WorkStatus.EXECUTED, struct("status_index", "sdo_status_id")
    )
    journal_summary = (
        journal.select("jp_instructions_id", "status_index", "status", "sdo_status_id")
        .distinct()
        .groupBy("jp_instructions_id")
        .agg(
            count("*").alias("journal_rows"),
            (
                (F.min("status_index") != 0) | (F.max("status_index") != count("*") - 1)
            ).alias("has_gap"),
            F.max(executed_entry).alias("closing"),
        )
    )
    has_journal = col("journal_rows") > 0
    closing = col("closing")
    has_result_mismatch = closing.isNotNull() & ~closing["sdo_status_id"].eqNullSafe(
        col("sdo_status_id")
    )
    checks = {
        "no_journal": ~has_journal,
        "no_assignment": col("assigned").isNull(),
        "missing_close": is_closed() & has_journal & closing.isNull(),
        "wrong_result": is_closed() & has_result_mismatch,
        "index_gap": col("has_gap"),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        assignments.withColumn("assigned", lit(True))
        .join(journal_summary, "jp_instructions_id", "full")
        .fillna({"journal_rows": 0})
        .select(
            "jp_instructions_id", explode(problems).alias("problem"), "journal_rows"
        )
    )


def assignment_drift(
    assignments: DataFrame, feed: DataFrame, persons: DataFrame, job_types: DataFrame
) -> DataFrame:
    """Return the assignments whose latest work item was withdrawn or has a different person, job or work date."""
    replies = decode_replies(
        last_per_key(feed, DEDUP_KEYS, RECENCY_ORDER), ["jpnum", "personid"]
    )
    order_columns = [*RECENCY_ORDER, "pos"]
    # Keep valid replies that have no items, because an empty reply can also withdraw an item.
    sightings = explode_items(
        replies.where(is_valid_reply()).select(*REQUEST_KEYS, *RECENCY_ORDER, "items"),
        keep_empty=True,
    )
    latest_per_request = checkpoint(
        last_per_key(sightings, [*REQUEST_KEYS, "jp_instructions_id"], order_columns)
    )
    last_polls = latest_per_request.groupBy(*REQUEST_KEYS).agg(
        F.max("fetched_at").alias("last_poll")
    )
    latest_items = last_per_key(
        latest_per_request.where(has_item_id()), ["jp_instructions_id"], order_columns
    )

    stored = assignments.select(
        "jp_instructions_id",
        "personal_id",
        "jp_id",
        col("work_date").alias("stored_date"),
    )
    joined = lookup(
        latest_items.join(stored, "jp_instructions_id"), last_polls, REQUEST_KEYS
    )
    joined = lookup(joined, persons.select("personal_id", "person_id"), ["personal_id"])
    joined = lookup(
        joined, job_types.select("jp_id", col("jpnum").alias("stored_jpnum")), ["jp_id"]
    )

    def has_changed(feed_column: str, stored_column: str) -> Column:
        return coalesce(col(feed_column) != col(stored_column), lit(False))

    flags = {
        "withdrawn": col("last_poll") > col("fetched_at"),
        "person_changed": has_changed("personid", "person_id"),
        "job_changed": has_changed("jpnum", "stored_jpnum"),
        "date_changed": has_changed("work_date", "stored_date"),
    }
    drift = joined.withColumns(flags).where(greatest(*flags))
    return drift.select(
        "jp_instructions_id", col("fetched_at").alias("last_seen"), *flags
    )
