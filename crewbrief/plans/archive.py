"""Retention job: move rows that no job needs any more from the working tables to an archive by work date."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from crewbrief.functions.outcomes import is_closed, is_enrolled
from crewbrief.operators.journal import is_unsent
from crewbrief.operators.lookups import lookup, union_all
from crewbrief.reports.consistency import journal_audit
from crewbrief.schemas import (
    ARCHIVES,
    ASSIGNMENTS,
    FEEDS,
    SERVICE_REPLIES,
    STATUS_JOURNAL,
    WORK_FEED,
    Table,
)
from crewbrief.session import run_in_parallel, stage
from crewbrief.sources import views, work_items
from crewbrief.sources.offsets import is_internal_reply
from crewbrief.sources.store import Store

_ASSIGNMENT_KEY = ["jp_instructions_id"]


def archive_history(store: Store, cut_off: date) -> None:
    """Archive the assignments settled before ``cut_off``, their journal rows, and fully processed replies.

    All four tables and their archives are committed in one version, so a row is always in exactly one place.
    The input folder is not modified. A reply that arrives after its assignment was archived is archived on
    the next run. Tables with nothing to archive are not written.
    """
    with store.lock, store.transaction() as txn:
        snapshot = store.snapshot()
        settled = stage(
            find_settled_assignments(
                *map(snapshot.read_working, (ASSIGNMENTS, STATUS_JOURNAL)), cut_off
            )
        )
        archived = settled.unionByName(
            snapshot.read(ARCHIVES[ASSIGNMENTS]).select(*settled.columns)
        )
        selectors = {
            ASSIGNMENTS: lambda _: settled,
            STATUS_JOURNAL: lambda df: lookup(
                df.where(~is_unsent()), archived, _ASSIGNMENT_KEY, "inner"
            ),
            SERVICE_REPLIES: lambda df: _find_archivable_replies(
                df, snapshot.read_working(ASSIGNMENTS), archived
            ),
            WORK_FEED: lambda df: _find_archivable_polls(
                df.where(col("work_date") < cut_off), snapshot
            ),
        }

        def archive_table(table: Table) -> None:
            max_seq = (
                snapshot.inputs.scan(table).agg(F.max("seq")).first()[0]
                if table in FEEDS
                else None
            )
            df = snapshot.read_working(table)
            if table in FEEDS:
                df = df.where((col("seq") <= max_seq) | is_internal_reply())
            archive_keys = stage(
                selectors[table](df).select(*table.keys, "work_day").distinct()
            )
            if not archive_keys.isEmpty():
                to_archive, retained = (
                    lookup(df, archive_keys, table.keys, how)
                    for how in ("inner", "left_anti")
                )
                txn.archive(table, snapshot.parts(table), to_archive, retained, max_seq)

        run_in_parallel(
            store.spark, (partial(archive_table, table) for table in selectors)
        )


def find_settled_assignments(
    assignments: DataFrame, journal: DataFrame, cut_off: date
) -> DataFrame:
    """Return assignments before ``cut_off`` with no pending result, unsent status or journal inconsistency."""
    finished = assignments.where(
        (col("work_date") < cut_off) & (is_closed() | ~is_enrolled())
    )
    blocked_ids = (
        journal_audit(assignments, journal)
        .select(*_ASSIGNMENT_KEY)
        .union(journal.where(is_unsent()).select(*_ASSIGNMENT_KEY))
    )
    settled = finished.join(blocked_ids.distinct(), _ASSIGNMENT_KEY, "left_anti")
    return settled.select(
        *_ASSIGNMENT_KEY, "sdo_mmember_id", col("work_date").alias("work_day")
    )


def list_archived_rows(store: Store) -> DataFrame:
    """Return the source table, string key and work date of each distinct archived row."""
    return union_all(
        store.read(archive).select(
            lit(table.name).alias("table_name"),
            concat_ws(":", *table.keys).alias("row_key"),
            col("work_day").alias("work_date"),
        )
        for table, archive in ARCHIVES.items()
    ).distinct()


def _find_archivable_replies(
    service_replies: DataFrame, assignments: DataFrame, archived: DataFrame
) -> DataFrame:
    """Find status replies of settled assignments, and result replies of enrolments with only settled assignments."""
    enrolment_key = ["sdo_mmember_id"]
    active_enrolments = (
        assignments.join(
            archived.select(*_ASSIGNMENT_KEY), _ASSIGNMENT_KEY, "left_anti"
        )
        .select(*enrolment_key)
        .distinct()
    )
    settled_enrolments = (
        archived.groupBy(*enrolment_key)
        .agg(F.max("work_day").alias("work_day"))
        .join(active_enrolments, enrolment_key, "left_anti")
    )
    return union_all(
        lookup(
            service_replies.where(col("kind") == kind).select("seq", *join_keys),
            work_days,
            join_keys,
            "inner",
        ).drop(*join_keys)
        for kind, join_keys, work_days in (
            ("status", _ASSIGNMENT_KEY, archived.drop(*enrolment_key)),
            ("result", enrolment_key, settled_enrolments),
        )
    )


def _find_archivable_polls(feed: DataFrame, snapshot: Store) -> DataFrame:
    """Find work replies that can yield no new assignments. Duplicates from hourly polls are parsed only once."""
    reply_key = [*work_items.REQUEST_KEYS, "wording"]
    items = stage(
        work_items.extract_valid_items(feed).select(*reply_key, *_ASSIGNMENT_KEY)
    )
    unassigned = lookup(
        items,
        views.ASSIGNMENT_IDS.around(snapshot, items),
        _ASSIGNMENT_KEY,
        "left_anti",
    )
    all_replies = feed.select("seq", *work_items.REQUEST_KEYS, work_items.wording())
    processed = lookup(
        all_replies, unassigned.select(*reply_key).distinct(), reply_key, "left_anti"
    )
    return processed.withColumnRenamed("work_date", "work_day")
