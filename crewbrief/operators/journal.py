"""Build, mark as delivered and compact the journal of statuses reported to the work-order service."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    when,
    zeroifnull,
)

from crewbrief import schemas
from crewbrief.codes import LearningStatus, WorkStatus
from crewbrief.functions.outcomes import initial_status, result_code
from crewbrief.functions.times import at
from crewbrief.operators.ordering import SLICE_COLUMN, with_next_event_time, number_runs

# The status index is 32 bits wide, so an assignment has at most 65,536 slices of at most 65,536 rows each.
_SLICE_BITS = 16


def is_unsent() -> Column:
    return col("date_sent").isNull()


def is_unacknowledged() -> Column:
    return col("acknowledged_at").isNull()


def build_initial_statuses(assignments: DataFrame) -> DataFrame:
    """Return the initial status change for each assignment's journal."""
    return assignments.select(
        "jp_instructions_id",
        initial_status().alias("status"),
        lit(LearningStatus.NOT_STARTED).alias("sdo_status_id"),
    )


def _milestone_bit() -> Column:
    """Return the bit flag for a status: 1 for any initial status, 2 for a pass, 4 for a failure, otherwise 0."""
    return expr(f"""CASE
        WHEN status IN ({WorkStatus.NO_BRIEFING}, {WorkStatus.ASSIGNED}) THEN 1
        WHEN status = {WorkStatus.EXECUTED} AND sdo_status_id = {LearningStatus.PASSED} THEN 2
        WHEN status = {WorkStatus.EXECUTED} AND sdo_status_id = {LearningStatus.FAILED} THEN 4
        ELSE 0 END""")


def as_heads(journal: DataFrame) -> DataFrame:
    """Convert each journal row to a partial head, to be aggregated by :func:`combined_heads`."""
    head_columns = {"last_index": col("status_index"), "milestones": _milestone_bit()}
    return journal.withColumns(head_columns).select("jp_instructions_id", *head_columns)


def combined_heads(heads: DataFrame) -> DataFrame:
    """Aggregate to one *head* per assignment: the ``last_index`` and ``milestones`` bitmask needed for appends."""
    return heads.groupBy("jp_instructions_id").agg(
        F.max("last_index").alias("last_index"),
        bit_or("milestones").alias("milestones"),
    )


def build_journal_entries(
    heads: DataFrame, changes: DataFrame, as_of: datetime, skip_recorded: bool = True
) -> DataFrame:
    """Build unsent journal rows for ``changes``, continuing the index from each assignment's head.

    ``changes`` holds at most one initial status and one outcome per assignment. With ``skip_recorded``,
    changes already in the journal are dropped to avoid duplicate reports.
    """
    entries = changes.join(heads, "jp_instructions_id", "left")
    if skip_recorded:
        entries = entries.where(
            zeroifnull("milestones").bitwiseAND(_milestone_bit()) == 0
        )
    offset = (
        row_number().over(Window.partitionBy("jp_instructions_id").orderBy("status"))
        - 1
    )
    status_index = zeroifnull(col("last_index") + 1) + offset
    return schemas.STATUS_JOURNAL.conform(
        entries.withColumns(
            {
                "status_index": status_index,
                "date_set": at(as_of),
                "date_sent": lit(None),
            }
        )
    )


def with_first_receipt(df: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add ``received_at``: the earliest receipt for the row's message at or after its ``date_set``."""
    return with_next_event_time(
        df, receipts, schemas.OUTBOX.keys, "date_set", "fetched_at", "received_at"
    )


def mark_delivered(unsent: DataFrame, receipts: DataFrame) -> DataFrame:
    """Set ``date_sent`` to each row's first receipt time and mark it ``sent_now``, or ``pending`` if it has none."""
    with_receipts = with_first_receipt(
        unsent.withColumn("result", result_code()), receipts
    )
    return with_delivery_state(
        with_receipts.withColumn("date_sent", col("received_at")).select(
            *unsent.columns
        )
    )


def with_delivery_state(df: DataFrame) -> DataFrame:
    """Add ``state`` to previously unsent rows: ``sent_now`` if ``date_sent`` is now set, otherwise ``pending``."""
    return df.withColumn("state", when(is_unsent(), "pending").otherwise("sent_now"))


def compact_journal(journal: DataFrame) -> DataFrame:
    """Collapse consecutive rows with the same status and result into one, keeping the earliest timestamps."""
    entries = journal.distinct().withColumns(
        {"result": result_code(), SLICE_COLUMN: shiftright("status_index", _SLICE_BITS)}
    )
    return (
        number_runs(
            entries, ["jp_instructions_id"], "status_index", ["status", "result"]
        )
        .groupBy("jp_instructions_id", "run_index", "status", "result")
        .agg(
            count("*").alias("n_rows"),
            F.min("date_set").alias("date_set"),
            F.min("date_sent").alias("date_sent"),
            (F.max("n_runs") == col("run_index") + 1).alias("is_current"),
        )
    )
