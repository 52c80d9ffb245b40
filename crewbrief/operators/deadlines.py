"""Close assignments in event time, either on the first on-time pass or at their deadline.

A batch run sees only the current result, so its output depends on when it runs. This module replays
all results of an enrolment in fetch order, as if the service were polled continuously.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from crewbrief.codes import LearningStatus
from crewbrief.config import DEFAULT_RULES, GradingRules
from crewbrief.functions.outcomes import graded_status, has_passed
from crewbrief.functions.times import at, next_midnight, add_seconds
from crewbrief.operators.lookups import RECENCY_ORDER, last_per_key, lookup
from crewbrief.operators.ordering import (
    SLICE_COLUMN,
    with_preceding_max,
    slice_by_range,
)
from crewbrief.session import checkpoint

_ENROLMENT_ID_COLUMNS = ["sdo_mmember_id"]


def replay_results(
    results: DataFrame, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each enrolment's results up to the first pass or timeout, with the timer state after each.

    An in-progress or failed result restarts the timer from its reported start time, falling back to
    when the briefing was ``first_seen`` as started. ``clock_start`` and ``time_up`` are null until the
    timer starts. A row from :func:`compact_results` may replace an enrolment's earliest results.
    """
    is_pass = col("status") == LearningStatus.PASSED
    starts_timer = ~is_pass & (col("status") != LearningStatus.NOT_STARTED)
    sort_key = struct(*RECENCY_ORDER)

    def get_deadline(start: Column) -> Column:
        return add_seconds(start, rules.time_limit_seconds + 1)

    sliced = slice_by_range(results, [*_ENROLMENT_ID_COLUMNS, *RECENCY_ORDER])
    seen_at = coalesce(
        *(name for name in ("first_seen", "fetched_at") if name in results.columns)
    )
    first_seen = (
        sliced.where(starts_timer)
        .groupBy(*_ENROLMENT_ID_COLUMNS)
        .agg(F.min(seen_at).alias("first_seen"))
    )
    with_timer = with_preceding_max(
        sliced,
        _ENROLMENT_ID_COLUMNS,
        RECENCY_ORDER,
        when(starts_timer, struct(*RECENCY_ORDER, "started")),
        "clock",
    )
    previous_start = when(
        col("clock").isNotNull(), coalesce("clock.started", "first_seen")
    )
    timer_start = when(starts_timer, coalesce("started", "first_seen")).otherwise(
        previous_start
    )
    timer_columns = {
        "too_late": coalesce(
            col("fetched_at") >= get_deadline(previous_start), lit(False)
        ),
        "clock_start": timer_start,
        "time_up": get_deadline(timer_start),
    }
    with_deadline = (
        lookup(with_timer.drop("first_seen"), first_seen, _ENROLMENT_ID_COLUMNS)
        .withColumns(timer_columns)
        .drop("clock", SLICE_COLUMN)
    )
    with_deadline = checkpoint(with_deadline)
    cutoffs = (
        with_deadline.where(is_pass | col("too_late"))
        .groupBy(*_ENROLMENT_ID_COLUMNS)
        .agg(F.min(sort_key).alias("end"))
    )
    within_cutoff = col("end").isNull() | (sort_key <= col("end"))
    return (
        lookup(with_deadline, cutoffs, _ENROLMENT_ID_COLUMNS)
        .where(within_cutoff & ~col("too_late"))
        .drop("end", "too_late")
    )


def compact_results(
    open_assignments: DataFrame, replayed_results: DataFrame, until: datetime
) -> DataFrame:
    """Compact the results fetched up to and including ``until`` into one equivalent row per open enrolment.

    The row is the latest result, rewritten to carry the timer's start time. Its result columns are
    all null if the enrolment has no results.
    """
    latest = last_per_key(
        replayed_results.where(col("fetched_at") <= at(until)),
        _ENROLMENT_ID_COLUMNS,
        RECENCY_ORDER,
    )
    is_running = isnotnull("clock_start")
    state_columns = {
        "status": when(is_running, LearningStatus.IN_PROGRESS).otherwise(
            LearningStatus.NOT_STARTED
        ),
        "started": col("clock_start"),
        "first_seen": when(is_running, col("first_seen")),
    }
    return (
        open_assignments.select(*_ENROLMENT_ID_COLUMNS)
        .distinct()
        .join(latest.withColumns(state_columns), _ENROLMENT_ID_COLUMNS, "left")
    )


def project_closings(
    open_assignments: DataFrame,
    replayed_results: DataFrame,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each open assignment as it would close if no results arrive beyond ``replayed_results``.

    Adds ``reason`` (``graded`` or ``expired``), ``closed_at``, and ``decided_at``, the time up to
    which the results must be complete for the outcome to be final. Results fetched after the work
    date are ignored, so only the latest result per enrolment and day is needed.
    """
    with_day = replayed_results.withColumn("day", col("fetched_at").cast("date"))
    daily_latest = last_per_key(
        with_day, [*_ENROLMENT_ID_COLUMNS, "day"], RECENCY_ORDER
    )
    join_keys = [*_ENROLMENT_ID_COLUMNS, "work_date"]
    eligible_results = (
        open_assignments.select(*join_keys)
        .distinct()
        .join(daily_latest, _ENROLMENT_ID_COLUMNS)
        .where(col("day") <= col("work_date"))
    )

    is_graded = col("status").eqNullSafe(LearningStatus.PASSED)
    grade = graded_status(
        col("sdo_content_designer"), col("percentage"), rules.pass_marks
    )
    closed_at = when(is_graded, col("fetched_at")).otherwise(
        least(next_midnight(col("work_date")), "time_up")
    )
    closing_columns = {
        "reason": when(is_graded, "graded").otherwise("expired"),
        "closed_at": closed_at,
        "decided_at": greatest(closed_at, "fetched_at"),
        "sdo_status_id": when(is_graded, grade).otherwise(LearningStatus.FAILED),
        "sdo_evaluation": coalesce("percentage", lit(0)),
        "sdo_points": coalesce("points", lit(0)),
        "sdo_duration": coalesce("duration", lit(0)),
        "sdo_time_end": col("ended"),
    }
    closed = lookup(
        open_assignments,
        last_per_key(eligible_results, join_keys, RECENCY_ORDER),
        join_keys,
    ).withColumns(closing_columns)
    return closed.select(*open_assignments.columns, "reason", "closed_at", "decided_at")


def find_contradicted_closings(
    closed_assignments: DataFrame,
    results: DataFrame,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the closed assignments whose stored pass/fail outcome differs from a replay of ``results``.

    Old results may have been dropped from the feed, so a missing pass is inconclusive. Only
    assignments whose enrolment has a pass by the end of their work date are replayed.
    """
    results = checkpoint(results)
    passes = results.where(col("status") == LearningStatus.PASSED)
    first_passes = passes.groupBy(*_ENROLMENT_ID_COLUMNS).agg(
        F.min("fetched_at").cast("date").alias("passed_on")
    )
    stored = closed_assignments.withColumns(
        {"stored_passed": has_passed(), "stored_evaluation": col("sdo_evaluation")}
    )
    candidates = checkpoint(
        lookup(stored, first_passes, _ENROLMENT_ID_COLUMNS, "inner").where(
            "passed_on <= work_date"
        )
    )
    candidate_results = lookup(
        results,
        candidates.select(*_ENROLMENT_ID_COLUMNS).distinct(),
        _ENROLMENT_ID_COLUMNS,
        "left_semi",
    )
    recomputed = project_closings(
        candidates, replay_results(candidate_results, rules), rules
    ).withColumn("passed", has_passed())
    return recomputed.where("passed != stored_passed").selectExpr(
        *(
            "jp_instructions_id",
            "personal_id",
            "work_date",
            "stored_passed",
            "stored_evaluation",
        ),
        *("passed", "sdo_evaluation AS evaluation", "reason", "closed_at"),
    )
