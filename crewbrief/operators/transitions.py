"""Derive and apply status transitions for open assignments based on their current results."""

from datetime import datetime
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from crewbrief import schemas
from crewbrief.codes import LearningStatus, WorkStatus
from crewbrief.config import DEFAULT_RULES, GradingRules
from crewbrief.functions.outcomes import graded_status, is_closed, is_enrolled
from crewbrief.functions.parsing import with_column_evaluated_once
from crewbrief.functions.times import at, seconds_between
from crewbrief.operators.lookups import RECENCY_ORDER, lookup


class TransitionRule(IntEnum):
    """Rules that determine an assignment's next status. The first matching rule takes precedence."""

    FAILED_CALL = 0
    PASS_BY_DESIGNER_1 = 1
    PASS_BY_DESIGNER_2 = 2
    OTHER_PASS = 3
    OUT_OF_TIME = 4
    FAILED_WITH_RETAKE = 5
    UNDER_WAY = 6
    NEVER_TAKEN = 7
    WAITING = 8


_PASS_RULES = [
    TransitionRule.PASS_BY_DESIGNER_1.value,
    TransitionRule.PASS_BY_DESIGNER_2.value,
    TransitionRule.OTHER_PASS.value,
]
_EXPIRY_RULES = [TransitionRule.OUT_OF_TIME.value, TransitionRule.NEVER_TAKEN.value]


def _with_designer(assignments_df: DataFrame, job_types_df: DataFrame) -> DataFrame:
    return lookup(
        assignments_df,
        job_types_df.select("jp_id", "sdo_content_designer"),
        ["jp_id"],
        "inner",
    )


def open_assignments(assignments_df: DataFrame, job_types_df: DataFrame) -> DataFrame:
    """Return enrolled assignments of any date that have no outcome yet, with their content designer."""
    return _with_designer(
        assignments_df.where(is_enrolled() & ~is_closed()), job_types_df
    )


def get_closed_assignments(
    assignments_df: DataFrame, job_types_df: DataFrame
) -> DataFrame:
    """Return enrolled assignments that have an outcome, with their content designer."""
    return _with_designer(
        assignments_df.where(is_enrolled() & is_closed()), job_types_df
    )


def attach_results(pending_df: DataFrame, current_responses_df: DataFrame) -> DataFrame:
    """Join each enrolment's current response. ``reply_state`` is its outcome, or ``none`` if there is no response."""
    joined_df = lookup(pending_df, current_responses_df, ["sdo_mmember_id"])
    return joined_df.withColumn("reply_state", coalesce("outcome", lit("none"))).drop(
        "outcome"
    )


def with_expiry(
    assignment_results_df: DataFrame,
    as_of: datetime,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Add each result's ``elapsed_seconds``, and ``expired``, true once the work date or time limit has passed."""
    start_time = coalesce("started", "sdo_time_begin_server", at(as_of))
    elapsed_seconds = when(
        col("reply_state") == "result", seconds_between(start_time, at(as_of))
    )
    is_expired = (col("work_date") < as_of.date()) | coalesce(
        elapsed_seconds > rules.time_limit_seconds, lit(False)
    )
    return assignment_results_df.withColumns(
        {"elapsed_seconds": elapsed_seconds, "expired": is_expired}
    )


def decide_transitions(
    assignment_results_df: DataFrame,
    as_of: datetime,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``old_status``, ``rule_no``, ``new_status``, and the ``closes`` and ``reports`` flags.

    Pass rules take precedence over expiry, so a late pass counts unless an earlier run closed the row.
    A failure before expiry is reported but stays open for a retake. A failed call causes no transition.
    """
    status, old_status, matched_rule, designer = map(
        col, ("status", "old_status", "rule_no", "sdo_content_designer")
    )
    has_result = col("reply_state") == "result"
    is_new_pass = (status == LearningStatus.PASSED) & (
        old_status != LearningStatus.PASSED
    )
    rule_conditions = {
        TransitionRule.FAILED_CALL: col("reply_state") == "failed_call",
        TransitionRule.PASS_BY_DESIGNER_1: is_new_pass & (designer == 1),
        TransitionRule.PASS_BY_DESIGNER_2: is_new_pass & (designer == 2),
        TransitionRule.OTHER_PASS: is_new_pass,
        TransitionRule.OUT_OF_TIME: has_result & col("expired"),
        TransitionRule.FAILED_WITH_RETAKE: status == LearningStatus.FAILED,
        TransitionRule.UNDER_WAY: has_result,
        TransitionRule.NEVER_TAKEN: col("expired"),
        TransitionRule.WAITING: lit(True),
    }
    new_status = (
        when(
            matched_rule.isin(_PASS_RULES),
            graded_status(designer, col("percentage"), rules.pass_marks),
        )
        .when(matched_rule.isin(_EXPIRY_RULES), LearningStatus.FAILED)
        .otherwise(coalesce(status, old_status))
    )
    status_changed = col("new_status") != old_status
    is_terminal = matched_rule.isin(_PASS_RULES + _EXPIRY_RULES)
    is_reportable = is_terminal | (
        matched_rule == TransitionRule.FAILED_WITH_RETAKE.value
    )
    rule_no = coalesce(
        *(when(condition, rule.value) for rule, condition in rule_conditions.items())
    )
    stored_status = coalesce("sdo_status_id", lit(LearningStatus.NOT_STARTED))
    return (
        with_column_evaluated_once(
            with_expiry(assignment_results_df, as_of, rules).withColumn(
                "old_status", stored_status
            ),
            "rule_no",
            rule_no,
        )
        .withColumn("new_status", new_status)
        .withColumns(
            {
                "closes": status_changed & is_terminal,
                "reports": status_changed & is_reportable,
            }
        )
    )


def apply_decisions(decisions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the assignments changed by the decisions, with their updated values.

    Rows being closed get the result's scores, or zeros if there is no result. When a briefing is first seen
    as started, ``as_of`` is recorded as the fallback start for the time limit in case none is reported.
    """
    is_newly_started = (col("status") != LearningStatus.NOT_STARTED) & col(
        "sdo_time_begin_server"
    ).isNull()
    closing_values = {
        "sdo_status_id": col("new_status"),
        "sdo_evaluation": coalesce("percentage", lit(0)),
        "sdo_points": coalesce("points", lit(0)),
        "sdo_duration": coalesce("duration", lit(0)),
        "sdo_time_end": col("ended"),
    }
    updates = {
        name: when(col("closes"), value).otherwise(col(name))
        for name, value in closing_values.items()
    }
    updates["sdo_time_begin_server"] = when(is_newly_started, at(as_of)).otherwise(
        col("sdo_time_begin_server")
    )
    changed_df = decisions_df.where(col("closes") | is_newly_started)
    return changed_df.withColumns(updates).select(*schemas.ASSIGNMENTS.columns)


def get_reportable_outcomes(decisions_df: DataFrame) -> DataFrame:
    """Return the status changes to report to the work-order service."""
    return decisions_df.where("reports").select(
        "jp_instructions_id",
        lit(WorkStatus.EXECUTED).alias("status"),
        col("new_status").alias("sdo_status_id"),
    )


def regrade(
    assignments_df: DataFrame,
    job_types_df: DataFrame,
    results_df: DataFrame,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Grade each assignment's earliest reported pass. For closed rows, ``agrees`` is true if the stored status matches."""
    passes_df = results_df.where(col("status") == LearningStatus.PASSED)
    earliest_pass_df = passes_df.groupBy("sdo_mmember_id").agg(
        min_by("percentage", struct(*RECENCY_ORDER)).alias("percentage")
    )
    expected_status = graded_status(
        col("sdo_content_designer"), col("percentage"), rules.pass_marks
    )
    return lookup(
        _with_designer(assignments_df, job_types_df),
        earliest_pass_df,
        ["sdo_mmember_id"],
        "inner",
    ).select(
        "jp_instructions_id",
        "sdo_content_designer",
        "percentage",
        expected_status.alias("graded_status"),
        when(is_closed(), col("sdo_status_id").eqNullSafe(expected_status)).alias(
            "agrees"
        ),
    )
