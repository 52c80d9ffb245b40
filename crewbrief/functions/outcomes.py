"""Row state predicates (active, closed, passed) and expressions for the status codes sent upstream."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from crewbrief.codes import LearningStatus, WorkStatus
from crewbrief.config import PassingScoreRange


def is_not_deleted() -> Column:
    return col("deleted").isNull()


def requires_briefing() -> Column:
    """Return whether a job type requires a briefing."""
    return coalesce("sdo_content_id", lit(0)) != 0


def is_enrolled() -> Column:
    return col("sdo_mmember_id").isNotNull()


def is_closed() -> Column:
    return col("sdo_evaluation").isNotNull()


def has_passed() -> Column:
    return is_closed() & col("sdo_status_id").eqNullSafe(LearningStatus.PASSED)


def has_failed() -> Column:
    return is_closed() & ~col("sdo_status_id").eqNullSafe(LearningStatus.PASSED)


def initial_status() -> Column:
    """Return an assignment's initial status: ``ASSIGNED`` if it has an enrolment, otherwise ``NO_BRIEFING``."""
    return when(is_enrolled(), WorkStatus.ASSIGNED).otherwise(WorkStatus.NO_BRIEFING)


def result_code() -> Column:
    """Map ``sdo_status_id`` to the work-order service's result code."""
    status = col("sdo_status_id")
    return (
        when(status == LearningStatus.PASSED, "1")
        .when(status == LearningStatus.FAILED, "-1")
        .otherwise("")
    )


def graded_status(
    designer: Column, percentage: Column, pass_marks: Mapping[int, PassingScoreRange]
) -> Column:
    """Regrade a reported pass against the passing score range for its content designer."""
    is_failing = lit(False)
    for designer_id, score_range in pass_marks.items():
        out_of_range = percentage < score_range.lowest
        if score_range.highest is not None:
            out_of_range |= percentage > score_range.highest
        is_failing |= (designer == designer_id) & out_of_range
    return when(is_failing, LearningStatus.FAILED).otherwise(LearningStatus.PASSED)
