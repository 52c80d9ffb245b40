"""Briefing reports and models, and data quality checks on the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewbrief.models import difficulty, failure_risk
from crewbrief.queries.defaults import FIRST_SCORED_DAY, open_store
from crewbrief.queries.master_data import hierarchy_edges
from crewbrief.reports import briefings, consistency
from crewbrief.schemas import (
    ASSIGNMENTS,
    CREWS,
    ENTERPRISES,
    JOB_TYPES,
    PERSONS,
    SERVICE_REPLIES,
    STAFF,
    STATUS_JOURNAL,
    WORK_FEED,
    Table,
)
from crewbrief.sources import replies, work_items


def _read(
    spark: SparkSession, data_dir: str, state_dir: str | None, *tables: Table
) -> list[DataFrame]:
    return list(map(open_store(spark, data_dir, state_dir).read, tables))


def briefing_compliance(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Aggregate daily briefing outcomes per enterprise, with road-level and network-level totals."""
    return briefings.compliance(
        *_read(spark, data_dir, state_dir, ASSIGNMENTS, PERSONS, ENTERPRISES)
    )


def crew_clearance(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report, per crew and day, whether every member has passed all required briefings."""
    return briefings.crew_clearance(
        *_read(spark, data_dir, state_dir, ASSIGNMENTS, PERSONS, JOB_TYPES)
    )


def content_gaps(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rank the job codes that have work items but no briefing content, to prioritise content creation."""
    feed, job_types = _read(spark, data_dir, state_dir, WORK_FEED, JOB_TYPES)
    return briefings.content_gaps(
        work_items.extract_valid_items(feed, ["jpnum", "personid"]), job_types
    )


def repeat_failures(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find people who failed on three or more consecutive briefing days and need retraining."""
    return briefings.repeat_failures(*_read(spark, data_dir, state_dir, ASSIGNMENTS))


def retake_summary(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Summarise each enrolment's attempts, reconstructed from repeated result polls."""
    return briefings.retakes(
        replies.results(*_read(spark, data_dir, state_dir, SERVICE_REPLIES))
    )


def hierarchy_rollup(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Roll up staff counts and briefing outcomes for each enterprise and all its descendants."""
    store = open_store(spark, data_dir, state_dir)
    enterprises, *detail_dfs = map(
        store.read, (ENTERPRISES, STAFF, PERSONS, ASSIGNMENTS)
    )
    return briefings.hierarchy_rollup(enterprises, hierarchy_edges(store), *detail_dfs)


def approx_people_briefed(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of people who passed a briefing on each road, per day and trailing week."""
    return briefings.estimate_people_briefed(
        *_read(spark, data_dir, state_dir, ASSIGNMENTS, PERSONS, ENTERPRISES)
    )


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of briefing duration per job type, for setting the time limit."""
    return briefings.duration_quantiles(*_read(spark, data_dir, state_dir, ASSIGNMENTS))


def briefing_difficulty_model(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Estimate each job type's pass probability for a person of average ability."""
    return difficulty.fit_difficulty(*_read(spark, data_dir, state_dir, ASSIGNMENTS))


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the failure risk of each upcoming briefing, and save the model and its holdout metrics."""
    return failure_risk.train_and_score(
        open_store(spark, data_dir, state_dir), first_scored_day
    )


def orphan_references(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find foreign keys that reference missing or deleted enterprises, crews, people or job types."""
    dfs = _read(
        spark,
        data_dir,
        state_dir,
        ENTERPRISES,
        CREWS,
        STAFF,
        PERSONS,
        JOB_TYPES,
        ASSIGNMENTS,
    )
    return consistency.orphan_references(*dfs)


def assignments_to_leavers(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find briefings assigned to people whose employment ended before the work date."""
    return consistency.assignments_to_leavers(
        *_read(spark, data_dir, state_dir, ASSIGNMENTS, PERSONS, STAFF)
    )


def assignment_drift(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find assignments whose work item was later withdrawn or changed, which intake does not detect."""
    return consistency.assignment_drift(
        *_read(spark, data_dir, state_dir, ASSIGNMENTS, WORK_FEED, PERSONS, JOB_TYPES)
    )


def journal_audit(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report inconsistencies between assignments and the status journal."""
    return consistency.journal_audit(
        *_read(spark, data_dir, state_dir, ASSIGNMENTS, STATUS_JOURNAL)
    )
