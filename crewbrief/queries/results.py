"""Reconciliation: grade the briefing results and close the assignments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, when

from crewbrief import schemas
from crewbrief.config import DEFAULT_RULES, GradingRules
from crewbrief.functions.outcomes import is_closed
from crewbrief.operators import deadlines, transitions
from crewbrief.operators.lookups import lookup
from crewbrief.plans import reconcile
from crewbrief.plans.run import Run
from crewbrief.queries.defaults import EXAMPLE_ENDPOINTS, RUN_TIME, open_store
from crewbrief.session import checkpoint
from crewbrief.sources import replies
from crewbrief.sources.parts import partition_value


def attach_results(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each open assignment joined to its enrolment's latest result, if any."""
    result_columns = ("status", "points", "percentage", "duration", "started", "ended")
    with_results = reconcile.open_with_results(open_store(spark, data_dir, state_dir))
    return with_results.select(
        "jp_instructions_id", "sdo_mmember_id", "reply_state", *result_columns
    )


def pending_assignments(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the open assignments with their latest result and an ``expired`` flag."""
    return reconcile.pending_assignments(
        open_store(spark, data_dir, state_dir), as_of, rules
    )


def expiry(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the open assignments that have expired, with the cause: ``day`` or ``time_limit``."""
    cause = when(col("work_date") < as_of.date(), "day").otherwise("time_limit")
    expired = pending_assignments(
        spark, data_dir, state_dir, as_of=as_of, rules=rules
    ).where("expired")
    return expired.select(
        "jp_instructions_id", "work_date", "elapsed_seconds", cause.alias("cause")
    )


def grade(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Grade each reported pass against its content designer's pass mark and compare it with the stored status."""
    store = open_store(spark, data_dir, state_dir)
    results = replies.results(store.read(schemas.SERVICE_REPLIES))
    return transitions.regrade(
        store.read(schemas.ASSIGNMENTS), store.read(schemas.JOB_TYPES), results, rules
    )


def status_transition(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each open assignment's next status, the matching rule, and whether the status is stored and reported."""
    decisions = reconcile.decisions(
        open_store(spark, data_dir, state_dir), as_of, rules
    )
    return decisions.select(
        "jp_instructions_id", "old_status", "rule_no", "new_status", "closes", "reports"
    )


def apply_results(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Dry-run reconciliation and return only the changed assignments, as they would be stored."""
    return transitions.apply_decisions(
        reconcile.decisions(open_store(spark, data_dir, state_dir), as_of, rules), as_of
    )


def reconcile_results(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the reconciliation job and return every assignment's outcome columns afterwards."""
    store = open_store(spark, data_dir, state_dir)
    reconcile.reconcile_results(Run(store, as_of, EXAMPLE_ENDPOINTS, rules=rules))
    return store.read(schemas.ASSIGNMENTS).drop(
        "jp_id", "personal_id", "sdo_mmember_id", "work_date", "sdo_time_begin"
    )


def table_write(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Partition the assignments by work date, commit a reconciled version, and compare both versions per partition."""
    store = open_store(spark, data_dir, state_dir)
    table = schemas.ASSIGNMENTS
    if not store.has_written(table):
        with store.transaction() as txn:
            txn.replace(table, store.read(table))
    previous_snapshot = store.at_version(store.version)
    with store.transaction() as txn:
        txn.rewrite(
            table,
            checkpoint(
                transitions.apply_decisions(reconcile.decisions(store, as_of), as_of)
            ),
        )

    rewritten_dates = [
        partition_value(part)
        for part in set(store.parts(table)) - set(previous_snapshot.parts(table))
    ]
    previous_rows = previous_snapshot.read(table).select(
        *table.keys, struct(*table.columns).alias("old")
    )
    return (
        store.read(table)
        .join(previous_rows, list(table.keys), "left")
        .groupBy("work_date")
        .agg(
            count("*").alias("n_rows"),
            count("old.sdo_evaluation").alias("closed_before"),
            count_if(is_closed()).alias("closed_after"),
            count_if(~struct(*table.columns).eqNullSafe(col("old"))).alias("changed"),
        )
        .withColumn("rewritten", col("work_date").cast("string").isin(rewritten_dates))
    )


def late_result_review(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the stored passes and failures that contradict the results landed so far, for a supervisor to correct.

    A closing is reported once and never updated, even if the result that should have decided it arrives late.
    """
    store = open_store(spark, data_dir, state_dir)
    closed = transitions.get_closed_assignments(
        store.read(schemas.ASSIGNMENTS), store.read(schemas.JOB_TYPES)
    )
    enrolments = closed.select("sdo_mmember_id").distinct()
    matching_replies = lookup(
        store.read(schemas.SERVICE_REPLIES), enrolments, enrolments.columns, "left_semi"
    )
    return deadlines.find_contradicted_closings(
        closed, replies.results(matching_replies), rules
    )
