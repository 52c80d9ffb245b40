"""Retry assignments that intake stored without an enrolment, so that a timeout doesn't cause a missed briefing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from crewbrief import schemas
from crewbrief.functions.outcomes import requires_briefing, is_closed, is_enrolled
from crewbrief.operators import enrolment, journal, log_events
from crewbrief.operators.enrolment import ENROLMENT_KEY, SESSION_KEY
from crewbrief.operators.lookups import lookup
from crewbrief.operators.ranges import build_range_filter
from crewbrief.plans.delivery import report_statuses
from crewbrief.plans.intake import save_sessions
from crewbrief.plans.run import Run
from crewbrief.session import checkpoint, run_in_parallel


def retry_enrolments(run: Run) -> DataFrame:
    """Retry enrolments dated today or later, and return every open, unenrolled assignment with its ``outcome``.

    Each missing person, session and enrolment is requested once. The results are saved, and each newly
    enrolled assignment is reported as assigned, in a single transaction.
    """
    store = run.store
    job_types = store.read(schemas.JOB_TYPES).select("jp_id", "name", "sdo_content_id")
    pending = lookup(
        store.read(schemas.ASSIGNMENTS).where(~is_enrolled() & ~is_closed()),
        job_types,
        ["jp_id"],
    )
    skip_reason = when(~requires_briefing(), "no_content").when(
        col("work_date") < run.as_of.date(), "too_late"
    )
    retryable = checkpoint(
        pending.where(
            requires_briefing() & (col("work_date") >= run.as_of.date())
        ).drop("sdo_mmember_id")
    )

    sessions = enrolment.filter_sessions_by_date_range(
        store.read(schemas.BRIEFING_SESSIONS), retryable
    )
    persons = store.read(schemas.PERSONS).where(
        build_range_filter(retryable, "personal_id")
    )
    new_sessions, linked_persons = run_in_parallel(
        store.spark,
        [
            lambda: _create_sessions(run, retryable, sessions),
            lambda: _link_persons(run, retryable, persons),
        ],
    )
    learning_ids = (
        persons.unionByName(linked_persons)
        .select("personal_id", "sdo_person_id")
        .dropna()
    )
    with_sessions = lookup(
        retryable,
        enrolment.get_stored_sessions(sessions.unionByName(new_sessions)),
        SESSION_KEY,
    )
    attempts = checkpoint(
        enrolment.with_enrolment(
            lookup(with_sessions, learning_ids, ["personal_id"]), run.services.enrol
        )
    )

    enrolled = attempts.where(is_enrolled())
    with store.transaction() as txn:
        txn.upsert(schemas.PERSONS, linked_persons)
        save_sessions(run, txn, new_sessions)
        txn.upsert(schemas.ASSIGNMENTS, enrolled)
        journal_entries = report_statuses(
            run, txn, journal.build_initial_statuses(enrolled), skip_recorded=False
        )
        run.log(txn, log_events.failed_enrolment_events(attempts, run.as_of))

    skipped = pending.select(
        "jp_instructions_id", skip_reason.alias("outcome")
    ).dropna()
    return (
        attempts.select(
            "jp_instructions_id", "outcome", *ENROLMENT_KEY, "sdo_mmember_id"
        )
        .join(
            journal_entries.select(*schemas.STATUS_JOURNAL.keys),
            "jp_instructions_id",
            "left",
        )
        .unionByName(skipped, allowMissingColumns=True)
    )


def _create_sessions(run: Run, retryable: DataFrame, sessions: DataFrame) -> DataFrame:
    required = retryable.select(*SESSION_KEY, "name", "sdo_content_id").distinct()
    missing = required.join(
        enrolment.get_stored_sessions(sessions), SESSION_KEY, "left_anti"
    )
    return checkpoint(
        enrolment.create_sessions(missing, run.services.create_sessions).dropna(
            subset="sdo_measure_id"
        )
    )


def _link_persons(run: Run, retryable: DataFrame, persons: DataFrame) -> DataFrame:
    candidates = persons.where(isnull("sdo_person_id") & (col("tpperson") != "")).drop(
        "sdo_person_id"
    )
    unlinked = candidates.join(
        retryable.select("personal_id").distinct(), "personal_id", "left_semi"
    )
    matched = lookup(
        unlinked,
        run.services.find_persons(unlinked.select("tpperson")),
        ["tpperson"],
        "inner",
    )
    return checkpoint(schemas.PERSONS.conform(matched))
