"""Track open assignments as results stream in, and close each exactly once: on a passing result or at its deadline.

The state has one row per pending enrolment, which summarizes all its results up to the watermark, and
the row is evicted when the enrolment's last assignment closes. Older results are re-read only for an
enrolment that becomes pending after them, or that receives a late result.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from crewbrief import schemas
from crewbrief.codes import WorkStatus
from crewbrief.functions.times import at, next_midnight
from crewbrief.operators import deadlines
from crewbrief.operators.lookups import lookup
from crewbrief.plans.delivery import report_statuses
from crewbrief.plans.reconcile import open_assignments
from crewbrief.plans.run import Run
from crewbrief.schemas import RESULTS, WAITING_ENROLMENTS
from crewbrief.session import checkpoint
from crewbrief.sources import replies, views
from crewbrief.sources.offsets import read_incremental
from crewbrief.sources.store import Store, Transaction
from crewbrief.streaming.sink import Clock, start_feed_stream, wall_clock

_WATERMARK_KEY = "outcomes/complete_until"
_ENROLMENT_KEYS = ["sdo_mmember_id"]


def start_outcomes(
    run: Run,
    replies_df: DataFrame,
    clock: Clock = wall_clock,
    watermark_fn: Clock | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Close open assignments using a stream of input service replies, and the replies landed by the jobs.

    A closing is irreversible, and the feed gives no signal that all older results have arrived.
    Only the caller can therefore finalize one: after each micro-batch through ``watermark_fn``, which returns
    the time up to which all results are known to have landed, or at the end through :func:`finalize_outcomes`.
    """

    def close_decided() -> None:
        if watermark_fn:
            close_decided_assignments(run.at(clock()), watermark_fn())

    return start_results(run.store, replies_df, interval, then=close_decided)


def start_results(
    store: Store, replies_df: DataFrame, interval: str | None, then: Callable[[], None]
) -> StreamingQuery:
    """Append results to the results table, however late they arrive.

    A result at or before the watermark is also quarantined as ``late``. It still counts for open
    assignments, but does not change a closing that has already been reported.
    """

    def append_results(txn: Transaction, batch_df: DataFrame) -> None:
        results_df = replies.results(batch_df)
        if watermark := _get_declared_watermark(store):
            results_df = checkpoint(results_df)
            late_df = results_df.where(col("fetched_at") <= at(watermark))
            if not late_df.isEmpty():
                metadata = {
                    "feed": "result",
                    "pos": None,
                    "reason": "late",
                    "detail": f"complete until {watermark}",
                }
                metadata_cols = [
                    lit(value).alias(name) for name, value in metadata.items()
                ]
                txn.insert(
                    schemas.QUARANTINE,
                    late_df.select(
                        "*", *metadata_cols, to_json(struct("*")).alias("body")
                    ),
                )
        txn.append(RESULTS, results_df)

    return start_feed_stream(
        store,
        "outcomes",
        schemas.SERVICE_REPLIES,
        replies_df,
        append_results,
        interval,
        then,
    )


def close_decided_assignments(run: Run, watermark: datetime) -> None:
    """Close the assignments whose outcome is final given the results fetched up to and including ``watermark``."""
    _close_assignments(
        run, _get_effective_watermark(run.store, watermark), is_end=False
    )


def finalize_outcomes(run: Run, watermark: datetime | None = None) -> None:
    """After the stream has stopped, close all assignments decided by the results up to ``watermark``.

    Without a watermark, the results are assumed complete: every pass counts, as does each deadline up to the run time.
    """
    with run.store.lock:
        if watermark:
            close_decided_assignments(run, watermark)
        else:
            _close_assignments(run, run.as_of, is_end=True)


def _get_declared_watermark(store: Store) -> datetime | None:
    return (value := store.mark(_WATERMARK_KEY)) and datetime.fromisoformat(value)


def _get_effective_watermark(store: Store, declared_watermark: datetime) -> datetime:
    """Cap the caller's watermark, which covers landed replies, to just before the oldest result not yet ingested."""
    landed = read_incremental(store, schemas.SERVICE_REPLIES, "outcomes/landed")
    ingested = read_incremental(store, RESULTS, "outcomes/taken")
    if landed.rows is None:
        return declared_watermark
    pending_df = (
        landed.rows
        if ingested.rows is None
        else landed.rows.join(ingested.rows.select("seq"), "seq", "left_anti")
    )
    if (
        min_fetched_at := replies.results(pending_df)
        .agg(F.min("fetched_at"))
        .first()[0]
    ):
        return min(declared_watermark, min_fetched_at - timedelta.resolution)
    with store.transaction() as txn:
        landed.commit(txn)
        ingested.commit(txn)
    return declared_watermark


def _close_assignments(run: Run, watermark: datetime, is_end: bool) -> None:
    store = run.store
    prev_watermark = _get_declared_watermark(run.store)
    watermark = max(watermark, prev_watermark or watermark)
    new_results = read_incremental(store, RESULTS, "outcomes/walked")
    new_assignments = read_incremental(store, schemas.ASSIGNMENTS, "outcomes/held")
    is_idle = (
        watermark == prev_watermark
        and new_results.rows is None
        and new_assignments.rows is None
    )
    if is_idle and (not is_end or _read_results_after(store, prev_watermark).isEmpty()):
        return

    open_df = checkpoint(open_assignments(store))
    replayed_df = checkpoint(
        deadlines.replay_results(
            _get_results_to_evaluate(store, open_df, prev_watermark, new_results.rows),
            run.rules,
        )
    )
    projected_df = checkpoint(
        deadlines.project_closings(open_df, replayed_df, run.rules)
    )
    is_due = col("decided_at") <= at(watermark)
    if is_end:
        is_due = (col("reason") == "graded") | (col("closed_at") <= at(watermark))
    closed_df = projected_df.where(is_due)
    with store.transaction() as txn:
        if not closed_df.isEmpty():
            txn.append(schemas.CLOSINGS, closed_df)
            txn.upsert(schemas.ASSIGNMENTS, closed_df)
            outcomes_df = closed_df.select(
                "jp_instructions_id",
                lit(WorkStatus.EXECUTED).alias("status"),
                "sdo_status_id",
            )
            report_statuses(run, txn, outcomes_df, skip_recorded=False)
        txn.replace(
            WAITING_ENROLMENTS,
            deadlines.compact_results(
                projected_df.where(~is_due), replayed_df, watermark
            ),
        )
        txn.mark(_WATERMARK_KEY, watermark.isoformat())
        views.OPEN_ASSIGNMENTS.save(txn)
        new_results.commit(txn)
        new_assignments.commit(txn, with_new_rows=True)


def _read_results_after(store: Store, timestamp: datetime) -> DataFrame:
    return store.read_times(RESULTS, timestamp + timedelta.resolution)


def _get_results_to_evaluate(
    store: Store,
    open_df: DataFrame,
    prev_watermark: datetime | None,
    new_results_df: DataFrame | None,
) -> DataFrame:
    """Return each pending enrolment's state and later results, or its full result history if it has no valid state.

    The full history is needed for a new enrolment, for one with a late result, and for one whose state
    extends past the work date of an assignment that has since been linked to it.
    """
    enrolments_df = open_df.groupBy(*_ENROLMENT_KEYS).agg(
        F.min("work_date").alias("first_day")
    )
    if prev_watermark is None:
        return lookup(store.read(RESULTS), enrolments_df, _ENROLMENT_KEYS, "left_semi")
    is_compacted = col("fetched_at") <= at(prev_watermark)
    reusable_df = enrolments_df.where(
        next_midnight(col("first_day")) > at(prev_watermark)
    )
    if new_results_df is not None:
        reusable_df = reusable_df.join(
            new_results_df.where(is_compacted).select(*_ENROLMENT_KEYS).distinct(),
            _ENROLMENT_KEYS,
            "left_anti",
        )
    state_df = checkpoint(
        store.read(WAITING_ENROLMENTS).join(reusable_df, _ENROLMENT_KEYS, "left_semi")
    )
    recompute_df = enrolments_df.join(state_df, _ENROLMENT_KEYS, "left_anti")
    history_df = lookup(
        store.search(RESULTS, recompute_df).where(is_compacted),
        recompute_df,
        _ENROLMENT_KEYS,
        "left_semi",
    )
    recent_df = lookup(
        _read_results_after(store, prev_watermark),
        enrolments_df,
        _ENROLMENT_KEYS,
        "left_semi",
    )
    return state_df.dropna(subset="seq").unionByName(
        history_df.unionByName(recent_df), allowMissingColumns=True
    )
