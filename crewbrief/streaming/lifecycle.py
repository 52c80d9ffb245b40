"""Run intake, closing and delivery as one streaming job that sends each status as soon as it is produced."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from crewbrief import schemas
from crewbrief.codes import WorkStatus
from crewbrief.functions.outcomes import result_code
from crewbrief.operators import journal
from crewbrief.operators.lookups import first_per_key, union_all
from crewbrief.plans.delivery import deliver_statuses, stamp_by_any_receipt
from crewbrief.plans.run import Run
from crewbrief.session import checkpoint
from crewbrief.sources import replies
from crewbrief.streaming.intake import start_intake
from crewbrief.streaming.outcomes import (
    close_decided_assignments,
    finalize_outcomes,
    start_results,
)
from crewbrief.streaming.sink import Clock, start_periodic_job, wall_clock


def start_lifecycle(
    run: Run,
    work_feed_df: DataFrame,
    replies_df: DataFrame,
    clock: Clock = wall_clock,
    watermark_fn: Clock | None = None,
    send: bool = True,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Consume both feeds. After each micro-batch of either, close decided assignments and drain the outbox.

    Results are persisted, so they may arrive before their work item. ``watermark_fn`` finalizes closings as
    in :func:`~crewbrief.streaming.outcomes.start_outcomes`. With an ``interval``, a third query closes and
    retries while both feeds are idle. If ``send`` is false, messages only accumulate in the outbox.
    """

    def close_and_send() -> None:
        current_run = run.at(clock())
        if watermark_fn:
            close_decided_assignments(current_run, watermark_fn())
        deliver_statuses(current_run, send, stamp_by_any_receipt)

    def close_and_send_with_lock() -> None:
        with run.store.lock:
            close_and_send()

    return [
        start_intake(run, work_feed_df, clock, interval, then=close_and_send),
        start_results(run.store, replies_df, interval, then=close_and_send),
        *(
            [start_periodic_job(run.store.spark, interval, close_and_send_with_lock)]
            if interval
            else []
        ),
    ]


def finalize_lifecycle(
    run: Run, send: bool = True, watermark: datetime | None = None
) -> None:
    """Apply the final closings with :func:`~crewbrief.streaming.outcomes.finalize_outcomes` and deliver their statuses."""
    finalize_outcomes(run, watermark)
    with run.store.lock:
        deliver_statuses(run, send, stamp_by_any_receipt)


def get_message_states(run: Run, sent: bool = True) -> DataFrame:
    """Return each message since the initial snapshot with its ``origin``, ``state`` and, if ``sent``, ``refusals``."""
    store = run.store
    initial = run.store.at_version(0)
    message_keys = list(schemas.OUTBOX.keys)
    created_df = store.read(schemas.ASSIGNMENTS).join(
        initial.read(schemas.ASSIGNMENTS), "jp_instructions_id", "left_anti"
    )
    statuses_by_origin = {
        "closing": store.read(schemas.CLOSINGS).withColumn(
            "status", lit(WorkStatus.EXECUTED)
        ),
        "intake": journal.build_initial_statuses(created_df),
        "backlog": initial.read(schemas.STATUS_JOURNAL).where(journal.is_unsent()),
    }
    ranked_df = union_all(
        df.withColumn("result", result_code()).selectExpr(
            *message_keys, f"'{origin}' AS origin", f"{rank} AS rank"
        )
        for rank, (origin, df) in enumerate(statuses_by_origin.items())
    )
    messages_df = checkpoint(
        first_per_key(ranked_df, message_keys, ["rank"]).drop("rank")
    )
    pending_df = store.read(schemas.OUTBOX).select(
        *message_keys, lit("pending").alias("state")
    )
    refusals_df = replies.refusals(
        run.services.status_replies(messages_df.where(lit(sent)))
    )
    states_df = messages_df.join(pending_df, message_keys, "left").join(
        refusals_df, message_keys, "left"
    )
    return states_df.fillna({"state": "acknowledged", "refusals": 0})
