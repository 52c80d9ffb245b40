"""Run the jobs continuously as streaming queries, and apply settings changes at runtime.

The sync and intake are file streams, which run whenever replies are landed. Only the outgoing calls
have no input stream, so they run on processing-time triggers.
"""

import logging
import threading
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from crewbrief import schemas
from crewbrief.operators import log_events
from crewbrief.operators.lookups import union_all
from crewbrief.plans import cycle
from crewbrief.plans.calls import DELIVERY, OUTGOING_CALLS
from crewbrief.plans.run import Run
from crewbrief.sources.settings import Settings
from crewbrief.streaming.intake import start_intake
from crewbrief.streaming.master_data import start_sync
from crewbrief.streaming.sink import (
    Clock,
    start_periodic_job,
    stop_gracefully,
    wall_clock,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Schedule for a job's outgoing calls: once per ``period``, aligned to local midnight.

    The trigger fires every ``interval``, which is therefore also the retry interval after a failure.
    """

    period: timedelta
    interval: str

    def period_at(self, now: datetime) -> datetime:
        return now - (now - datetime.min) % self.period


SCHEDULES = {
    cycle.MASTER_DATA: Schedule(timedelta(days=1), "10 minutes"),
    cycle.INTAKE: Schedule(timedelta(hours=1), "5 minutes"),
    cycle.RECONCILIATION: Schedule(timedelta(minutes=10), "10 minutes"),
    DELIVERY: Schedule(timedelta(minutes=1), "1 minute"),
}


class ContinuousSync:
    """Context manager that starts, supervises and stops the streaming jobs.

    Jobs that are enabled together start in cycle order, each after the previous one has caught up, so
    intake never runs before the initial staff load. After that, a long nightly sync blocks only intake.
    """

    def __init__(
        self,
        run: Run,
        clock: Clock = wall_clock,
        schedules: Mapping[str, Schedule] = SCHEDULES,
        feed_interval: str = "2 seconds",
    ):
        self.run = run
        self.clock = clock
        self.schedules = schedules
        self.feed_interval = feed_interval
        self.settings = Settings()
        self._jobs: dict[str, list[StreamingQuery]] = {}
        self._watcher: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        store = self.run.store
        try:
            self._follow_settings()
            writer = store.inputs.stream(schemas.SETTINGS_DOCS).writeStream
            writer = writer.option(
                "checkpointLocation", f"{store.folder}/streams/settings"
            )
            batch_writer = writer.foreachBatch(
                lambda _batch_df, _batch_id: self._follow_settings()
            )
            self._watcher.append(
                batch_writer.trigger(processingTime=self.feed_interval).start()
            )
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_exc_info: object) -> None:
        stop_gracefully(self._watcher)
        stop_gracefully(self._queries())

    def await_termination(self) -> None:
        """Block until a query fails, then raise its exception. A restart resumes where it stopped."""
        while not self._watcher[0].awaitTermination(1):
            if error := next(
                filter(None, (query.exception() for query in self._queries())), None
            ):
                raise error

    def status(self) -> DataFrame:
        """Return, per job and table, the job's ``next_run`` (null if disabled) and the table's diff from the input."""
        store, now = self.run.store, self.clock()

        def get_job_status(job: str) -> DataFrame:
            schedule = self.schedules[job]
            is_done = store.mark(_state_key(job)) == self._turn(job, now)
            due_at = schedule.period_at(now) + schedule.period if is_done else now
            next_run = lit(due_at.isoformat() if job in self._jobs else None).cast(
                "timestamp_ntz"
            )
            diff_df = cycle.table_changes(
                store.at_version(0),
                store,
                cycle.TABLES_BY_JOB.get(job, [schemas.OUTBOX]),
            )
            return diff_df.select(
                lit(job).alias("job"), next_run.alias("next_run"), "*"
            )

        return union_all(map(get_job_status, self.schedules))

    def _queries(self) -> list[StreamingQuery]:
        return [query for queries in list(self._jobs.values()) for query in queries]

    def _follow_settings(self) -> None:
        """Start, stop and restart jobs to match the current settings. New road groups are polled immediately."""
        old_settings, self.settings = self.settings, cycle.load_settings(self.run.store)
        enabled_jobs = (
            cycle.enabled_jobs(self.settings) + [DELIVERY] * self.settings.work_enabled
        )
        old_targets, new_targets = (
            (s.roads, self.run.under(s).endpoints)
            for s in (old_settings, self.settings)
        )
        for job in [job for job in self._jobs if job not in enabled_jobs]:
            stop_gracefully(self._jobs.pop(job))
            self._log("job_stopped", job, "Switched off by the settings")
        for job in enabled_jobs:
            if job not in self._jobs:
                self._log("job_started", job, "Switched on by the settings")
                self._start(job)
            elif job == cycle.INTAKE and old_targets != new_targets:
                stop_gracefully(self._jobs[job])
                self._start(job)
                self._log(
                    "job_regrouped", job, "The road groups or servers have changed"
                )

    def _start(self, job: str) -> None:
        """Start the job and block until it has processed its backlog, made its first calls and ingested the replies."""
        run = self.run.under(self.settings)
        first_call_done = threading.Event()
        read_stream = run.store.inputs.stream
        feed_queries = []
        if job == cycle.MASTER_DATA:
            feed_queries.append(
                start_sync(
                    run.store, read_stream(schemas.MASTER_FEED), self.feed_interval
                )
            )
        elif job == cycle.INTAKE:
            feed_queries.append(
                start_intake(
                    run, read_stream(schemas.WORK_FEED), self.clock, self.feed_interval
                )
            )
        self._jobs[job] = list(feed_queries)

        def process_backlog() -> None:
            for query in feed_queries:
                query.processAllAvailable()

        def on_trigger() -> None:
            try:
                self._call_if_due(job)
            finally:
                first_call_done.set()

        process_backlog()
        self._jobs[job].insert(
            0,
            start_periodic_job(
                run.store.spark, self.schedules[job].interval, on_trigger
            ),
        )
        first_call_done.wait()
        process_backlog()

    def _call_if_due(self, job: str) -> None:
        """Make the calls if due, saving the period so a restart skips it. Failures are logged and retried next trigger."""
        run = self.run.at(self.clock()).under(self.settings)
        if run.store.mark(_state_key(job)) == (
            period_key := self._turn(job, run.as_of)
        ):
            return
        try:
            OUTGOING_CALLS[job](run)
        except Exception as error:
            logger.exception("%s failed and will be tried again", job)
            self._log("job_failed", job, type(error).__name__)
        else:
            with run.store.transaction() as txn:
                txn.mark(_state_key(job), period_key)

    def _turn(self, job: str, now: datetime) -> str:
        """Return the idempotency key for calls made at ``now``: their period and, for intake, the roads to poll."""
        return f"{self.schedules[job].period_at(now)} {self.settings.roads if job == cycle.INTAKE else ''}".strip()

    def _log(self, event: str, job: str, message: str) -> None:
        run = self.run.at(self.clock())
        with run.store.transaction() as txn:
            run.log(
                txn,
                log_events.run_event(run.store.spark, run.as_of, event, job, message),
            )


def _state_key(job: str) -> str:
    return f"continuous/{job}"
