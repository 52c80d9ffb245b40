"""Each job's outgoing calls and related maintenance, triggered on a schedule rather than by incoming replies."""

from collections.abc import Callable

from crewbrief.plans import cycle
from crewbrief.plans.delivery import deliver_statuses
from crewbrief.plans.enrolment_retry import retry_enrolments
from crewbrief.plans.maintenance import pack_tables
from crewbrief.plans.poll import poll_at
from crewbrief.plans.reconcile import reconcile_results
from crewbrief.plans.run import Run
from crewbrief.plans.snapshot_poll import poll_master_data
from crewbrief.schemas import JOURNAL_HEADS, LOG, OUTBOX, STATUS_REPLIES

DELIVERY = "delivery"


def fetch_snapshots(run: Run) -> None:
    with run.store.master_lock, run.store.lock:
        pack_tables(run.store)
    if run.live:
        poll_master_data(run)


def poll_crews(run: Run) -> None:
    with run.store.lock:
        retry_enrolments(run)
    if run.live:
        poll_at(run, [run.as_of])


def reconcile(run: Run) -> None:
    with run.store.lock:
        reconcile_results(run)


def deliver(run: Run) -> None:
    """Deliver statuses, then compact the tables that gain a folder per delivery, as nightly is too infrequent."""
    with run.store.lock:
        deliver_statuses(run, enabled=True)
        pack_tables(
            run.store,
            [OUTBOX, JOURNAL_HEADS, STATUS_REPLIES, LOG],
            max_loose=30,
            for_good=False,
        )


OUTGOING_CALLS: dict[str, Callable[[Run], None]] = {
    cycle.MASTER_DATA: fetch_snapshots,
    cycle.INTAKE: poll_crews,
    cycle.RECONCILIATION: reconcile,
    DELIVERY: deliver,
}
