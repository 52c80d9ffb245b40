"""Reporting job: build the briefing register and the daily reports from the current state of the tables."""

from pyspark.sql import DataFrame

from crewbrief.plans import reconcile
from crewbrief.plans.run import Run
from crewbrief.reports import briefings
from crewbrief.schemas import (
    ASSIGNMENTS,
    CREWS,
    ENTERPRISES,
    JOB_TYPES,
    PERSONS,
    ROADS,
    Table,
)
from crewbrief.sources.store import Store

REGISTER_NAME = "briefing_register"


def publish_reports(run: Run) -> dict[str, DataFrame]:
    """Atomically overwrite all reports from a single snapshot of the store, and return them by name.

    Reports are written to a separate store in the ``reports`` subfolder of the state folder. Reporting
    therefore modifies none of the jobs' tables, and can run while another process writes to them.
    """
    snapshot = run.store.snapshot()
    assignments, persons, job_types = map(
        snapshot.read, (ASSIGNMENTS, PERSONS, JOB_TYPES)
    )
    crews, enterprises, roads = map(snapshot.read, (CREWS, ENTERPRISES, ROADS))
    reports = {
        REGISTER_NAME: briefings.briefing_register(
            assignments, persons, job_types, crews, enterprises, roads
        ),
        "crew_clearance": briefings.crew_clearance(assignments, persons, job_types),
        "briefing_compliance": briefings.compliance(assignments, persons, enterprises),
        "pending_assignments": reconcile.pending_assignments(
            snapshot, run.as_of, run.rules
        ),
    }
    tables = [
        Table(name, ", ".join(map(" ".join, df.dtypes)), keys=())
        for name, df in reports.items()
    ]
    report_store = Store(
        snapshot.spark, snapshot.inputs.folder, f"{snapshot.folder}/reports"
    )
    with report_store.transaction() as txn:
        for table in tables:
            txn.replace(table, reports[table.name])
        txn.mark("state_version", snapshot.version)
    return {table.name: report_store.read(table) for table in tables}
