"""Run the jobs, the streams and the queries from the command line."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from crewbrief import schemas
from crewbrief.config import Endpoints
from crewbrief.plans import (
    audit,
    cycle,
    database,
    delivery,
    intake,
    maintenance,
    master_data,
    poll,
    reconcile,
)
from crewbrief.plans.archive import archive_history
from crewbrief.plans.enrolment_retry import retry_enrolments
from crewbrief.plans.reporting import publish_reports
from crewbrief.plans.run import Run
from crewbrief.plans.snapshot_poll import poll_master_data
from crewbrief.queries import discover_queries
from crewbrief.queries.defaults import EXAMPLE_ENDPOINTS
from crewbrief.session import build_session
from crewbrief.sources.database import Database
from crewbrief.sources.snapshots import FORMS
from crewbrief.sources.store import Store
from crewbrief.sources.transport import HttpTransport
from crewbrief.streaming.continuous import ContinuousSync
from crewbrief.streaming.deliveries import start_delivery_match
from crewbrief.streaming.feed_health import start_feed_health
from crewbrief.streaming.intake import start_intake
from crewbrief.streaming.lifecycle import finalize_lifecycle, start_lifecycle
from crewbrief.streaming.master_data import start_merge
from crewbrief.streaming.outcomes import start_outcomes
from crewbrief.streaming.sink import Clock, await_all, wall_clock

JOBS: dict[str, tuple[str, Callable[[Run], object]]] = {
    "cycle": ("run every job that the settings switch on", cycle.run_cycle),
    "fetch": ("land a snapshot of every master-data form", poll_master_data),
    "poll": ("ask for the work of every active crew", poll.poll_work),
    "intake": (
        "turn the waiting work items into assignments",
        intake.intake_assignments,
    ),
    "retry": ("enrol the assignments that still lack an enrolment", retry_enrolments),
    "reconcile": (
        "close the assignments that are passed or out of time",
        reconcile.reconcile_results,
    ),
    "deliver": (
        "send the unsent statuses, if the settings allow it",
        lambda run: delivery.deliver_statuses(
            run, cycle.load_settings(run.store).work_enabled
        ),
    ),
}
# Jobs that need neither a run timestamp nor the external services.
MAINTENANCE_TASKS: dict[str, tuple[str, Callable[[Store], None]]] = {
    "sync": (
        "merge the waiting snapshots into the master tables",
        master_data.sync_master_data,
    ),
    "audit": ("log everything in the feeds that is refused", audit.audit_feeds),
    "pack": ("join the small folders that many runs leave", maintenance.pack_tables),
}
STREAMS = ("merge", "intake", "outcomes", "lifecycle", "feed-health", "deliveries")
_ENDPOINT_OPTIONS = (
    "master_url",
    "work_url",
    "learning_url",
    "app_id",
    "master_login",
    "master_login_url",
)
# Secrets are read from files, which keeps them out of the process list.
_SECRET_OPTIONS = {"secret_file": "secret", "master_password_file": "master_password"}
_TABLES = {table.name: table for table in schemas.TABLES}


class UsageError(Exception):
    """Raised for incompatible options, so that no option is silently ignored."""


def _build_clock(options: argparse.Namespace) -> Clock:
    return (lambda: options.as_of) if options.as_of else wall_clock


def _build_endpoints(options: argparse.Namespace) -> Endpoints:
    overrides = {
        name: value for name in _ENDPOINT_OPTIONS if (value := getattr(options, name))
    }
    for option, name in _SECRET_OPTIONS.items():
        if secret_path := getattr(options, option):
            overrides[name] = secret_path.read_text().strip()
    return replace(EXAMPLE_ENDPOINTS, **overrides)


def _create_run(options: argparse.Namespace) -> Run:
    store = Store(build_session(), options.input, options.state)
    run = Run(
        store,
        _build_clock(options)(),
        _build_endpoints(options),
        HttpTransport() if options.live else None,
    )
    return run.under(cycle.load_settings(store)) if options.live else run


def _run_job(options: argparse.Namespace) -> None:
    JOBS[options.command][1](_create_run(options))


def _run_maintenance_task(options: argparse.Namespace) -> None:
    MAINTENANCE_TASKS[options.command][1](
        Store(build_session(), options.input, options.state)
    )


def _archive(options: argparse.Namespace) -> None:
    archive_history(
        Store(build_session(), options.input, options.state), options.cut_off
    )


def _publish_reports(options: argparse.Namespace) -> None:
    publish_reports(
        Run(
            Store(build_session(), options.input, options.state),
            _build_clock(options)(),
            EXAMPLE_ENDPOINTS,
        )
    )


def _run_continuously(options: argparse.Namespace) -> None:
    with ContinuousSync(_create_run(options), _build_clock(options)) as service:
        service.await_termination()


def _run_streams(options: argparse.Namespace) -> None:
    names = set(options.names)
    interval = options.interval
    lateness_minutes = options.complete_after
    closes_assignments = not names.isdisjoint(("outcomes", "lifecycle"))
    if "lifecycle" in names and not names.isdisjoint(("intake", "outcomes")):
        raise UsageError("lifecycle includes intake and outcomes")
    if (lateness_minutes is not None and not closes_assignments) or (
        lateness_minutes is None and closes_assignments and interval
    ):
        raise UsageError(
            "--complete-after goes with outcomes or lifecycle, which need it when given an --interval"
        )

    run = _create_run(options)
    clock = _build_clock(options)
    store = run.store
    read_stream = run.store.inputs.stream
    read_work = partial(read_stream, schemas.WORK_FEED)
    read_replies = partial(read_stream, schemas.SERVICE_REPLIES)
    complete_until = (
        None
        if lateness_minutes is None
        else lambda: clock() - timedelta(minutes=lateness_minutes)
    )
    send_enabled = "lifecycle" in names and cycle.load_settings(store).work_enabled
    starters = {
        "merge": lambda: [
            start_merge(store, read_stream(schemas.MASTER_FEED), form, interval)
            for form in FORMS
        ],
        "intake": lambda: [start_intake(run, read_work(), clock, interval)],
        "outcomes": lambda: [
            start_outcomes(run, read_replies(), clock, complete_until, interval)
        ],
        "lifecycle": lambda: start_lifecycle(
            run,
            read_work(),
            read_replies(),
            clock,
            complete_until,
            send_enabled,
            interval,
        ),
        "feed-health": lambda: [start_feed_health(store, read_work(), interval)],
        "deliveries": lambda: [
            start_delivery_match(
                store,
                read_stream(schemas.STATUS_JOURNAL),
                read_replies(),
                clock,
                interval,
            )
        ],
    }
    await_all(
        [
            query
            for name, start in starters.items()
            if name in names
            for query in start()
        ]
    )
    if closes_assignments:
        finalize_lifecycle(
            run.at(clock()), send_enabled, complete_until and complete_until()
        )


def _run_query(options: argparse.Namespace) -> None:
    query: Callable[..., DataFrame] = discover_queries()[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = {"state_dir": options.state}
    if options.as_of:
        kwargs["poll_time" if "poll_time" in query_params else "as_of"] = options.as_of
    if any(getattr(options, name) for name in (*_ENDPOINT_OPTIONS, *_SECRET_OPTIONS)):
        kwargs["endpoints"] = _build_endpoints(options)
    if unsupported := [name for name in kwargs if name not in query_params]:
        raise UsageError(f"{options.name} takes no {' and no '.join(unsupported)}")
    spark = build_session()
    if options.state and not Store(spark, options.input, options.state).version:
        print(
            f"Nothing has been written to {options.state} yet; starting from the input.",
            file=sys.stderr,
        )
    result_df = query(spark, options.input, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _run_exchange(options: argparse.Namespace) -> None:
    lines = (
        options.properties_file.read_text().splitlines()
        if options.properties_file
        else []
    )
    db = Database(
        options.jdbc_url, dict(line.split("=", 1) for line in lines if "=" in line)
    )
    table_specs = (entry.partition("=") for entry in options.tables)
    transfer = (
        database.import_tables
        if options.command == "import"
        else database.export_changes
    )
    transfer(
        Store(build_session(), options.input, options.state),
        db,
        {_TABLES[t]: n or t for t, _, n in table_specs},
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewbrief", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, action: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action, as_of=None, live=False)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    def add_paths(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--input",
            required=True,
            help="folder with the feeds and the starting tables",
        )
        subparser.add_argument(
            "--state",
            required=subparser.get_default("action") != _run_query,
            help="the jobs' folder",
        )

    def add_as_of(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="run time, like 2024-01-15T12:00:00",
        )

    def add_endpoints(subparser: argparse.ArgumentParser) -> None:
        for name in _ENDPOINT_OPTIONS:
            subparser.add_argument(f"--{name.replace('_', '-')}")
        subparser.add_argument(
            "--secret-file", type=Path, help="file with the secret that signs requests"
        )
        subparser.add_argument(
            "--master-password-file",
            type=Path,
            help="file with the password of --master-login",
        )

    def add_live(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--live",
            action="store_true",
            help="call the services instead of using landed replies",
        )

    for name, (summary, _) in JOBS.items():
        add_command(
            name, summary, _run_job, add_paths, add_as_of, add_endpoints, add_live
        )
    for name, (summary, _) in MAINTENANCE_TASKS.items():
        add_command(name, summary, _run_maintenance_task, add_paths)
    subparser = add_command(
        "archive", "move what is settled out of the working tables", _archive, add_paths
    )
    subparser.add_argument(
        "--cut-off",
        type=date.fromisoformat,
        required=True,
        help="the first work date to keep",
    )
    add_command(
        "report",
        "publish the register and the daily reports",
        _publish_reports,
        add_paths,
        add_as_of,
    )
    add_command(
        "continuous",
        "keep the jobs running on their schedules",
        _run_continuously,
        add_paths,
        add_endpoints,
        add_live,
    )
    subparser = add_command(
        "stream",
        "follow the feeds as files are added",
        _run_streams,
        add_paths,
        add_as_of,
        add_endpoints,
        add_live,
    )
    subparser.add_argument("names", nargs="+", choices=STREAMS)
    subparser.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )
    subparser.add_argument(
        "--complete-after",
        type=float,
        metavar="MINUTES",
        help="how long after its fetch every result has been landed; closings become final then",
    )
    subparser = add_command(
        "query",
        "run one query and show or write its result",
        _run_query,
        add_paths,
        add_as_of,
        add_endpoints,
    )
    subparser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    subparser.add_argument("--output", help="new folder for the result as Parquet")
    subparser.add_argument("--rows", type=int, default=20, help="rows to show")
    add_command("list", "list the queries", _list_queries)
    for name, summary in (
        ("import", "load tables from a database"),
        ("export", "send changed rows to a database"),
    ):
        subparser = add_command(name, summary, _run_exchange, add_paths)
        subparser.add_argument("tables", nargs="+", metavar="TABLE[=NAME_IN_DATABASE]")
        subparser.add_argument("--jdbc-url", required=True)
        subparser.add_argument(
            "--properties-file",
            type=Path,
            help="lines of key=value, such as the user and password",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.live and not (options.app_id and options.secret_file):
        parser.error("--live needs --app-id and --secret-file")
    try:
        options.action(options)
    except UsageError as error:
        parser.error(str(error))
