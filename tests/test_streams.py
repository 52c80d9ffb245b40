"""Streaming tests covering multiple micro-batches, late data, stops and restarts."""

import re
import threading
import time
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from crewbrief import schemas
from crewbrief.queries import streams
from crewbrief.queries.results import late_result_review
from crewbrief.sources import snapshots
from crewbrief.sources.store import Store
from crewbrief.streaming import deliveries, lifecycle, outcomes
from crewbrief.streaming.continuous import SCHEDULES
from crewbrief.streaming.sink import start_transactional_sink
from tests import scenario
from tests.builders import (
    NOW,
    RECEIPT_BODY,
    TODAY,
    YESTERDAY,
    add_file,
    ago,
    page_body,
    result_body,
    staff_record,
    write_input_folder,
)
from tests.comparing import assert_same_rows
from tests.metrics import rows_moved
from tests.odd_tables import EdgeCaseTables
from tests.scenario import calls, make_fake_transport, open_run, collect_rows
from tests.sequential import reports
from tests.sequential.feeds import Tables

EVENT_TABLES = ("service_replies", "status_journal")


@pytest.fixture(scope="module")
def in_pieces(tmp_path_factory):
    """Write edge-case tables with each feed split into three files, in arrival order but out of event-time order."""
    return write_in_chunks(tmp_path_factory.mktemp("pieces"), EdgeCaseTables(7).all())


def wait_for(condition, seconds=300):
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def write_in_chunks(folder, tables):
    streaming_tables = (
        schemas.MASTER_FEED,
        schemas.WORK_FEED,
        schemas.SERVICE_REPLIES,
        schemas.STATUS_JOURNAL,
    )
    for table in schemas.TABLES:
        rows = tables.get(table.name, [])
        chunk_size = len(rows) // 3 + 1 if table in streaming_tables else len(rows) + 1
        for start in range(0, len(rows), chunk_size):
            add_file(folder, table, rows[start : start + chunk_size])
            time.sleep(0.02)
    return str(folder)


def test_feed_health_is_independent_of_batch_boundaries(spark, in_pieces):
    counts_df = streams.stream_feed_health(spark, in_pieces, files_per_batch=1)
    assert_same_rows(counts_df, reports.stream_feed_health(Tables(in_pieces)))


def test_processes_passing_result_and_receipt_arriving_five_days_late(
    spark, tmp_path, state_dir
):
    event_time = ago(days=5)
    assignment = {
        "jp_instructions_id": 1,
        "jp_id": 5,
        "personal_id": 1,
        "sdo_mmember_id": 7,
        "work_date": event_time.date(),
    }
    unsent_status = {
        "jp_instructions_id": 1,
        "status": 3,
        "status_index": 0,
        "date_set": event_time,
    }
    passing_result = {
        "kind": "result",
        "sdo_mmember_id": 7,
        "body": result_body(1, 100),
    }
    receipt = {
        "kind": "status",
        "jp_instructions_id": 1,
        "sent_status": 3,
        "sent_result": "",
        "body": RECEIPT_BODY,
    }
    recent_replies = [
        passing_result | {"sdo_mmember_id": 8},
        receipt | {"jp_instructions_id": 2},
    ]
    tables = {
        "assignments": [assignment],
        "status_journal": [unsent_status],
        "service_replies": recent_replies,
    }
    folder = write_input_folder(tmp_path, **scenario.make_initial_tables(), **tables)
    assert (
        streams.stream_delivery_match(spark, folder, state_dir).first().state
        == "overdue"
    )

    late_replies = [
        reply | {"seq": seq, "fetched_at": event_time}
        for seq, reply in enumerate([passing_result, receipt], 3)
    ]
    add_file(folder, schemas.SERVICE_REPLIES, late_replies)
    assert_same_rows(
        streams.stream_outcomes(spark, folder, files_per_batch=1),
        [(1, "graded", event_time, 1, 100)],
    )
    assert_same_rows(
        streams.stream_delivery_match(spark, folder, state_dir),
        [(1, 0, event_time, event_time, "acknowledged")],
    )
    assert Store(spark, folder, state_dir).read(schemas.DELIVERY_RETRIES).isEmpty()


def test_merge_writes_only_upserted_rows_and_skips_batches_without_staff_pages(
    spark, tmp_path, state_dir
):
    def merge_page(seq, form, *records):
        add_file(
            tmp_path,
            schemas.MASTER_FEED,
            [{"seq": seq, "form_id": form.form_id, "body": page_body(*records)}],
        )
        with rows_moved(spark, tmp_path) as metrics:
            staff_df = streams.stream_merge(spark, str(tmp_path), state_dir)
        return (
            metrics.written,
            dict(staff_df.groupBy("name").count().collect()),
            Store(spark, tmp_path, state_dir).version,
        )

    assert merge_page(1, snapshots.STAFF, *map(staff_record, range(7000))) == (
        7000,
        {"Иванов": 7000},
        1,
    )
    renamed_staff = [staff_record(number, "Петров") for number in range(0, 7000, 7)]
    assert merge_page(2, snapshots.STAFF, *renamed_staff) == (
        1000,
        {"Иванов": 6000, "Петров": 1000},
        2,
    )
    assert merge_page(3, snapshots.STAFF, staff_record(7)) == (
        1,
        {"Иванов": 6001, "Петров": 999},
        3,
    )
    assert merge_page(4, snapshots.ROADS, {"dor_kod": "1"}) == (
        0,
        {"Иванов": 6001, "Петров": 999},
        3,
    )


def test_batch_replayed_after_commit_is_applied_exactly_once(
    spark, tmp_path, state_dir
):
    class FailAfterCommitLock:
        def __enter__(self):
            return self

        def __exit__(self, *_):
            raise InterruptedError

    def copy_persons(store):
        persons_stream = store.inputs.stream(schemas.PERSONS)
        start_transactional_sink(
            store,
            "copy",
            persons_stream,
            lambda changes, batch_df: changes.append(schemas.PERSONS, batch_df),
        ).awaitTermination()

    store = Store(
        spark, write_input_folder(tmp_path, persons=[{"personal_id": 1}]), state_dir
    )
    store.lock = FailAfterCommitLock()
    with pytest.raises(StreamingQueryException):
        copy_persons(store)
    restarted_store = Store(spark, tmp_path, state_dir)
    copy_persons(restarted_store)
    assert (restarted_store.version, restarted_store.read(schemas.PERSONS).count()) == (
        1,
        2,
    )


def test_closing_is_finalized_only_after_caller_watermark_passes_it(
    spark, tmp_path, state_dir
):
    def make_result_reply(seq, enrolment_id, fetched_at, *outcome):
        return {
            "seq": seq,
            "kind": "result",
            "sdo_mmember_id": enrolment_id,
            "fetched_at": fetched_at,
            "body": result_body(*outcome),
        }

    def run_outcomes_stream(complete_until):
        run = open_run(spark, folder, state_dir)
        replies_stream = run.store.inputs.stream(schemas.SERVICE_REPLIES)
        outcomes.start_outcomes(
            run, replies_stream, lambda: NOW, lambda: complete_until
        ).awaitTermination()
        return run.store

    assignments = [
        {
            "jp_instructions_id": n,
            "jp_id": 5,
            "personal_id": n,
            "sdo_mmember_id": n,
            "work_date": day,
        }
        for n, day in ((1, TODAY), (2, YESTERDAY), (3, TODAY))
    ]
    initial_replies = [make_result_reply(1, 1, ago(hours=3), 1, 100)]
    folder = write_input_folder(
        tmp_path,
        **scenario.make_initial_tables(),
        assignments=assignments,
        service_replies=initial_replies,
    )
    expired_closing = (2, "expired", datetime(2024, 1, 15), 0)
    columns = "jp_instructions_id reason closed_at sdo_status_id"
    assert collect_rows(
        run_outcomes_stream(ago(hours=4)), schemas.CLOSINGS, columns
    ) == [expired_closing]

    add_file(
        folder,
        schemas.SERVICE_REPLIES,
        [
            make_result_reply(2, 1, ago(minutes=200), 1, 50),
            make_result_reply(3, 3, NOW, 4),
        ],
    )
    store = run_outcomes_stream(ago(hours=1))
    assert collect_rows(store, schemas.CLOSINGS, columns) == [
        (1, "graded", ago(minutes=200), 0),
        expired_closing,
    ]
    assert collect_rows(store, schemas.OUTBOX, "jp_instructions_id result") == [
        (1, "-1"),
        (2, "-1"),
    ]

    add_file(
        folder, schemas.SERVICE_REPLIES, [make_result_reply(4, 2, ago(days=1), 1, 100)]
    )
    store = run_outcomes_stream(ago(hours=1))
    assert (
        expired_closing in collect_rows(store, schemas.CLOSINGS, columns)
        and store.read(schemas.OUTBOX).count() == 2
    )
    assert collect_rows(store, schemas.QUARANTINE, "feed seq reason") == [
        ("result", 4, "late")
    ]
    wrongly_failed_row = (2, 2, YESTERDAY, False, 0, True, 100, "graded", ago(days=1))
    assert_same_rows(late_result_review(spark, folder, state_dir), [wrongly_failed_row])


def test_matches_receipt_arriving_before_its_status(spark, tmp_path, state_dir):
    def run_delivery_match():
        store = Store(spark, folder, state_dir)
        input_streams = [
            store.inputs.stream(table)
            for table in (schemas.STATUS_JOURNAL, schemas.SERVICE_REPLIES)
        ]
        deliveries.start_delivery_match(
            store, *input_streams, lambda: NOW
        ).awaitTermination()
        return store

    receipt = {
        "kind": "status",
        "sent_status": 3,
        "sent_result": "",
        "body": RECEIPT_BODY,
    }
    folder = write_input_folder(
        tmp_path, service_replies=[receipt | {"jp_instructions_id": n} for n in (1, 2)]
    )
    run_delivery_match()
    age_seconds_by_id = {1: 3600, 2: 3601, 3: 0}
    rows = [
        {
            "jp_instructions_id": n,
            "status": 3,
            "status_index": 0,
            "date_set": ago(seconds=age),
        }
        for n, age in age_seconds_by_id.items()
    ]
    add_file(folder, schemas.STATUS_JOURNAL, rows)
    states_df = deliveries.get_delivery_states(run_delivery_match()).select(
        "jp_instructions_id", "state"
    )
    assert_same_rows(states_df, [(1, "acknowledged"), (2, "overdue"), (3, "waiting")])


def test_lifecycle_sends_statuses_while_running_and_retries_while_feeds_are_idle(
    spark, tmp_path, state_dir
):
    recorded_replies = scenario.make_recorded_replies()
    call_log = str(tmp_path / "calls.txt")
    outage_flag = tmp_path / "outage"
    folder = write_input_folder(
        tmp_path, **scenario.make_initial_tables(), **recorded_replies
    )
    healthy_transport = make_fake_transport(call_log)
    failing_transport = make_fake_transport(call_log, failing=["<status>2<"])
    outage_flag.touch()
    run = open_run(
        spark,
        folder,
        state_dir,
        lambda *args: (
            failing_transport if outage_flag.exists() else healthy_transport
        )(*args),
    )
    now = [NOW + timedelta(minutes=1)]
    input_streams = map(
        run.store.inputs.stream, (schemas.WORK_FEED, schemas.SERVICE_REPLIES)
    )
    queries = lifecycle.start_lifecycle(
        run, *input_streams, lambda: now[0], lambda: now[0], interval="2 seconds"
    )
    try:
        wait_for(
            lambda: calls(call_log, "<status>4<")
            and collect_rows(run.store, schemas.OUTBOX, "status") == [(2,)]
        )
        outage_flag.unlink()
        now[0] += timedelta(minutes=1)
        wait_for(lambda: run.store.read(schemas.OUTBOX).isEmpty())
    finally:
        for query in queries:
            query.stop()
    assert [len(calls(call_log, f"<status>{status}<")) for status in (2, 3, 4)] == [
        2,
        0,
        1,
    ]
    assert run.store.read(schemas.STATUS_JOURNAL).where("date_sent IS NULL").isEmpty()


ONE_SECOND_SCHEDULES = {
    job: replace(schedule, interval="1 second") for job, schedule in SCHEDULES.items()
}
