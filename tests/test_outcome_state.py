"""Tests that the stream emits closings incrementally and keeps only pending enrolments in its state."""

import pytest

from crewbrief import schemas
from crewbrief.queries import streams
from crewbrief.sources.store import Store
from tests import scenario
from tests.builders import (
    TODAY,
    YESTERDAY,
    add_file,
    ago,
    make_df,
    result_body,
    write_input_folder,
)
from tests.comparing import assert_same_rows
from tests.scenario import collect_rows
from tests.test_streams import write_in_chunks


def make_assignment(assignment_id, enrolment_id, work_date=TODAY):
    return {
        "jp_instructions_id": assignment_id,
        "jp_id": 5,
        "personal_id": 1,
        "sdo_mmember_id": enrolment_id,
        "work_date": work_date,
    }


def result(seq, enrolment_id, minutes_ago, *body_args):
    reply = {"seq": seq, "kind": "result", "sdo_mmember_id": enrolment_id}
    return reply | {
        "fetched_at": ago(minutes=minutes_ago),
        "body": result_body(*body_args),
    }


@pytest.mark.parametrize("query", [streams.stream_outcomes, streams.stream_lifecycle])
def test_each_micro_batch_emits_closings_and_evicts_their_state(
    spark, tmp_path, state_dir, query
):
    results = [
        result(*row)
        for row in (
            (1, 1, 90, 1),
            (2, 2, 80, 3),
            (3, 2, 70, 3, 40),
            (4, 3, 30, 4),
            (5, 3, 9, 1),
        )
    ]
    tables = {
        "assignments": [make_assignment(n, n) for n in range(1, 5)],
        "service_replies": results,
    }
    input_dir = write_in_chunks(tmp_path, scenario.make_initial_tables() | tables)
    snapshots = []
    add_file(input_dir, schemas.WORK_FEED, [])

    def record_state_and_get_watermark():
        store = Store(spark, input_dir, state_dir)
        row_counts = [
            store.read(table).count()
            for table in (schemas.CLOSINGS, schemas.WAITING_ENROLMENTS)
        ]
        snapshots.append((*row_counts, bool(spark.streams.active)))
        return ago(minutes=9)

    query(
        spark,
        input_dir,
        state_dir,
        complete_until=record_state_and_get_watermark,
        files_per_batch=1,
    )
    assert list(
        dict.fromkeys(snapshot[:2] for snapshot in snapshots if snapshot[0])
    ) == [(1, 3), (2, 2), (3, 1)]
    assert (2, 2, True) in snapshots
    assert collect_rows(Store(spark, input_dir, state_dir), schemas.CLOSINGS, "*") == [
        (1, "graded", ago(minutes=90), 1, 100),
        (2, "expired", ago(minutes=60, seconds=-1), 0, 40),
        (3, "graded", ago(minutes=9), 1, 100),
    ]


def test_new_assignment_on_existing_enrolment_recovers_evicted_results(
    spark, tmp_path, state_dir
):
    results = [result(1, 1, 90, 1), result(2, 2, 24 * 60, 4, 7), result(3, 2, 80, 4, 8)]
    tables = {
        "assignments": [make_assignment(1, 1), make_assignment(2, 2)],
        "service_replies": results,
    }
    input_dir = write_input_folder(tmp_path, **scenario.make_initial_tables(), **tables)
    streams.stream_outcomes(spark, input_dir, state_dir, complete_until=ago(minutes=60))
    store = Store(spark, input_dir, state_dir)
    assert collect_rows(store, schemas.WAITING_ENROLMENTS, "sdo_mmember_id") == [(2,)]

    new_assignments_df = make_df(
        spark,
        schemas.ASSIGNMENTS,
        [make_assignment(3, 1), make_assignment(4, 2, YESTERDAY)],
    )
    with store.transaction() as txn:
        txn.append(schemas.ASSIGNMENTS, new_assignments_df)
    closings_df = streams.stream_outcomes(spark, input_dir, state_dir).drop(
        "closed_at", "sdo_status_id"
    )
    assert_same_rows(
        closings_df, [(1, "graded", 100), (3, "graded", 100), (4, "expired", 7)]
    )
