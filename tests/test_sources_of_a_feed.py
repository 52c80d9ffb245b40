"""Tests that intake processes both external and polled replies, with neither source masking the other."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from crewbrief import schemas
from crewbrief.plans.maintenance import pack_tables
from crewbrief.queries import intake, streams
from crewbrief.sources.files import FileSystem
from crewbrief.sources.store import Store
from tests import scenario
from tests.builders import NOW, TODAY, ago, work_body, write_input_folder
from tests.comparing import assert_same_rows
from tests.scenario import IVANOV, PETROV, calls, make_fake_transport, collect_rows
from tests.test_streams import wait_for

CREW = {"pred_id": 1, "podr_id": 1, "work_date": TODAY}


def make_external_reply(seq, item_id):
    body = work_body(PETROV | {"jpinstructionsid": item_id}, {"jpnum": "no id"})
    return CREW | {"seq": seq, "fetched_at": ago(hours=1), "body": body}


def count_ingested_items(store):
    messages = [
        message
        for event, message in collect_rows(store, schemas.LOG, "event message")
        if event == "intake"
    ]
    return sum(int(message.split(", ")[1].split()[0]) for message in messages)


def test_intake_runs_concurrently_with_polling_and_resumes_after_failure(
    spark, tmp_path, state_dir, monkeypatch
):
    input_dir = write_input_folder(
        tmp_path,
        **scenario.make_initial_tables(),
        work_feed=[make_external_reply(1, 201)]
    )
    call_log = str(tmp_path / "calls.txt")
    next_poll_time = NOW + timedelta(hours=1)
    original_publish = FileSystem.publish_text
    stream_kwargs = {
        "endpoints": scenario.ENDPOINTS,
        "transport": make_fake_transport(call_log),
        "follow_input": True,
    }

    def fail_on_intake_commit(fs, location, text):
        if text.count(str(2**62 + 2)) > 1:
            raise InterruptedError
        original_publish(fs, location, text)

    def generate_poll_times():
        yield NOW
        wait_for(lambda: Store(spark, input_dir, state_dir).mark("intake"))
        assert Store(spark, input_dir, state_dir).read(schemas.ASSIGNMENTS).count() == 3
        monkeypatch.setattr(FileSystem, "publish_text", fail_on_intake_commit)
        yield next_poll_time

    with pytest.raises(StreamingQueryException):
        streams.stream_poll_intake(
            spark,
            input_dir,
            state_dir,
            poll_times=generate_poll_times(),
            **stream_kwargs
        )
    monkeypatch.undo()
    result_df = streams.stream_poll_intake(
        spark, input_dir, state_dir, poll_times=[NOW, next_poll_time], **stream_kwargs
    )
    assert_same_rows(
        result_df.drop("jpnum", "work_date"),
        [
            (101, "P1", NOW, 2, True, 70),
            (102, "P2", NOW, 2, True, None),
            (201, "P2", ago(hours=1), 1, True, None),
        ],
    )
    assert [len(calls(call_log, url_part)) for url_part in ("getjpi", "members")] == [
        2,
        1,
    ]
    store = Store(spark, input_dir, state_dir)
    assert (
        store.read(schemas.STATUS_JOURNAL).count()
        == store.read(schemas.OUTBOX).count()
        == 3
    )


def test_reassigned_item_enrols_new_person_and_keeps_original_assignment(
    spark, tmp_path, state_dir
):
    polls = [
        CREW
        | {
            "fetched_at": ago(minutes=50),
            "body": work_body(IVANOV | {"personid": "P2", "tpperson": "22"}),
        },
        CREW | {"body": work_body(IVANOV, IVANOV)},
    ]
    input_dir = write_input_folder(
        tmp_path,
        **scenario.make_initial_tables(),
        **scenario.make_recorded_replies() | {"work_feed": polls}
    )
    streams.stream_poll_intake(spark, input_dir, state_dir, poll_times=[ago(hours=1)])
    result_df = streams.stream_poll_intake(spark, input_dir, state_dir).drop(
        "jpnum", "work_date"
    )
    assert_same_rows(
        result_df,
        [(101, "P2", ago(hours=1), 1, True, None), (101, "P1", NOW, 2, False, 70)],
    )
    assert collect_rows(
        Store(spark, input_dir, state_dir),
        schemas.ASSIGNMENTS,
        "personal_id sdo_mmember_id",
    ) == [(1, None)]
