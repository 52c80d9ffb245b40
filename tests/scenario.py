"""A small railway dataset and helpers for the job tests. All names, numbers and credentials are synthetic."""

import json
import re
from pathlib import Path

from crewbrief import schemas
from crewbrief.config import Endpoints
from crewbrief.plans.run import Run
from crewbrief.sources import snapshots
from crewbrief.sources.store import Store
from tests.builders import (
    NOW,
    RECEIPT_BODY,
    TODAY,
    ago,
    page_body,
    result_body,
    settings_xml,
    staff_record,
    work_body,
)
from tests.comparing import to_row_counts

ENDPOINTS = Endpoints(
    master_url="https://master.example/forms",
    work_url="http://work.example",
    learning_url="https://lms.example/api",
    app_id="app",
    secret="s3cr3t-for-tests",
    connections=2,
    master_login="night-shift",
    master_password="made up&pass",
)
TOKEN = "made-up-token"

IVANOV = {
    "jpinstructionsid": 101,
    "jpnum": "JP1",
    "personid": "P1",
    "tpperson": "11",
    "displayname": "Иванов",
}
PETROV = {
    "jpinstructionsid": 102,
    "jpnum": "JP9",
    "personid": "P2",
    "tpperson": "22",
    "displayname": "Петров",
}
STAFF_PAGE = page_body(
    staff_record(1, PERSONID="P1"), staff_record(2), staff_record("x")
)
WORK_REPLY = work_body(IVANOV, PETROV, {"jpnum": "no id"})
PERSON_FOUND_BODY = json.dumps(
    [{"personemail": "ivanov@staff.example", "personid": "5001"}]
)


def make_initial_tables(**enabled_flags):
    """Return seed tables with one crew to poll and one job type with content, but no staff or assignments."""
    return {
        "settings_docs": [
            {"docform_id": 10001, "shablon": shablon}
            for shablon in (settings_xml(**enabled_flags), b"<cut")
        ],
        "enterprises": [
            {
                "pred_id": 1,
                "dor_kod": 1,
                "vd_id": 900,
                "gr_id": 70,
                "added": ago(days=99),
            }
        ],
        "crews": [{"pred_id": 1, "podr_id": 1, "added": ago(days=99)}],
        "job_types": [
            {
                "jp_id": 5,
                "jpnum": "JP1",
                "name": "Осмотр",
                "sdo_content_id": 8,
                "sdo_content_designer": 1,
            }
        ],
    }


def make_recorded_replies():
    """Return recorded feed and service replies.

    Ivanov is linked, enrolled and passes. Petrov's personnel number is unknown, and his job type has no content.
    """
    poll_key = {"pred_id": 1, "podr_id": 1, "work_date": TODAY}
    receipt = {
        "kind": "status",
        "jp_instructions_id": 101,
        "sent_status": 3,
        "sent_result": "",
        "body": RECEIPT_BODY,
    }
    return {
        "master_feed": [
            {
                "form_id": snapshots.STAFF.form_id,
                "fetched_at": ago(hours=12),
                "body": STAFF_PAGE,
            },
            {
                "form_id": snapshots.ROADS.form_id,
                "fetched_at": ago(hours=12),
                "body": page_body({"dor_kod": "1"}),
            },
            {
                "form_id": snapshots.EDGES.form_id,
                "fetched_at": ago(hours=12),
                "error": "timeout",
            },
        ],
        "work_feed": [
            {**poll_key, "body": WORK_REPLY},
            {**poll_key, "body": "<html>"},
            {**poll_key, "body": work_body(IVANOV)},
        ],
        "service_replies": [
            {"kind": "person", "tpperson": "11", "body": PERSON_FOUND_BODY},
            {
                "kind": "session",
                "jp_id": 5,
                "work_date": TODAY,
                "body": '{"meid": 900}',
            },
            {
                "kind": "enrol",
                "sdo_measure_id": 900,
                "sdo_person_id": 5001,
                "body": "70",
            },
            {"kind": "result", "sdo_mmember_id": 70, "error": "timeout"},
            {"kind": "result", "sdo_mmember_id": 70, "body": result_body(1, 95)},
            receipt,
        ],
    }


def make_fake_transport(call_log, failing=()):
    """Return a fake transport that mirrors :func:`make_recorded_replies` and logs each call to the file ``call_log``."""
    responses = {
        "/login?": f'<session sid="{TOKEN}"/>',
        f"formId:{snapshots.STAFF.form_id}": STAFF_PAGE,
        "/forms?": "{}",
        "/getjpi": WORK_REPLY,
        "/setjpi": RECEIPT_BODY,
        "pwtabnumber=11": PERSON_FOUND_BODY,
        "pwtabnumber=": "[]",
        "contentid=8": '{"meid": 900}',
        "/childMeasures/900": "",
        "/measures/900/members/5001": "70",
        "/measureResults/70": result_body(1, 95),
    }

    def transport(method, url, body):
        with open(call_log, "a") as log:
            log.write(f"{method} {url} {body}\n")
        if any(substring in f"{url} {body}" for substring in failing):
            raise TimeoutError("timeout")
        return next(
            response
            for substring, response in responses.items()
            if substring in f"{url} {body}"
        )

    return transport


def calls(call_log, pattern):
    lines = Path(call_log).read_text().splitlines() if Path(call_log).exists() else []
    return [line for line in lines if re.search(pattern, line)]


def open_run(spark, input_dir, state_dir, transport=None, as_of=NOW):
    return Run(Store(spark, input_dir, state_dir), as_of, ENDPOINTS, transport)


def collect_rows(store, table, columns):
    return sorted(
        (tuple(row) for row in store.read(table).select(*columns.split()).collect()),
        key=str,
    )


def collect_all_tables(store):
    return {
        table.name: to_row_counts(store.read(table))
        for table in schemas.TABLES
        if store.parts(table)
    }
