"""Tests for authenticated snapshot fetching and streaming pagination. All credentials are dummy values."""

import json
import tracemalloc
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from crewbrief.queries.master_data import poll_master_data
from crewbrief.sources import transport
from tests import scenario
from tests.builders import NOW, write_input_folder
from tests.comparing import assert_same_rows
from tests.scenario import calls, make_fake_transport

_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
)
_TEXTS = st.text('ad"\\,]}[{:Я🔧 ', max_size=20)
_VALUES = st.recursive(
    _SCALARS | _TEXTS,
    lambda children: st.lists(children) | st.dictionaries(_TEXTS, children),
    max_leaves=6,
)


def test_each_form_is_requested_once_with_separate_login(spark, tmp_path, state_dir):
    input_dir = write_input_folder(tmp_path)
    call_log = str(tmp_path / "calls.txt")
    poll_kwargs = {
        "endpoints": replace(scenario.ENDPOINTS, page_rows=2),
        "transport": make_fake_transport(call_log),
    }
    for _ in range(2):
        pages_df = poll_master_data(spark, input_dir, state_dir, **poll_kwargs)
    request_body = '{predId:0,sotrId:0,formId:21530902,periodId:0,"filterStr":""}'
    expected_staff_pages = [
        (NOW, 21530902, 0, request_body, 2, "1:1", "1:2"),
        (NOW, 21530902, 1, request_body, 1, None, None),
    ]
    assert_same_rows(pages_df.where("n_rows > 0"), expected_staff_pages)
    assert pages_df.count() == 7 and len(calls(call_log, "")) == 12
    assert set(calls(call_log, "GET")) == {
        "GET https://master.example/login?login=night-shift&password=made+up%26pass None"
    }
    assert (
        f"POST https://master.example/forms?sid={scenario.TOKEN} {request_body}"
        in calls(call_log, "POST")
    )
