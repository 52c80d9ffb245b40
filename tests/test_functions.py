"""Example-based tests for column functions and status transition rules. All secrets are dummy values."""

from datetime import datetime
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import col

from crewbrief import schemas
from crewbrief.config import GradingRules, PassingScoreRange
from crewbrief.functions import names, parsing, signing, times
from crewbrief.operators import requests, transitions
from crewbrief.sources import replies, transport
from tests.builders import NOW, TODAY, YESTERDAY, ago, make_df, result_body
from tests.scenario import ENDPOINTS


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_integer_parsing_is_strict(spark):
    cases = {" 7\n": 7, "007": 7, "+7": 7, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(
        ["", None, "12.5", "7.", "1 024", "1e3", "٣", "\x017", "2147483648", "+-7"]
    )
    assert (
        apply_to_texts(spark, lambda text: parsing.to_integer(text, "int"), cases)
        == cases
    )


def test_json_parsing_requires_exactly_one_valid_object(spark):
    cases = {' {"a": 1}\n': "1", '{"a": "x\\"\\\\", "A": 2}': 'x"\\'}
    cases |= dict.fromkeys(
        [
            '{"A": 1}',
            '{"a": 1} x',
            '{"a": 1},{"a": 2}',
            '{"a": 1}]',
            '{"a": 1, "b":',
            "{'a': 1}",
            '[{"a": 1}]',
        ]
    )
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    parsed_df = parsing.with_json_fields(df, "fields", col("text"), {"a": "value"})
    assert dict(parsed_df.select("text", "fields.value").collect()) == cases


def test_login_base_transliterates_names(spark):
    cases = {
        ("Иванов", "Иван", "Иванович"): "Ivanov_II",
        ("Чехов", "Антон", "Павлович"): "chehov_AP",
        ("ЩУКИН", "Юрий", "Яковлевич"): "ShhUKIN_YuYa",
        ("Подъячев", "Жан", ""): "Podyachev_Zh",
        ("Соловьёв", None, None): "Solovyov_",
        ("Ілєнко", "Ян", "🔧x"): "ІlEnko_Ya🔧",
    }
    staff_df = spark.createDataFrame(
        list(cases), "name string, first_name string, last_name string"
    )
    assert {
        row[:3]: row[3] for row in staff_df.select("*", names.login_base()).collect()
    } == cases


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = times.at(datetime(2024, 3, 31, 2, 30, 5, 7))
    formatted_cols = (
        times.format_work_timestamp(timestamp),
        times.format_learning_timestamp(timestamp),
    )
    since_midnight = times.seconds_between(
        times.at(datetime(2024, 3, 31)), times.add_seconds(timestamp, 3600)
    )
    assert spark.range(1).select(
        *formatted_cols, times.hour_start(timestamp), since_midnight
    ).first() == (
        "31.03.2024 02:30:05",
        "2024-03-31 02:30:05.000",
        datetime(2024, 3, 31, 2),
        12605,
    )


def test_signature_and_percent_encoding(spark):
    url = "https://lms.example/api/measureResults/7?appid=demo"
    secret = signing.secret_column(spark, "test-key")
    assert apply_to_texts(
        spark, lambda text: signing.signature(text, secret), [url]
    ) == {url: "793B32C4B05D998CF573C641D17BBD35"}
    cases = {"a b+c*~/:?=&-._": "a%20b%2Bc%2A~/:?=&-._", "%2F я": "%252F%20%D1%8F"}
    assert apply_to_texts(spark, signing.percent_encode, cases) == cases


def test_secret_is_not_leaked_in_plans_rows_or_repr(spark, capsys):
    signed_df = requests.get_result_requests(
        spark.range(1).toDF("sdo_mmember_id"), ENDPOINTS
    )
    print(signed_df.collect(), ENDPOINTS)
    signed_df.explain("extended")
    output = capsys.readouterr().out
    assert "measureResults" in output and ENDPOINTS.secret not in output


@pytest.mark.parametrize(
    ("poll_time", "days"),
    [(datetime(2024, 1, 15, 19, 59, 59), 1), (datetime(2024, 1, 15, 20), 2)],
)
def test_poll_includes_next_day_from_8pm(spark, poll_time, days):
    assert requests.crew_days(spark.range(1), poll_time).count() == days


# Each case: (content designer, stored status, work date, reply, expected (rule_no, new_status, closes, reports))
TRANSITIONS = [
    (1, None, YESTERDAY, {"error": "timeout"}, (0, 4, False, False)),
    (1, None, TODAY, {"body": result_body(1, 89)}, (1, 0, True, True)),
    (1, None, YESTERDAY, {"body": result_body(1, 90)}, (1, 1, True, True)),
    (1, 0, TODAY, {"body": result_body(1, 89)}, (1, 0, False, False)),
    (2, 3, TODAY, {"body": result_body(1, 99)}, (2, 0, True, True)),
    (2, 3, TODAY, {"body": result_body(1, 100)}, (2, 1, True, True)),
    (2, 3, TODAY, {"body": result_body(1, 101)}, (2, 0, True, True)),
    (None, 4, TODAY, {"body": result_body(1, 0)}, (3, 1, True, True)),
    (
        1,
        4,
        TODAY,
        {"body": result_body(3, started=ago(seconds=1201))},
        (4, 0, True, True),
    ),
    (1, 1, YESTERDAY, {"body": result_body(1)}, (4, 0, True, True)),
    (1, 4, TODAY, {"body": result_body(0)}, (5, 0, False, True)),
    (
        1,
        4,
        TODAY,
        {"body": result_body(3, started=ago(seconds=1200))},
        (6, 3, False, False),
    ),
    (1, None, YESTERDAY, {"error": "HTTP 404"}, (7, 0, True, True)),
    (1, None, TODAY, {"body": '{"error": "busy"}'}, (8, 4, False, False)),
]


def apply_transition_rules(spark, cases, rules):
    job_types = [
        {"jp_id": n, "sdo_content_designer": case[0]} for n, case in enumerate(cases)
    ]
    assignments = [
        {
            "jp_instructions_id": n,
            "jp_id": n,
            "sdo_mmember_id": n,
            "sdo_status_id": case[1],
            "work_date": case[2],
        }
        for n, case in enumerate(cases)
    ]
    result_replies = [
        {"kind": "result", "sdo_mmember_id": n, **case[3]}
        for n, case in enumerate(cases)
    ]
    open_df = transitions.open_assignments(
        make_df(spark, schemas.ASSIGNMENTS, assignments),
        make_df(spark, schemas.JOB_TYPES, job_types),
    )
    joined_df = transitions.attach_results(
        open_df,
        replies.current_replies(
            make_df(spark, schemas.SERVICE_REPLIES, result_replies)
        ),
    )
    transitions_df = transitions.decide_transitions(joined_df, NOW, rules).orderBy(
        "jp_instructions_id"
    )
    return transitions_df.select("rule_no", "new_status", "closes", "reports").collect()


def test_all_transition_rules(spark):
    assert apply_transition_rules(spark, TRANSITIONS, GradingRules()) == [
        case[-1] for case in TRANSITIONS
    ]


def test_passing_scores_and_time_limit_are_configurable(spark):
    cases = [
        (3, 4, TODAY, {"body": result_body(1, 49)}),
        (1, 4, TODAY, {"body": result_body(3, started=ago(seconds=61))}),
    ]
    assert apply_transition_rules(
        spark, cases, GradingRules({3: PassingScoreRange(50)}, 60)
    ) == [(3, 0, True, True), (4, 0, True, True)]


def test_http_transport_streams_text_and_reports_error_status_codes(monkeypatch):
    assert "".join(transport.HttpTransport()("GET", "data:,%D0%AF", None)) == "Я"
    chunks = list(transport.HttpTransport()("GET", "data:,x" + "%D0%AF" * 70_000, None))
    assert len(chunks) == 3 and "".join(chunks) == "x" + "Я" * 70_000

    def raise_not_found(request, timeout):
        raise HTTPError(request.full_url, 404, "Not Found", None, None)

    monkeypatch.setattr(transport, "urlopen", raise_not_found)
    with pytest.raises(OSError, match=f"^{replies.NOT_FOUND_ERROR}$"):
        transport.HttpTransport()("GET", "https://lms.example/api", None)
