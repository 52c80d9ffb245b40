"""Build outbound requests to the work-order service and the learning service."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_format,
    explode,
    format_string,
    inline,
    left,
    lit,
    struct,
    when,
)

from crewbrief.codes import WorkStatus
from crewbrief.config import Endpoints
from crewbrief.functions.outcomes import result_code
from crewbrief.functions.parsing import null_to_empty
from crewbrief.functions.signing import secret_column, percent_encode, signature
from crewbrief.functions.soap import element, build_soap_envelope, build_text_element
from crewbrief.functions.times import (
    at,
    format_learning_timestamp,
    next_midnight,
    add_seconds,
    format_work_date,
    format_work_timestamp,
)

# Polls at or after this hour also request the next day's work.
LOOK_AHEAD_HOUR = 20
# The text between the date and job name in a session title, and the service's maximum title length.
TITLE_INFIX = ". Инструктаж. "
TITLE_LENGTH = 255


def _covered_days(poll_time: datetime) -> list[date]:
    today = poll_time.date()
    return (
        [today, today + timedelta(days=1)]
        if poll_time.hour >= LOOK_AHEAD_HOUR
        else [today]
    )


def crew_days(crews_df: DataFrame, poll_time: datetime) -> DataFrame:
    """Return one row per crew and ``work_date`` covered by a poll at ``poll_time``."""
    return crews_df.withColumn("work_date", explode(lit(_covered_days(poll_time))))


def build_crew_polls(crews_df: DataFrame, poll_times: Iterable[datetime]) -> DataFrame:
    """Return :func:`crew_days` for multiple polls, with each poll's time as ``fetched_at``."""
    poll_day_structs = (
        struct(at(poll_time).alias("fetched_at"), lit(day).alias("work_date"))
        for poll_time in sorted(set(poll_times))
        for day in _covered_days(poll_time)
    )
    return crews_df.select("*", inline(array(*poll_day_structs)))


def with_request_keys(crews_df: DataFrame) -> DataFrame:
    """Add ``pred`` and ``podr``, the crew's identifiers in the work-order service."""
    return crews_df.withColumns(
        {
            "pred": concat_ws("_", lit("PRED"), "pred_id"),
            "podr": concat_ws("_", lit("PODR"), "pred_id", "podr_id"),
        }
    )


def work_requests(
    crews_df: DataFrame, poll_time: datetime, namespace: str
) -> DataFrame:
    """Build a SOAP request for each crew's work on each day covered by the poll."""
    crew_days_df = with_request_keys(
        crew_days(crews_df.select("pred_id", "podr_id"), poll_time)
    )
    date_text = format_work_date(col("work_date"))
    fields = {"Date": date_text, "Pred": col("pred"), "Podr": col("podr")}
    body = build_soap_envelope(
        "GetJpiRequest",
        namespace,
        *(build_text_element(*field) for field in fields.items()),
    )
    return crew_days_df.select(
        "pred_id",
        "podr_id",
        "work_date",
        date_text.alias("date_text"),
        "pred",
        "podr",
        body.alias("body"),
    )


def build_status_messages(
    journal_df: DataFrame, send_time: datetime, namespace: str
) -> DataFrame:
    """Build one SOAP message per distinct assignment, status and result. Only ``EXECUTED`` messages have a date."""
    changes_df = journal_df.select(
        "jp_instructions_id", "status", result_code().alias("result")
    ).distinct()
    result_date = when(
        col("status") == WorkStatus.EXECUTED, format_work_timestamp(at(send_time))
    ).otherwise("")
    fields = {
        "jpinstructionsid": col("jp_instructions_id"),
        "result": col("result"),
        "status": col("status"),
        "dateresult": result_date,
    }
    item = element("JPI", *(build_text_element(*field) for field in fields.items()))
    return changes_df.withColumns(
        {
            "dateresult": result_date,
            "body": build_soap_envelope("SetJpiRequest", namespace, item),
        }
    )


def session_end() -> Column:
    """Return the session end time, which is the last second of its work date."""
    return add_seconds(next_midnight(col("work_date")), -1)


def build_session_specs(missing_sessions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the ``title``, ``starts_at`` and ``ends_at`` of the session to create for each job type and day."""
    title = concat(
        date_format("work_date", "yyyy.MM.dd"), lit(TITLE_INFIX), null_to_empty("name")
    )
    return missing_sessions_df.withColumns(
        {
            "title": left(title, lit(TITLE_LENGTH)),
            "starts_at": at(as_of),
            "ends_at": session_end(),
        }
    )


def _sign_requests(
    df: DataFrame,
    endpoints: Endpoints,
    method: str,
    relative_url: Column,
    encode: bool = False,
) -> DataFrame:
    """Add ``method``, ``url`` and ``sign``. ``relative_url`` is appended to the base URL and must end in ``?`` or ``&``."""
    unsigned_url = concat(
        lit(endpoints.learning_url), relative_url, lit(f"appid={endpoints.app_id}")
    )
    url_signature = signature(
        unsigned_url, secret_column(df.sparkSession, endpoints.secret)
    )
    signed_url = concat(
        percent_encode(unsigned_url) if encode else unsigned_url, lit("&sign="), "sign"
    )
    return df.withColumn("sign", url_signature).withColumns(
        {"method": lit(method), "url": signed_url}
    )


def find_person_requests(numbers: DataFrame, endpoints: Endpoints) -> DataFrame:
    return _sign_requests(
        numbers, endpoints, "GET", format_string("?pwtabnumber=%s&", "tpperson")
    )


def create_session_requests(
    missing_sessions_df: DataFrame, endpoints: Endpoints, as_of: datetime
) -> DataFrame:
    relative_url = format_string(
        "?contentid=%s&mecontenttype=0&meeduform=0&meenddate=%s&mename=%s&mestartdate=%s&metype=1&",
        "sdo_content_id",
        format_learning_timestamp(col("ends_at")),
        "title",
        format_learning_timestamp(col("starts_at")),
    )
    return _sign_requests(
        build_session_specs(missing_sessions_df, as_of),
        endpoints,
        "POST",
        relative_url,
        encode=True,
    )


def add_to_group_requests(sessions: DataFrame, endpoints: Endpoints) -> DataFrame:
    relative_url = format_string(
        "/measureGroups/%s/childMeasures/%s?",
        lit(endpoints.session_group),
        "sdo_measure_id",
    )
    return _sign_requests(sessions, endpoints, "POST", relative_url)


def enrol_requests(pairs: DataFrame, endpoints: Endpoints) -> DataFrame:
    relative_url = format_string(
        "/measures/%s/members/%s?regtype=1&", "sdo_measure_id", "sdo_person_id"
    )
    return _sign_requests(pairs, endpoints, "POST", relative_url)


def get_result_requests(enrolments: DataFrame, endpoints: Endpoints) -> DataFrame:
    return _sign_requests(
        enrolments,
        endpoints,
        "GET",
        format_string("/measureResults/%s?", "sdo_mmember_id"),
    )
