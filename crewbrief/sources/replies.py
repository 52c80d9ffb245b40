"""Decode replies to individual service calls: person lookups, new sessions, enrolments, results and receipts."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullifzero,
    when,
    zeroifnull,
)

from crewbrief.functions.parsing import (
    get_json_string,
    to_id,
    to_integer,
    with_parsed_json,
    with_json_fields,
)
from crewbrief.functions.soap import with_soap_body
from crewbrief.functions.times import parse_result_time
from crewbrief.operators.lookups import (
    RECENCY_ORDER,
    first_per_key,
    last_per_key,
    lookup,
)
from crewbrief.session import checkpoint

# Error returned by the learning service when an enrolment has no result yet.
NOT_FOUND_ERROR = "HTTP 404"

# Maps the learning service's result fields to column names.
RESULT_FIELDS = {
    "mrstatusid": "status",
    "mrscore": "points",
    "mrscoreinpercent": "percentage",
    "mrduration": "duration",
    "mmid": "mmid",
    "mrstarttime": "started",
    "mrendtime": "ended",
}

# Per call kind, a SQL expression that derives an integer lookup key from the request. Replies are indexed by it.
_SUBJECT_KEY_EXPRS = {
    "person": "xxhash64(tpperson)",
    "session": "unix_date(work_date)",
    "enrol": "sdo_measure_id",
    "group": "sdo_measure_id",
    "status": "jp_instructions_id",
}
LOOKUP_KINDS = ("person", "session", "enrol", "group")


def subject(kind: str) -> Column:
    return expr(f"bigint({_SUBJECT_KEY_EXPRS[kind]})")


def by_subject(replies: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Filter replies to the given kinds and add the ``subject`` lookup key."""
    subject_exprs = (when(col("kind") == kind, subject(kind)) for kind in kinds)
    return _filter_by_kind(replies, *kinds).withColumn(
        "subject", coalesce(*subject_exprs)
    )


def _filter_by_kind(replies: DataFrame, *kinds: str) -> DataFrame:
    return replies.where(col("kind").isin(*kinds))


def _body_if_successful() -> Column:
    return expr("IF(error IS NULL, body, NULL)")


def decode_persons(replies: DataFrame) -> DataFrame:
    """Decode person replies into an ``outcome``, plus the learning service id and email when ``accepted``."""
    payload = col("found")
    parsed_df = with_parsed_json(
        _filter_by_kind(replies, "person"), "found", _body_if_successful(), "variant"
    ).withColumns(
        {
            "email": get_json_string(payload, "$[0].personemail"),
            "id_text": get_json_string(payload, "$[0].personid"),
        }
    )
    return parsed_df.withColumn("id", to_id(col("id_text"))).selectExpr(
        "seq",
        "fetched_at",
        "tpperson",
        """CASE
            WHEN try_variant_get(found, '$[0]') IS NULL THEN 'no_reply'
            WHEN email = '' THEN 'no_email'
            WHEN id_text = '' THEN 'no_id'
            WHEN id IS NULL THEN 'bad_id'
            ELSE 'accepted' END AS outcome""",
        "IF(outcome = 'accepted', id, NULL) AS sdo_person_id",
        "IF(outcome = 'accepted', email, NULL) AS email",
    )


def get_found_persons(replies: DataFrame) -> DataFrame:
    """Return ``sdo_person_id`` and ``email`` from the first accepted reply for each personnel number."""
    accepted_df = (
        decode_persons(replies)
        .where(col("outcome") == "accepted")
        .dropna(subset="tpperson")
    )
    persons_df = accepted_df.select("tpperson", "seq", "sdo_person_id", "email")
    return first_per_key(persons_df, ["tpperson"], ["seq"]).drop("seq")


def decode_created_ids(replies: DataFrame) -> DataFrame:
    """Extract ``created_id`` from session and enrolment replies; it is null where creation failed."""
    body = _body_if_successful()
    is_session = col("kind") == "session"
    parsed_df = with_parsed_json(
        _filter_by_kind(replies, "session", "enrol"),
        "session",
        when(is_session, body),
        "struct<meid: bigint>",
    )
    return parsed_df.withColumn(
        "created_id",
        when(is_session, nullifzero("session.meid")).otherwise(to_id(body)),
    )


def _get_first_created_ids(
    replies: DataFrame, kind: str, request_keys: list[str], output_col: str
) -> DataFrame:
    accepted_df = decode_created_ids(_filter_by_kind(replies, kind)).dropna(
        subset=[*request_keys, "created_id"]
    )
    return accepted_df.groupBy(*request_keys).agg(
        min_by("created_id", "seq").alias(output_col)
    )


def get_created_sessions(replies: DataFrame) -> DataFrame:
    """Return ``sdo_measure_id`` from the first accepted reply for each job type and work date."""
    return _get_first_created_ids(
        replies, "session", ["jp_id", "work_date"], "sdo_measure_id"
    )


def get_created_enrolments(replies: DataFrame) -> DataFrame:
    """Return ``sdo_mmember_id`` from the first accepted reply for each session and ``sdo_person_id``."""
    return _get_first_created_ids(
        replies, "enrol", ["sdo_measure_id", "sdo_person_id"], "sdo_mmember_id"
    )


def get_grouped_sessions(replies: DataFrame) -> DataFrame:
    """Return the ids of sessions that the service has added to the session group."""
    return (
        _filter_by_kind(replies, "group")
        .where(col("error").isNull())
        .select("sdo_measure_id")
    )


@cache
def _result_value_columns() -> tuple[Column, dict[str, Column]]:
    """Build the expressions that parse ``fields``: the ``status``, and the other values (null without a status)."""
    fields = col("fields")
    numeric_types = {
        "points": "int",
        "percentage": "int",
        "duration": "int",
        "mmid": "bigint",
    }
    value_columns = {
        name: zeroifnull(to_integer(fields[name], data_type))
        for name, data_type in numeric_types.items()
    }
    value_columns |= {
        name: parse_result_time(fields[name]) for name in ("started", "ended")
    }
    has_status = isnotnull("status")
    return to_integer(fields["status"], "int"), {
        name: when(has_status, value) for name, value in value_columns.items()
    }


def decode_results(replies: DataFrame) -> DataFrame:
    """Decode result replies into an ``outcome``: ``result`` (with its values), ``no_result`` or ``failed_call``."""
    status, value_columns = _result_value_columns()
    outcome_expr = f"""CASE
        WHEN error <> '{NOT_FOUND_ERROR}' THEN 'failed_call'
        WHEN status IS NULL THEN 'no_result'
        ELSE 'result' END"""
    return (
        with_json_fields(
            _filter_by_kind(replies, "result"),
            "fields",
            _body_if_successful(),
            RESULT_FIELDS,
        )
        .withColumn("status", status)
        .withColumns(value_columns)
        .selectExpr(
            "seq",
            "fetched_at",
            "body",
            "error",
            "sdo_mmember_id",
            f"{outcome_expr} AS outcome",
            "status",
            *value_columns,
        )
    )


def results(replies: DataFrame) -> DataFrame:
    """Return every result reported for an enrolment."""
    decoded_df = decode_results(replies.dropna(subset="sdo_mmember_id"))
    return decoded_df.where(col("status").isNotNull()).drop(
        "body", "error", "outcome", "mmid"
    )


def result_polls(replies: DataFrame) -> DataFrame:
    """Return the raw result replies that have an enrolment id."""
    polls = _filter_by_kind(replies, "result").where(col("sdo_mmember_id").isNotNull())
    return polls.select("sdo_mmember_id", *RECENCY_ORDER, "body", "error")


def newest_polls(polls: DataFrame) -> DataFrame:
    """Return the latest result reply for each enrolment, whether or not it is valid."""
    return last_per_key(polls, ["sdo_mmember_id"], RECENCY_ORDER)


def current_replies(latest_polls: DataFrame) -> DataFrame:
    """Decode the latest poll for each enrolment. Older polls are never parsed."""
    return decode_results(latest_polls.withColumn("kind", lit("result"))).drop(
        *RECENCY_ORDER, "body", "error", "mmid"
    )


def build_result_quarantine_rows(replies: DataFrame) -> DataFrame:
    """Build quarantine rows for failed result calls and for successful replies that contain no result."""
    rejected_df = decode_results(replies).where(
        col("status").isNull() & ~col("error").eqNullSafe(NOT_FOUND_ERROR)
    )
    return rejected_df.select(
        lit("result").alias("feed"),
        "seq",
        lit(None).cast("int").alias("pos"),
        "fetched_at",
        when(col("error").isNull(), "malformed").otherwise("transport").alias("reason"),
        col("error").alias("detail"),
        "body",
    )


def _decode_status_replies(replies: DataFrame) -> DataFrame:
    """Decode status replies into the message key and an ``accepted`` flag. The response code is ignored."""
    status_replies = _filter_by_kind(replies, "status").dropna(
        subset=["jp_instructions_id", "sent_status", "sent_result"]
    )
    return with_soap_body(
        status_replies, "SetJpiResponse: struct<code: string>"
    ).selectExpr(
        "jp_instructions_id",
        "sent_status AS status",
        "sent_result AS result",
        *RECENCY_ORDER,
        "soap.SetJpiResponse IS NOT NULL AS accepted",
    )


def receipts(replies: DataFrame) -> DataFrame:
    """Return the acknowledgements of status messages, with their message keys."""
    return _decode_status_replies(replies).where("accepted").drop("seq", "accepted")


def refusals(replies: DataFrame) -> DataFrame:
    """For each message with a reply, count the replies before its first acknowledgement, or all if it has none."""
    message_keys = ["jp_instructions_id", "status", "result"]
    attempts_df = checkpoint(_decode_status_replies(replies))
    first_ack_df = (
        attempts_df.where("accepted")
        .groupBy(*message_keys)
        .agg(F.min("seq").alias("first_accepted"))
    )
    is_refusal = isnull("first_accepted") | (col("seq") < col("first_accepted"))
    return (
        lookup(attempts_df, first_ack_df, message_keys)
        .groupBy(*message_keys)
        .agg(count_if(is_refusal).alias("refusals"))
    )
