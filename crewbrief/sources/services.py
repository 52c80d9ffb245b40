"""DataFrame clients for the three external services: take requests and return reply tables.

Jobs only read persisted replies. :class:`RecordedServices` relies on another process to ingest
them. :class:`LiveServices` makes the calls itself and commits the replies first, so that neither a
recomputed plan nor a restarted job repeats a call that already has a reply.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from crewbrief import schemas
from crewbrief.config import Endpoints
from crewbrief.functions.parsing import null_to_empty
from crewbrief.functions.times import at
from crewbrief.operators import requests
from crewbrief.operators.lookups import first_per_key, lookup, filter_new_keys
from crewbrief.operators.ordering import number_rows
from crewbrief.schemas import Table
from crewbrief.session import stage
from crewbrief.sources import replies, views
from crewbrief.sources.offsets import is_internal_reply, land
from crewbrief.sources.store import Store
from crewbrief.sources.transport import Transport, call_service

ServiceCall = Callable[[DataFrame], DataFrame]

# Columns that uniquely identify an hourly poll request. They also define the write order of the replies.
WORK_CALL_KEYS = ["fetched_at", "work_date", "pred_id", "podr_id"]


def fetch_and_store_replies(
    store: Store,
    table: Table,
    requests_df: DataFrame,
    key_columns: Sequence[str],
    call: ServiceCall,
    batch_size: int | None,
    existing_replies: DataFrame,
) -> None:
    """Send each distinct request not in ``existing_replies`` via ``call``, and append the replies to ``table``.

    Requests are deduplicated and ordered by ``key_columns``, then sent and committed all at once or in
    batches of ``batch_size``. In a feed table, sequence numbers continue from the existing replies.
    """
    new_requests = filter_new_keys(
        requests_df.dropDuplicates(list(key_columns)),
        existing_replies.select(*key_columns).distinct(),
        key_columns,
    )
    numbered = number_rows(new_requests, key_columns, "turn")
    n_calls = numbered.count()
    batch_size = batch_size or max(n_calls, 1)
    if n_calls > batch_size:
        # Stage to Parquet so that each batch reads only its own range of row numbers.
        numbered = stage(numbered)
    for offset in range(0, n_calls, batch_size):
        replies_df = call(
            numbered.where(col("turn").between(offset, offset + batch_size - 1))
        )
        with store.landing.get(table, nullcontext()), store.transaction() as txn:
            if table in schemas.FEEDS:
                land(
                    txn,
                    table,
                    replies_df,
                    col("turn") - offset,
                    min(batch_size, n_calls - offset),
                )
            else:
                txn.append(table, replies_df)


def read_replies_between(
    store: Store, feed: Table, start: datetime, end: datetime
) -> DataFrame:
    """Read the replies written by the job runs from ``start`` to ``end`` inclusive, including archived ones."""
    archived = feed.conform(store.read_days(schemas.ARCHIVES[feed], start.date()))
    archived = archived.where(col("fetched_at").between(at(start), at(end)))
    return (
        store.read_times(feed, start, end)
        .unionByName(archived)
        .where(is_internal_reply())
    )


def replay_recorded_replies(
    requests_df: DataFrame, recorded_replies: DataFrame
) -> DataFrame:
    """Join each distinct request to its first recorded reply. Unmatched requests get the error ``no reply``."""
    first_replies = first_per_key(
        recorded_replies.select(*requests_df.columns, "seq", "body", "error"),
        requests_df.columns,
        ["seq"],
    )
    error = when(col("seq").isNull(), "no reply").otherwise(col("error"))
    reply_columns = {
        "body": null_to_empty(when(error.isNull(), col("body"))),
        "error": error,
    }
    return (
        requests_df.join(first_replies, requests_df.columns, "left")
        .withColumns(reply_columns)
        .drop("seq")
    )


class RecordedServices:
    """Client backed by stored replies. Only replies that match the given requests are read and parsed."""

    def __init__(self, store: Store):
        self.store = store

    def replies_to(self, kind: str, requests_df: DataFrame) -> DataFrame:
        """Return the raw replies of the given kind that match ``requests_df`` on all its columns."""
        index = views.STATUS_REPLIES if kind == "status" else views.LOOKUP_REPLIES
        candidates = index.around(
            self.store, requests_df.select(replies.subject(kind).alias("subject"))
        )
        return lookup(
            candidates.where(col("kind") == kind),
            requests_df.distinct(),
            requests_df.columns,
            "left_semi",
        )

    def find_persons(self, personnel_numbers: DataFrame) -> DataFrame:
        return replies.get_found_persons(
            self.replies_to("person", personnel_numbers.select("tpperson"))
        )

    def create_sessions(self, missing_sessions: DataFrame) -> DataFrame:
        return replies.get_created_sessions(
            self.replies_to("session", missing_sessions.select("jp_id", "work_date"))
        )

    def enrol(self, enrolments: DataFrame) -> DataFrame:
        return replies.get_created_enrolments(
            self.replies_to(
                "enrol", enrolments.select("sdo_measure_id", "sdo_person_id")
            )
        )

    def current_results(self, pending: DataFrame) -> DataFrame:
        return replies.current_replies(
            views.NEWEST_POLLS.find(self.store, pending.select("sdo_mmember_id"))
        )

    def status_replies(self, messages: DataFrame) -> DataFrame:
        requests_df = messages.selectExpr(
            "jp_instructions_id", "status AS sent_status", "result AS sent_result"
        )
        return self.replies_to("status", requests_df)


class LiveServices(RecordedServices):
    """Client that sends each request without a successful reply, once per run time, and stores the reply."""

    def __init__(
        self, store: Store, endpoints: Endpoints, transport: Transport, as_of: datetime
    ):
        super().__init__(store)
        self.endpoints = endpoints
        self.transport = transport
        self.as_of = as_of

    def poll_work(self, work_requests: DataFrame) -> None:
        """Poll the requested crews and days, and append the replies to the work feed."""
        self._land(
            schemas.WORK_FEED,
            self._to_work_service(work_requests, "getjpi"),
            WORK_CALL_KEYS,
        )

    def poll_results(self, pending: DataFrame) -> None:
        """Fetch and store the current result of each enrolment in ``pending``."""
        requests_df = requests.get_result_requests(
            pending.select("sdo_mmember_id"), self.endpoints
        )
        self._ask("result", requests_df, ["sdo_mmember_id"])

    def add_to_group(self, sessions: DataFrame) -> DataFrame:
        """Add the sessions to the session group if needed, and return those confirmed to be in it."""
        requests_df = requests.add_to_group_requests(sessions, self.endpoints)
        self._ask(
            "group",
            requests_df,
            ["sdo_measure_id"],
            replies.get_grouped_sessions(self.replies_to("group", sessions)),
        )
        return replies.get_grouped_sessions(self.replies_to("group", sessions))

    def find_persons(self, personnel_numbers: DataFrame) -> DataFrame:
        requests_df = requests.find_person_requests(
            personnel_numbers.where(col("tpperson") != ""), self.endpoints
        )
        self._ask(
            "person", requests_df, ["tpperson"], super().find_persons(personnel_numbers)
        )
        return super().find_persons(personnel_numbers)

    def create_sessions(self, missing_sessions: DataFrame) -> DataFrame:
        requests_df = requests.create_session_requests(
            missing_sessions, self.endpoints, self.as_of
        )
        self._ask(
            "session",
            requests_df,
            ["jp_id", "work_date"],
            super().create_sessions(missing_sessions),
        )
        return super().create_sessions(missing_sessions)

    def enrol(self, enrolments: DataFrame) -> DataFrame:
        requests_df = requests.enrol_requests(enrolments, self.endpoints)
        self._ask(
            "enrol",
            requests_df,
            ["sdo_measure_id", "sdo_person_id"],
            super().enrol(enrolments),
        )
        return super().enrol(enrolments)

    def send_statuses(self, messages: DataFrame) -> None:
        """Send outbox ``messages`` to the work-order service and store its acknowledgements."""
        requests_df = self._to_work_service(messages, "setjpi")
        requests_df = requests_df.withColumnsRenamed(
            {"status": "sent_status", "result": "sent_result"}
        )
        self._ask(
            "status", requests_df, ["jp_instructions_id", "sent_status", "sent_result"]
        )

    def _to_work_service(self, messages: DataFrame, operation: str) -> DataFrame:
        return messages.withColumns(
            {
                "method": lit("POST"),
                "url": lit(f"{self.endpoints.work_url}/{operation}"),
            }
        )

    def _ask(
        self,
        kind: str,
        requests_df: DataFrame,
        key_columns: list[str],
        successful_replies: DataFrame | None = None,
    ) -> None:
        requests_df = requests_df.select(
            *key_columns,
            *(
                name
                for name in ("method", "url", "body")
                if name in requests_df.columns
            ),
        )
        if successful_replies is not None:
            requests_df = requests_df.distinct().join(
                successful_replies, key_columns, "left_anti"
            )
        self._land(
            schemas.SERVICE_REPLIES,
            requests_df.withColumn("kind", lit(kind)),
            ["kind", *key_columns],
        )

    def _land(
        self, feed: Table, requests_df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Fetch and store replies stamped with the run time, skipping only requests with a reply from this run."""
        existing_replies = read_replies_between(
            self.store, feed, self.as_of, self.as_of
        )
        requests_df = requests_df.withColumn("fetched_at", at(self.as_of))
        fetch_and_store_replies(
            self.store,
            feed,
            requests_df,
            key_columns,
            self._call,
            self.endpoints.calls_per_commit,
            existing_replies,
        )

    def _call(self, requests_df: DataFrame) -> DataFrame:
        return call_service(requests_df, self.transport, self.endpoints.connections)
