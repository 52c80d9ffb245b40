"""Schema definitions for every table that the jobs read or write.

Column names follow the railway's source systems: ``dor`` is a road (a regional division), ``pred`` an
enterprise, ``podr`` a crew, ``sotr`` a staff member, ``dol`` a position, ``jp`` a job type, ``fio`` a
full name and ``tpperson`` a personnel number. The ``sdo_`` prefix marks fields from the learning service,
where a ``measure`` is a session and an ``mmember`` an enrolment. All timestamps are local wall-clock times.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: its name, flat DDL schema, primary key columns and storage layout.

    Tables that grow daily are partitioned by ``partition_by``, which is either an existing column or
    the alias of the SQL expression ``partition_source``. Tables looked up by an integer id set
    ``sorted_by`` to that column, and tables joined in full on their keys are ``bucketed`` by those keys.
    Append-only tables queried by time range set ``timed_by`` to the timestamp column.
    """

    name: str
    ddl: str
    keys: tuple[str, ...]
    partition_by: str | None = None
    partition_source: str | None = None
    sorted_by: str | None = None
    bucketed: bool = False
    timed_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def data_columns(self) -> list[str]:
        """Column names, excluding the merge metadata columns."""
        return [name for name in self.types if name not in SOURCE_COLUMNS]

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )

    def with_partition(self, rows: DataFrame) -> DataFrame:
        if self.partition_source is None:
            return rows
        return rows.selectExpr("*", f"{self.partition_source} AS {self.partition_by}")

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


# Each merged row tracks its latest source snapshot row, so a late-arriving page can't overwrite newer data.
SOURCE_COLUMNS = ("source_at", "source_seq", "source_pos")
_SOURCE_DDL = "source_at timestamp_ntz, source_seq bigint, source_pos int"
_AUDIT_DDL = "deleted timestamp_ntz, added timestamp_ntz, modified timestamp_ntz"
_INGEST_METADATA_DDL = "seq bigint, fetched_at timestamp_ntz"
_REPLY_DDL = "body string, error string"
_PARTITION_BY_FETCH_DATE = {
    "partition_by": "fetched_on",
    "partition_source": "date(fetched_at)",
    "timed_by": "fetched_at",
}
_PARTITION_BY_STATUS_DATE = {
    "partition_by": "set_on",
    "partition_source": "date(date_set)",
}
_SORT_BY_ASSIGNMENT_ID = {"sorted_by": "jp_instructions_id"}

# Feeds: raw replies from external services, and settings versions. seq is the arrival order.

MASTER_FEED = Table(
    "master_feed", f"{_INGEST_METADATA_DDL}, form_id int, {_REPLY_DDL}", ("seq",)
)
WORK_FEED = Table(
    "work_feed",
    f"{_INGEST_METADATA_DDL}, pred_id bigint, podr_id bigint, work_date date, {_REPLY_DDL}",
    ("seq",),
    **_PARTITION_BY_FETCH_DATE,
)
SERVICE_REPLIES = Table(
    "service_replies",
    f"""{_INGEST_METADATA_DDL}, kind string, tpperson string, jp_id bigint, work_date date, sdo_measure_id bigint,
    sdo_person_id bigint, sdo_mmember_id bigint, jp_instructions_id bigint, sent_status int,
    sent_result string, {_REPLY_DDL}""",
    ("seq",),
    **_PARTITION_BY_FETCH_DATE,
)
SETTINGS_DOCS = Table(
    "settings_docs",
    f"{_INGEST_METADATA_DDL}, docform_id bigint, shablon binary",
    ("seq",),
)
FEEDS = (MASTER_FEED, WORK_FEED, SERVICE_REPLIES, SETTINGS_DOCS)

# Master data.

ROADS = Table(
    "roads", f"dor_kod bigint, name string, sname string, {_SOURCE_DDL}", ("dor_kod",)
)
POSITIONS = Table(
    "positions",
    f"dol_id bigint, name string, sname string, vname string, {_AUDIT_DDL}, {_SOURCE_DDL}",
    ("dol_id",),
)
ENTERPRISES = Table(
    "enterprises",
    f"""pred_id bigint, dor_kod bigint, vd_id int, name string, sname string, vname string, gr_id int,
    {_AUDIT_DDL}, {_SOURCE_DDL}""",
    ("pred_id",),
)
CREWS = Table(
    "crews",
    f"pred_id bigint, podr_id bigint, podr_num int, name string, sname string, vname string, {_AUDIT_DDL}, {_SOURCE_DDL}",
    ("pred_id", "podr_id"),
)
STAFF = Table(
    "staff",
    f"""pred_id bigint, sotr_id bigint, podr_id bigint, dol_id bigint, name string, first_name string,
    last_name string, personid string, login string, tpperson string, email string, {_AUDIT_DDL}, {_SOURCE_DDL}""",
    ("pred_id", "sotr_id"),
    bucketed=True,
)
EDGES = Table(
    "edges",
    f"pred_v_id bigint, pred_n_id bigint, first_seen timestamp_ntz, {_SOURCE_DDL}",
    ("pred_v_id", "pred_n_id"),
)

# Briefings.

PERSONS = Table(
    "persons",
    """personal_id bigint, pred_id bigint, podr_id bigint, fio string, person_id string, tpperson string,
    sdo_person_id bigint""",
    ("personal_id",),
)
JOB_TYPES = Table(
    "job_types",
    "jp_id bigint, jpnum string, name string, description string, sdo_content_id bigint, sdo_content_designer int",
    ("jp_id",),
)
BRIEFING_SESSIONS = Table(
    "briefing_sessions",
    "jp_id bigint, sdo_measure_id bigint, date_end timestamp_ntz, work_date date",
    ("jp_id", "work_date", "sdo_measure_id"),
)
ASSIGNMENTS = Table(
    "assignments",
    """jp_instructions_id bigint, jp_id bigint, personal_id bigint, sdo_mmember_id bigint, work_date date,
    sdo_status_id int, sdo_evaluation int, sdo_points int, sdo_duration int, sdo_time_begin timestamp_ntz,
    sdo_time_begin_server timestamp_ntz, sdo_time_end timestamp_ntz""",
    ("jp_instructions_id",),
    partition_by="work_date",
)
STATUS_JOURNAL = Table(
    "status_journal",
    """jp_instructions_id bigint, status int, date_set timestamp_ntz, date_sent timestamp_ntz,
    status_index int, sdo_status_id int""",
    ("jp_instructions_id", "status_index"),
    **_PARTITION_BY_STATUS_DATE,
)
# Each polling intake batch appends one row per distinct variant of an item it saw.
ITEM_SIGHTINGS = Table(
    "item_sightings",
    """jp_instructions_id bigint, person_id string, jpnum string, work_date date, first_poll timestamp_ntz,
    n_seen bigint, created boolean, sdo_mmember_id bigint""",
    ("jp_instructions_id", "person_id", "jpnum", "work_date"),
    **_SORT_BY_ASSIGNMENT_ID,
)
COMPACT_JOURNAL = Table(
    "compact_journal",
    """jp_instructions_id bigint, run_index int, status int, result string, n_rows bigint,
    date_set timestamp_ntz, date_sent timestamp_ntz, is_current boolean""",
    ("jp_instructions_id", "run_index"),
)

# Outgoing messages.

OUTBOX = Table(
    "outbox",
    "jp_instructions_id bigint, status int, result string, dateresult string, body string",
    ("jp_instructions_id", "status", "result"),
    **_SORT_BY_ASSIGNMENT_ID,
)
DUE_MINUTE_FORMAT = "%Y%m%d%H%M"
SEND_QUEUE = Table(
    "send_queue",
    f"{STATUS_JOURNAL.ddl}, attempts int, due_at timestamp_ntz",
    STATUS_JOURNAL.keys,
    partition_by="due_minute",
    partition_source="translate(left(string(due_at), 16), '-: ', '')",
    **_SORT_BY_ASSIGNMENT_ID,
)
WORK_REQUESTS = Table(
    "work_requests",
    "pred_id bigint, podr_id bigint, work_date date, date_text string, pred string, podr string, body string",
    ("pred_id", "podr_id", "work_date"),
)
GROUP_REQUESTS = Table(
    "group_requests",
    "sdo_measure_id bigint, method string, url string, sign string",
    ("sdo_measure_id",),
)
PERSON_LOOKUPS = Table(
    "person_lookups", f"tpperson string, {_REPLY_DDL}", ("tpperson",)
)

# Job logging and auditing.

LOG = Table(
    "log",
    "logged_at timestamp_ntz, module_id int, code int, event string, ref string, message string",
    ("event", "ref", "logged_at"),
    timed_by="logged_at",
)
QUARANTINE = Table(
    "quarantine",
    "feed string, seq bigint, pos int, fetched_at timestamp_ntz, reason string, detail string, body string",
    ("feed", "seq", "pos"),
)
SYNC_SUMMARY = Table(
    "sync_summary",
    """table_name string, fetched_at timestamp_ntz, inserted bigint, updated bigint, unchanged bigint,
    rejected bigint, total bigint""",
    ("table_name", "fetched_at"),
)

# Streaming outputs.

FEED_HEALTH = Table(
    "feed_health",
    """dor_kod bigint, hour_start timestamp_ntz, n_replies bigint, n_transport bigint, n_unusable bigint,
    n_items bigint""",
    ("dor_kod", "hour_start"),
)
RESULTS = Table(
    "results",
    f"""{_INGEST_METADATA_DDL}, sdo_mmember_id bigint, status int, points int, percentage int, duration int,
    started timestamp_ntz, ended timestamp_ntz""",
    ("seq",),
    **_PARTITION_BY_FETCH_DATE,
    sorted_by="sdo_mmember_id",
)
WAITING_ENROLMENTS = Table(
    "waiting_enrolments",
    f"{RESULTS.ddl}, first_seen timestamp_ntz",
    ("sdo_mmember_id",),
)
CLOSINGS = Table(
    "closings",
    "jp_instructions_id bigint, reason string, closed_at timestamp_ntz, sdo_status_id int, sdo_evaluation int",
    ("jp_instructions_id",),
)
_DELIVERY_DDL = "jp_instructions_id bigint, status_index int, status int, result string, date_set timestamp_ntz"
DELIVERIES = Table(
    "deliveries",
    f"{_DELIVERY_DDL}, acknowledged_at timestamp_ntz",
    STATUS_JOURNAL.keys,
    **_PARTITION_BY_STATUS_DATE,
)
DELIVERY_RETRIES = Table(
    "delivery_retries", _DELIVERY_DDL, STATUS_JOURNAL.keys, **_PARTITION_BY_STATUS_DATE
)
RECEIPTS = Table(
    "receipts",
    "jp_instructions_id bigint, status int, result string, fetched_at timestamp_ntz",
    (*OUTBOX.keys, "fetched_at"),
    **_PARTITION_BY_FETCH_DATE,
)

# Materialized views that let recurring jobs avoid scanning the full history.

OPEN_ASSIGNMENTS = Table("open_assignments", ASSIGNMENTS.ddl, ASSIGNMENTS.keys)
AWAITED_DELIVERIES = Table("awaited_deliveries", DELIVERIES.ddl, DELIVERIES.keys)
ASSIGNMENT_IDS = Table(
    "assignment_ids",
    "jp_instructions_id bigint",
    ASSIGNMENTS.keys,
    **_SORT_BY_ASSIGNMENT_ID,
)
PERSONS_BY_ID = Table(
    "persons_by_id", f"id_hash bigint, {PERSONS.ddl}", PERSONS.keys, sorted_by="id_hash"
)
HIGHEST_PERSON = Table("highest_person", "personal_id bigint", PERSONS.keys)
JOURNAL_HEADS = Table(
    "journal_heads",
    "jp_instructions_id bigint, last_index int, milestones int",
    ASSIGNMENTS.keys,
    **_SORT_BY_ASSIGNMENT_ID,
)
NEWEST_POLLS = Table(
    "newest_polls",
    f"sdo_mmember_id bigint, {_INGEST_METADATA_DDL}, {_REPLY_DDL}",
    ("sdo_mmember_id",),
    sorted_by="sdo_mmember_id",
)
LOOKUP_REPLIES = Table(
    "lookup_replies",
    f"subject bigint, {SERVICE_REPLIES.ddl}",
    ("seq",),
    sorted_by="subject",
)
STATUS_REPLIES = replace(LOOKUP_REPLIES, name="status_replies")

# Archive tables: rows with no pending processing, stored unchanged and partitioned by work date.

ARCHIVES = {
    table: Table(
        f"archived_{table.name}",
        f"{table.ddl}, work_day date",
        table.keys,
        partition_by="work_day",
    )
    for table in (ASSIGNMENTS, STATUS_JOURNAL, SERVICE_REPLIES, WORK_FEED)
}

# Models.

RISK_MODEL = Table(
    "risk_model", "factor string, level string, effect double", ("factor", "level")
)
RISK_QUALITY = Table(
    "risk_quality",
    "scored_from date, n_held_out bigint, auc double, mean_risk double, failure_rate double",
    ("scored_from",),
)

TABLES = (
    *(value for value in list(globals().values()) if isinstance(value, Table)),
    *ARCHIVES.values(),
)
