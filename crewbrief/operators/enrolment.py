"""Convert work items to enrolments: link the person, find the day's session and enrol the person in it.

Each step depends on the learning service. It calls an injected function that takes the pending
requests and returns the accepted responses, so the same plan works for both recorded and live calls.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from crewbrief import schemas
from crewbrief.functions.outcomes import requires_briefing, is_enrolled
from crewbrief.operators.lookups import ARRIVAL_ORDER, first_per_key, lookup
from crewbrief.operators.registries import with_job_type, with_person
from crewbrief.operators.requests import session_end
from crewbrief.session import checkpoint

ServiceCall = Callable[[DataFrame], DataFrame]

SESSION_KEY = ["jp_id", "work_date"]
ENROLMENT_KEY = ["sdo_measure_id", "sdo_person_id"]


def link_people(
    items: DataFrame, persons: DataFrame, find_persons: ServiceCall
) -> DataFrame:
    """Return one row per ``personid`` with its ``personal_id``, learning id and ``link_source``.

    A ``stored`` id takes precedence. Otherwise the person is linked by ``lookup``, using their first
    item whose personnel number the service recognizes. The row then includes the response's ``email``
    and that item's arrival order, crew, name and number. If no item matches, the source is ``none``.
    """
    item_columns = [*ARRIVAL_ORDER, "pred_id", "podr_id", "displayname", "tpperson"]
    personnel_numbers = first_per_key(
        items.select("personid", *item_columns), ["personid", "tpperson"]
    )
    personnel_numbers = checkpoint(
        with_person(personnel_numbers, persons).withColumnRenamed(
            "sdo_person_id", "stored_id"
        )
    )
    is_unlinked = col("stored_id").isNull()
    with_responses = lookup(
        personnel_numbers,
        find_persons(personnel_numbers.where(is_unlinked).select("tpperson")),
        ["tpperson"],
    )

    is_new_link = is_unlinked & col("sdo_person_id").isNotNull()
    first_link = min_by(
        struct(*item_columns, "email", "sdo_person_id"),
        when(is_new_link, struct(*ARRIVAL_ORDER)),
    )
    link_source = (
        when(~is_unlinked, "stored")
        .when(col("link").isNotNull(), "lookup")
        .otherwise("none")
    )
    return (
        with_responses.groupBy("personid", "personal_id", "stored_id")
        .agg(first_link.alias("link"))
        .select(
            "personid",
            "personal_id",
            link_source.alias("link_source"),
            coalesce("stored_id", "link.sdo_person_id").alias("sdo_person_id"),
            *(f"link.{name}" for name in (*item_columns, "email")),
        )
    )


def filter_new_links(links: DataFrame) -> DataFrame:
    return links.where(col("link_source") == "lookup")


def get_newly_linked_persons(persons: DataFrame, links: DataFrame) -> DataFrame:
    """Return registry rows updated with newly found learning ids. Failed lookups are not stored, so they are retried."""
    new_links = filter_new_links(links).select("personal_id", "sdo_person_id")
    return persons.drop("sdo_person_id").join(new_links, "personal_id")


def filter_sessions_by_date_range(
    briefing_sessions: DataFrame, df: DataFrame
) -> DataFrame:
    """Filter sessions to the work date range of ``df``, so the Parquet scan can skip files for other dates."""
    date_range = df.selectExpr(
        "string(min(work_date))", "string(max(work_date))"
    ).first()
    return briefing_sessions.where(
        col("work_date").between(*(lit(day).cast("date") for day in date_range))
    )


def get_stored_sessions(briefing_sessions: DataFrame) -> DataFrame:
    """Return one session per job type and day, excluding failed creations (id 0)."""
    created = briefing_sessions.where(col("sdo_measure_id") != 0)
    return created.groupBy(*SESSION_KEY).agg(
        F.min("sdo_measure_id").alias("sdo_measure_id")
    )


def find_missing_sessions(
    items: DataFrame, job_types: DataFrame, briefing_sessions: DataFrame
) -> DataFrame:
    """Return the job type and day pairs in ``items`` that have briefing content but no session yet."""
    required = with_job_type(
        items.select("jpnum", "work_date").distinct(), job_types
    ).where(requires_briefing())
    return required.drop("jpnum").join(
        get_stored_sessions(briefing_sessions), SESSION_KEY, "left_anti"
    )


def create_sessions(
    missing_sessions: DataFrame, request_sessions: ServiceCall
) -> DataFrame:
    """Create the missing sessions, each lasting until the end of its day. The id is null if creation failed."""
    planned = missing_sessions.withColumn("date_end", session_end())
    return schemas.BRIEFING_SESSIONS.conform(
        planned.join(request_sessions(missing_sessions), SESSION_KEY, "left")
    )


def find_unassigned_items(items: DataFrame, assignments: DataFrame) -> DataFrame:
    """Deduplicate items by id and return those not yet in ``assignments`` (first write wins)."""
    return first_per_key(items, ["jp_instructions_id"]).join(
        assignments, "jp_instructions_id", "left_anti"
    )


def enrol(
    items: DataFrame,
    job_types: DataFrame,
    sessions: DataFrame,
    links: DataFrame,
    enrol_people: ServiceCall,
) -> DataFrame:
    """Return each item with its job type, person, session, enrolment and enrolment ``outcome``.

    A link applies to an item only if it was already stored, or was created from that item or an earlier one.
    """
    typed_items = with_job_type(
        items.select(
            "jp_instructions_id", *ARRIVAL_ORDER, "work_date", "jpnum", "personid"
        ),
        job_types,
    )
    person_links = links.select(
        "personid",
        "personal_id",
        "link_source",
        "sdo_person_id",
        struct(*ARRIVAL_ORDER).alias("linked_by"),
    )
    is_linked_on_arrival = (col("link_source") == "stored") | (
        col("linked_by") <= struct(*ARRIVAL_ORDER)
    )
    resolved = lookup(
        lookup(typed_items, sessions, SESSION_KEY), person_links, ["personid"]
    ).withColumns(
        {
            "sdo_measure_id": when(requires_briefing(), col("sdo_measure_id")),
            "sdo_person_id": when(is_linked_on_arrival, col("sdo_person_id")),
        }
    )
    item_columns = (
        "jp_instructions_id",
        *ARRIVAL_ORDER,
        "jp_id",
        "personal_id",
        "work_date",
    )
    return with_enrolment(resolved, enrol_people).select(
        *item_columns, *ENROLMENT_KEY, "sdo_mmember_id", "outcome"
    )


def with_enrolment(resolved: DataFrame, enrol_people: ServiceCall) -> DataFrame:
    """Add ``sdo_mmember_id`` to rows with a session and a learning id, and ``outcome`` to every row."""
    resolved = checkpoint(resolved)
    outcome = (
        when(~requires_briefing(), "no_content")
        .when(col("sdo_measure_id").isNull(), "no_session")
        .when(col("sdo_person_id").isNull(), "no_person")
        .when(~is_enrolled(), "refused")
        .otherwise("enrolled")
    )
    enrolments = enrol_people(resolved.select(*ENROLMENT_KEY).dropna())
    return lookup(resolved, enrolments, ENROLMENT_KEY).withColumn("outcome", outcome)


def to_assignments(enrolled: DataFrame) -> DataFrame:
    """Conform enrolled items to the assignments schema, with null result columns."""
    null_columns = {
        name: lit(None)
        for name in schemas.ASSIGNMENTS.columns
        if name not in enrolled.columns
    }
    return schemas.ASSIGNMENTS.conform(enrolled.withColumns(null_columns))
