"""Decode the work feed: SOAP replies that list one crew's work items for one day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, xxhash64

from crewbrief.functions.parsing import with_column_evaluated_once
from crewbrief.functions.soap import with_soap_body
from crewbrief.operators.lookups import lookup

# The text elements of a work item, as the work-order service names them.
ITEM_FIELDS = (
    "targstartdate",
    "jpnum",
    "personid",
    "pred",
    "podr",
    "tpperson",
    "displayname",
    "comments",
)

# Request parameters. An item's enterprise, crew and date always come from these, not from its own fields.
REQUEST_KEYS = ("pred_id", "podr_id", "work_date")
# Replies that match on these columns are duplicates.
DEDUP_KEYS = (*REQUEST_KEYS, "body", "error")

# Every non-empty id must be an integer. Array functions, unlike a lambda, support code generation.
# DEL is checked separately: the cast would trim control characters, of which XML allows only DEL.
_IDS_PARSEABLE_EXPR = """NOT contains(array_join(items.jpinstructionsid, ''), char(127)) AND 0 = size(array_intersect(
    try_cast(array_except(items.jpinstructionsid, array('', NULL)) AS array<bigint>), array(NULL)))"""
_ITEM_ID_EXPR = "coalesce(try_cast(nullif(item.jpinstructionsid, '') AS bigint), 0)"
_REPLY_ERROR_EXPR = f"""CASE
    WHEN soap.GetJpiResponse IS NOT NULL AND {_IDS_PARSEABLE_EXPR} THEN NULL
    WHEN error IS NOT NULL THEN 'transport'
    WHEN soap.Fault IS NOT NULL THEN 'fault'
    ELSE 'malformed' END"""


def deduplicate_replies(feed_df: DataFrame) -> DataFrame:
    """Return one row per distinct reply, with its ``seq``, ``last_seq``, ``copies`` and first and last fetch times.

    A crew's work rarely changes between two hourly polls, and parsing a reply costs several times
    as much as grouping it. Deduplicate first when processing a large range of the feed.
    """
    return feed_df.groupBy(*DEDUP_KEYS).agg(
        F.min("seq").alias("seq"),
        F.max("seq").alias("last_seq"),
        count("*").alias("copies"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        wording(),
    )


def wording() -> Column:
    """Return a content hash that distinguishes the replies for one crew and day after their bodies are dropped."""
    return xxhash64("body", isnull("body"), "error").alias("wording")


def expand_invalid_replies(feed_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Repeat each decoded, deduplicated reply that is invalid or lacks an item id, once per copy in ``feed_df``."""
    has_missing_id = expr(f"exists(items, item -> {_ITEM_ID_EXPR} = 0)")
    copies_df = feed_df.select(*REQUEST_KEYS, wording(), "seq", "fetched_at")
    return lookup(
        copies_df,
        replies_df.where(~is_valid_reply() | has_missing_id).drop("seq"),
        [*REQUEST_KEYS, "wording"],
        "inner",
    )


def decode_replies(feed_df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse each reply once, keeping only the item ``fields`` that the caller needs.

    A valid reply has ``items`` for :func:`explode_items`. An invalid reply has no items, but has a ``problem``
    (``transport``, ``fault`` or ``malformed``), an optional ``detail`` and its original ``body``.
    """
    item_schema = ", ".join(f"{name}: string" for name in ("jpinstructionsid", *fields))
    body_schema = f"GetJpiResponse: struct<JPI: array<struct<{item_schema}>>>, Fault: struct<faultstring: string>"
    parsed_df = with_soap_body(feed_df, body_schema).selectExpr(
        "*", "coalesce(soap.GetJpiResponse.JPI, array()) AS items"
    )
    return with_column_evaluated_once(
        parsed_df, "problem", expr(_REPLY_ERROR_EXPR)
    ).selectExpr(
        "* EXCEPT (soap, items, body, error)",
        "IF(problem IS NULL, NULL, coalesce(error, soap.Fault.faultstring)) AS detail",
        "IF(problem IS NULL, NULL, body) AS body",
        "IF(problem IS NULL, items, array()) AS items",
    )


def is_valid_reply() -> Column:
    return isnull("problem")


def has_item_id() -> Column:
    """Check whether a work item has an id, which is required to create an assignment."""
    return col("jp_instructions_id") != 0


def _decoded_fields(replies_df: DataFrame) -> list[str]:
    return [
        name
        for name in replies_df.schema["items"].dataType.elementType.names
        if name in ITEM_FIELDS
    ]


def explode_items(replies_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode decoded replies into one row per work item, with its ``pos``, ``jp_instructions_id`` and fields.

    A missing id defaults to 0, missing comments to null, and any other missing field to ``''``. With
    ``keep_empty``, a reply without items produces one row with a null ``pos``.
    """
    fields = _decoded_fields(replies_df)
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return replies_df.selectExpr(
        "* EXCEPT (items)", f"{explode_fn}(items) AS (pos, item)"
    ).selectExpr(
        "* EXCEPT (item)",
        f"{_ITEM_ID_EXPR} AS jp_instructions_id",
        *(
            (
                "item.comments"
                if name == "comments"
                else f"coalesce(item.{name}, '') AS {name}"
            )
            for name in fields
        ),
    )


def extract_valid_items(feed_df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the work items that have an id, after applying :func:`deduplicate_replies` to the feed."""
    return explode_items(decode_replies(deduplicate_replies(feed_df), fields)).where(
        has_item_id()
    )


def build_work_quarantine_rows(replies_df: DataFrame) -> DataFrame:
    """Build quarantine rows for invalid replies and for items without an id."""
    fields = _decoded_fields(replies_df)
    rejected_df = explode_items(replies_df, keep_empty=True).where(
        ~is_valid_reply() | (isnotnull("pos") & ~has_item_id())
    )
    return rejected_df.selectExpr(
        "'work' AS feed",
        "seq",
        "pos",
        "fetched_at",
        "coalesce(problem, 'no_id') AS reason",
        "detail",
        f"IF(pos IS NULL, body, to_json(struct({', '.join([*REQUEST_KEYS, *fields])}))) AS body",
    )
