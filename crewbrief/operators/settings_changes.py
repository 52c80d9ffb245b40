"""Detect changes between consecutive versions of a settings document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    when,
)

from crewbrief.functions.parsing import null_to_empty
from crewbrief.functions.trees import get_node, get_subtree, get_node_value
from crewbrief.operators.lookups import RECENCY_ORDER
from crewbrief.operators.ordering import with_preceding_max, slice_by_range
from crewbrief.sources.settings import (
    GROUPS_PATH,
    ENABLED_VALUE,
    SECTIONS,
    is_parseable,
)


def _fingerprint(path: str) -> Column:
    """Hash the names, values and order of the nodes at ``path``. Return null if the path doesn't exist."""
    subtree = transform(
        get_subtree(get_node(path)),
        lambda node: node.dropFields("number", "parent", "address"),
    )
    return sha2(to_json(subtree), 256)


def compute_section_states(versions_df: DataFrame) -> DataFrame:
    """Reduce each version to its ``problem`` and per-section hashes and flags, to avoid shuffling full trees."""
    section_states = (
        struct(
            lit(section).alias("section"),
            _fingerprint(section).alias("tree"),
            get_node_value(f"{section}/enabled").alias("enabled"),
            (_fingerprint(GROUPS_PATH) if section == "work" else lit(None)).alias(
                "groups"
            ),
        )
        for section in SECTIONS
    )
    return versions_df.select(
        "docform_id", *RECENCY_ORDER, "problem", array(*section_states).alias("states")
    )


def detect_section_changes(states_df: DataFrame) -> DataFrame:
    """Return one row per parseable version and section that differs from the previous parseable version.

    A document's first version is compared with an empty tree. ``switched`` is ``on`` or ``off`` if the
    section's ``enabled`` value changed, and ``groups_changed`` is true if the road groups changed.
    """
    sliced_df = slice_by_range(
        states_df.where(is_parseable()), ["docform_id", *RECENCY_ORDER]
    )
    with_previous_df = with_preceding_max(
        sliced_df,
        ["docform_id"],
        RECENCY_ORDER,
        struct(*RECENCY_ORDER, "states"),
        "previous",
    )
    current = col("now")
    previous = col("previous.states")[col("place")]
    enabled_label = when(current["enabled"] == ENABLED_VALUE, "on").otherwise("off")
    switched = when(
        current["enabled"] != null_to_empty(previous["enabled"]), enabled_label
    )
    return (
        with_previous_df.select("*", posexplode("states").alias("place", "now"))
        .where(~current["tree"].eqNullSafe(previous["tree"]))
        .select(
            "docform_id",
            *RECENCY_ORDER,
            current["section"].alias("section"),
            switched.alias("switched"),
            (~current["groups"].eqNullSafe(previous["groups"])).alias("groups_changed"),
        )
    )
