"""Read the versioned XML settings that enable the jobs and define the road groups."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from crewbrief.codes import SETTINGS_DOCUMENT
from crewbrief.functions.parsing import null_to_empty, to_integer
from crewbrief.functions.trees import get_child, children, get_node, get_node_value
from crewbrief.operators.lookups import RECENCY_ORDER, last_per_key
from crewbrief.sources.xml_nodes import parse_xml_column

SECTIONS = ("master", "work", "learning")
GROUPS_PATH = "work/groups"
# All XML paths that configure the jobs.
CONTROL_PATHS = (
    *(f"{section}/{name}" for section in SECTIONS for name in ("enabled", "server")),
    "learning/measure_group",
    GROUPS_PATH,
)
# A flag is enabled only if its value matches this string exactly.
ENABLED_VALUE = "true"


@dataclass(frozen=True)
class Settings:
    """Current job settings. The defaults apply when no settings exist and disable all jobs."""

    master_enabled: bool = False
    work_enabled: bool = False
    learning_enabled: bool = False
    master_server: str = ""
    work_server: str = ""
    learning_server: str = ""
    session_group: int | None = None
    # (group_no, dor_kod, time_zone) for each road of each active group.
    roads: tuple[tuple[int, int, int], ...] = ()


def parse_versions(
    docs: DataFrame, addresses: Sequence[str] = CONTROL_PATHS, with_paths: bool = False
) -> DataFrame:
    """Parse each version with :func:`parse_xml_column`, adding its ``nodes`` or a parse error in ``problem``."""
    document = parse_xml_column(col("shablon"), addresses, with_paths)
    return docs.withColumn("document", document).select(*docs.columns, "document.*")


def parse_job_settings_versions(
    docs: DataFrame, document_id: int = SETTINGS_DOCUMENT
) -> DataFrame:
    """Parse all versions of the job settings document."""
    return parse_versions(docs.where(col("docform_id") == document_id))


def is_parseable() -> Column:
    return col("problem").isNull()


def flatten(versions: DataFrame) -> DataFrame:
    """Return one row per XML element of each parseable version."""
    return versions.select("seq", "docform_id", inline("nodes"))


def look_up_paths(versions: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return one row per parseable version and path, with the node's value and subtree size."""
    version_paths = versions.where(is_parseable()).withColumn(
        "path", explode(lit(list(paths)))
    )
    return version_paths.withColumn("node", get_node(col("path"))).select(
        "seq",
        "docform_id",
        "path",
        col("node").isNotNull().alias("found"),
        null_to_empty("node.value").alias("value"),
        coalesce("node.subtree_size", lit(0)).alias("subtree_size"),
    )


def summarize_documents(versions: DataFrame) -> DataFrame:
    """Return each document's total and rejected version counts, and the XML of its latest parseable version."""
    recency = struct(*RECENCY_ORDER)
    current = max_by(struct("seq", "shablon"), when(is_parseable(), recency))
    return versions.groupBy("docform_id").agg(
        count("*").alias("versions"),
        count("problem").alias("rejected"),
        current["seq"].alias("current_seq"),
        current["shablon"].cast("string").alias("xml_text"),
        max_by(~is_parseable(), recency).alias("newest_rejected"),
    )


def _get_latest_parseable(versions: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` from each document's latest parseable version. Projects first to avoid shuffling the nodes."""
    projected = versions.where(is_parseable()).select(
        "docform_id",
        *RECENCY_ORDER,
        *(column.alias(name) for name, column in columns.items()),
    )
    return last_per_key(projected, ["docform_id"], RECENCY_ORDER).drop(*RECENCY_ORDER)


@cache
def _active_roads() -> Column:
    """Build an array of ``group_no``, ``dor_kod`` and ``time_zone`` structs for the roads in enabled groups.

    Regardless of tag name, every child of the groups element is a group, numbered from 1, and every
    child of a group's ``dor`` holds a road code. Only positive codes are kept.
    """

    def extract_roads(group: Column, index: Column) -> Column:
        codes = transform(
            children(get_child(group, "dor")), lambda node: to_integer(node["value"])
        )
        enabled = get_child(group, "enabled")["value"] == ENABLED_VALUE
        time_zone = coalesce(
            to_integer(get_child(group, "time_zone")["value"], "int"), lit(0)
        )
        return transform(
            when(enabled, array_distinct(F.filter(codes, lambda code: code > 0))),
            lambda code: struct(
                (index + 1).alias("group_no"),
                code.alias("dor_kod"),
                time_zone.alias("time_zone"),
            ),
        )

    return F.flatten(
        array_compact(transform(children(get_node(GROUPS_PATH)), extract_roads))
    )


def get_active_groups(versions: DataFrame) -> DataFrame:
    """Return one row per document, enabled road group and road, from the latest parseable version."""
    return _get_latest_parseable(versions, roads=_active_roads()).select(
        "docform_id", inline("roads")
    )


def get_current_settings(versions: DataFrame) -> Settings:
    """Return the settings from the latest parseable version. ``versions`` must belong to a single document."""
    current = _get_latest_parseable(
        versions,
        **{
            f"{section}_enabled": get_node_value(f"{section}/enabled") == ENABLED_VALUE
            for section in SECTIONS
        },
        **{
            f"{section}_server": get_node_value(f"{section}/server")
            for section in SECTIONS
        },
        session_group=to_integer(get_node_value("learning/measure_group")),
        roads=_active_roads(),
    ).drop("docform_id")
    if (row := current.first()) is None:
        return Settings()
    return Settings(**row.asDict() | {"roads": tuple(map(tuple, row.roads or ()))})
