"""Settings: parse the XML documents, list what they enable, and detect changes between versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crewbrief import schemas
from crewbrief.operators import log_events
from crewbrief.operators.settings_changes import (
    detect_section_changes,
    compute_section_states,
)
from crewbrief.queries.defaults import open_store
from crewbrief.session import checkpoint
from crewbrief.sources import settings

SETTINGS_PATHS = (
    "master/enabled",
    "master/server",
    "work/enabled",
    "work/server",
    "work/groups",
    "work/groups/group/dor/kod",
    "learning/enabled",
    "learning/server",
    "learning/measure_group",
)


def settings_scan(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the latest valid version of each document, and log every invalid version with its reason."""
    store = open_store(spark, data_dir, state_dir)
    versions = checkpoint(
        settings.parse_versions(store.read(schemas.SETTINGS_DOCS), addresses=())
    )
    with store.transaction() as txn:
        txn.insert(schemas.LOG, log_events.bad_settings_events(versions))
    return settings.summarize_documents(versions)


def xml_flatten(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Flatten every valid version into one row per XML element, with its position, path and value."""
    store = open_store(spark, data_dir, state_dir)
    versions = settings.parse_versions(
        store.read(schemas.SETTINGS_DOCS), addresses=(), with_paths=True
    )
    return settings.flatten(versions).select(
        "seq", "docform_id", "ordinals", "path", "value"
    )


def xml_lookup(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    paths: Sequence[str] = SETTINGS_PATHS
) -> DataFrame:
    """Look up each of the slash-separated ``paths`` in every valid version."""
    store = open_store(spark, data_dir, state_dir)
    return settings.look_up_paths(
        settings.parse_versions(store.read(schemas.SETTINGS_DOCS), paths), paths
    )


def active_groups(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the road groups and roads that each site's settings enable for polling."""
    store = open_store(spark, data_dir, state_dir)
    return settings.get_active_groups(
        settings.parse_versions(store.read(schemas.SETTINGS_DOCS))
    )


def settings_changes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each version that changes a job's section, and log enable/disable events and invalid versions."""
    store = open_store(spark, data_dir, state_dir)
    states = checkpoint(
        compute_section_states(
            settings.parse_versions(store.read(schemas.SETTINGS_DOCS))
        )
    )
    section_changes = checkpoint(detect_section_changes(states))
    with store.transaction() as txn:
        txn.insert(
            schemas.LOG,
            log_events.section_switch_events(section_changes).unionByName(
                log_events.bad_settings_events(states)
            ),
        )
    return section_changes.drop("fetched_at")
