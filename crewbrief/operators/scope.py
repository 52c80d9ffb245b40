"""Filter enterprises and crews to those in scope for the jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crewbrief.functions.outcomes import is_not_deleted
from crewbrief.operators.lookups import lookup

# Enterprise kinds (vd_id) and groups (gr_id) in the railway's classification.
LINE_KINDS = (900, 999)
SYNCED_LINE_GROUPS = (7, 70)
POLLED_LINE_GROUP = 70
SYNCED_GROUP_WITHOUT_KIND = 10


def _in_sync_scope() -> Column:
    kind, group = col("vd_id"), col("gr_id")
    return (kind.between(*LINE_KINDS) & group.isin(*SYNCED_LINE_GROUPS)) | (
        (kind == 0) & (group == SYNCED_GROUP_WITHOUT_KIND)
    )


def filter_enterprises_in_scope(enterprises_df: DataFrame) -> DataFrame:
    """Return the enterprises in the declared sync scope, including soft-deleted ones."""
    return enterprises_df.where(_in_sync_scope())


def filter_children_in_scope(
    children_df: DataFrame, enterprises_df: DataFrame
) -> DataFrame:
    """Return the crews or staff whose enterprise is in scope."""
    return lookup(
        children_df,
        filter_enterprises_in_scope(enterprises_df).select("pred_id"),
        ["pred_id"],
        "left_semi",
    )


def active_crews(
    crews_df: DataFrame, enterprises_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Return the non-deleted crews to poll, each with its road and the first active group that lists the road.

    A crew stays active when its enterprise is deleted; polling stops only when the crew itself is deleted.
    """
    road_groups_df = groups_df.groupBy("dor_kod").agg(
        F.min("group_no").alias("group_no")
    )
    polled_enterprises_df = enterprises_df.where(
        col("vd_id").between(*LINE_KINDS) & (col("gr_id") == POLLED_LINE_GROUP)
    )
    enterprise_groups_df = lookup(
        polled_enterprises_df.select("pred_id", "dor_kod"),
        road_groups_df,
        ["dor_kod"],
        "inner",
    )
    return lookup(
        crews_df.where(is_not_deleted()).select("pred_id", "podr_id"),
        enterprise_groups_df,
        ["pred_id"],
        "inner",
    )


def with_road(df: DataFrame, enterprises_df: DataFrame) -> DataFrame:
    """Add the road code (``dor_kod``) of each row's enterprise, or null if it is unknown."""
    return lookup(df, enterprises_df.select("pred_id", "dor_kod"), ["pred_id"])
