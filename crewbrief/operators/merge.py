"""Upsert any number of full snapshots into a table in one pass.

Each snapshot is deduplicated with an aggregation that keeps the last row per key. That leaves at most
one row per key per nightly snapshot, so a single window over the key can apply all snapshots in order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from crewbrief.functions.names import login_base
from crewbrief.functions.outcomes import is_not_deleted
from crewbrief.operators.logins import assign_unique_logins
from crewbrief.operators.lookups import ARRIVAL_ORDER, last_per_key, filter_new_keys
from crewbrief.schemas import SOURCE_COLUMNS
from crewbrief.sources.snapshots import FormSpec

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
RETAINED = "retained"


def deletion_timestamp(applied_at: Column) -> Column:
    """Return the ``deleted`` value for a snapshot row: ``applied_at`` if it is deleted, otherwise null."""
    return when(col("is_deleted"), applied_at)


def deduplicate_snapshot_rows(snapshots_df: DataFrame, form: FormSpec) -> DataFrame:
    """Deduplicate valid snapshot rows, keeping the last row per key in each snapshot."""
    return last_per_key(snapshots_df, [*form.table.keys, "fetched_at"]).select(
        *snapshots_df.columns
    )


def _with_deleted_flag(target_df: DataFrame, form: FormSpec) -> DataFrame:
    return target_df.withColumn(
        "is_deleted", ~is_not_deleted() if form.soft_delete else lit(False)
    )


def replay_snapshots(
    target_layers: Sequence[DataFrame], snapshots_df: DataFrame, form: FormSpec
) -> DataFrame:
    """Return a changelog with the state of each key after every snapshot that contains it.

    Each row has the table's columns plus ``is_deleted``, ``action``, ``is_new`` (the key is not in the
    target) and ``is_latest`` (the key's last entry). Snapshot rows that are no newer than the target
    row's source are skipped. The target table is passed as ``target_layers``, which must have disjoint
    keys. Each layer is joined once and is not shuffled if it is bucketed.
    """
    keys = list(form.table.keys)
    source_renames = dict(
        zip(("fetched_at", *ARRIVAL_ORDER), SOURCE_COLUMNS, strict=True)
    )
    joined_df = deduplicate_snapshot_rows(snapshots_df, form).withColumnsRenamed(
        source_renames
    )
    layer_columns = [f"_layer{n}" for n in range(len(target_layers))]
    for name, layer_df in zip(layer_columns, target_layers, strict=True):
        joined_df = joined_df.join(
            _with_deleted_flag(layer_df, form).selectExpr(
                *keys, f"struct(*) AS {name}"
            ),
            keys,
            "left",
        )
    key_window = f"PARTITION BY {', '.join(keys)} ORDER BY source_at"
    over_running_window = f"OVER ({key_window} ROWS UNBOUNDED PRECEDING)"
    (source_version, target_version), (source_state, target_state) = (
        [
            f"struct({', '.join(prefix + name for name in columns)})"
            for prefix in ("", "stored.")
        ]
        for columns in (SOURCE_COLUMNS, [*form.attributes, "is_deleted"])
    )
    changelog_df = (
        joined_df.withColumn("stored", coalesce(*layer_columns))
        .where(f"stored.source_at IS NULL OR {source_version} > {target_version}")
        .selectExpr(
            "*",
            f"""CASE
                WHEN stored IS NULL AND row_number() OVER ({key_window}) = 1 THEN '{INSERT}'
                WHEN {source_state} <> coalesce(lag({source_state}) OVER ({key_window}), {target_state}) THEN '{UPDATE}'
                ELSE '{UNCHANGED}' END AS action""",
            f"lead(source_at) OVER ({key_window}) IS NULL AS is_latest",
        )
    )

    # Columns that the feed doesn't provide keep their target values, except for audit timestamps.
    feed_columns = {*form.fields.values(), *SOURCE_COLUMNS}
    column_exprs = {
        name: name if name in feed_columns else f"stored.{name}"
        for name in form.table.columns
    }
    if form.added_column:
        column_exprs[form.added_column] = (
            f"IF(stored IS NULL, first(source_at) {over_running_window}, stored.{form.added_column})"
        )
    if form.soft_delete:
        changelog_df = changelog_df.withColumn(
            "_tombstone", deletion_timestamp(col("source_at"))
        )
        audit_timestamps = f"""CASE action
            WHEN '{INSERT}' THEN array(_tombstone, NULL)
            WHEN '{UPDATE}' THEN array(_tombstone, source_at) END"""
        latest_timestamps = f"coalesce(last({audit_timestamps}) IGNORE NULLS {over_running_window}, array(stored.deleted, stored.modified))"
        column_exprs |= {
            "deleted": f"{latest_timestamps}[0]",
            "modified": f"{latest_timestamps}[1]",
        }
    select_exprs = (f"{expr} AS {name}" for name, expr in column_exprs.items())
    return changelog_df.selectExpr(
        *select_exprs, "is_deleted", "action", "stored IS NULL AS is_new", "is_latest"
    )


def _has_logins(form: FormSpec) -> bool:
    return "login" in form.table.columns


def build_merged_rows(
    changelog_df: DataFrame,
    form: FormSpec,
    existing_logins_df: DataFrame,
    has_new_rows: bool = True,
) -> DataFrame:
    """Return the final row per key from :func:`replay_snapshots`, assigning logins if the table has them.

    New staff get logins in insertion order, based on their names at insertion and excluding those in
    ``existing_logins_df``. This reads ``changelog_df`` several times, so it should be checkpointed.
    If there are no inserts, set ``has_new_rows`` to false to avoid scanning the existing logins.
    """
    latest_df = changelog_df.where("is_latest")
    if has_new_rows and _has_logins(form):
        keys = list(form.table.keys)
        new_staff_df = changelog_df.where(col("action") == INSERT).select(
            *keys, *SOURCE_COLUMNS, login_base().alias("login_base")
        )
        logins_df = assign_unique_logins(
            new_staff_df, existing_logins_df, SOURCE_COLUMNS
        ).select(*keys, "login")
        latest_df = latest_df.where(~col("is_new")).unionByName(
            latest_df.where("is_new").drop("login").join(logins_df, keys)
        )
    return latest_df.select(*form.table.columns)


def count_actions(changelog_df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Count the ``inserted``, ``updated`` and ``unchanged`` keys per snapshot."""
    action_by_metric = {"inserted": INSERT, "updated": UPDATE, "unchanged": UNCHANGED}
    by_snapshot = changelog_df.groupBy(
        *group_columns, col("source_at").alias("fetched_at")
    )
    return by_snapshot.agg(
        *(
            count_if(col("action") == action).alias(name)
            for name, action in action_by_metric.items()
        )
    )


def get_changed_rows(
    target_df: DataFrame, changelog_df: DataFrame, form: FormSpec
) -> DataFrame:
    """Return the merged rows that are new or differ from the target table."""
    columns = form.table.data_columns
    return filter_new_keys(
        build_merged_rows(changelog_df, form, target_df), target_df, columns
    ).select(*columns)


def build_version_history(
    target_df: DataFrame, changelog_df: DataFrame, form: FormSpec
) -> DataFrame:
    """Build the SCD Type 2 history of each key. Versions from the target have a null ``valid_from``."""
    version_window = Window.partitionBy(*form.table.keys).orderBy("valid_from")
    return (
        changelog_df.where(col("action") != UNCHANGED)
        .withColumn("valid_from", col("source_at"))
        .unionByName(_with_deleted_flag(target_df, form), allowMissingColumns=True)
        .select(
            *form.table.keys,
            row_number().over(version_window).alias("version_no"),
            *form.attributes,
            "is_deleted",
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
        )
    )


def classify_changes(
    target_df: DataFrame, snapshots_df: DataFrame, form: FormSpec
) -> DataFrame:
    """Return the net ``action`` per key if all snapshots were applied, with ``changed_columns`` for updates."""
    keys = list(form.table.keys)
    column_labels = {name: name for name in form.attributes}
    if form.soft_delete:
        target_df, column_labels = target_df.withColumn(
            "is_deleted", ~is_not_deleted()
        ), column_labels | {"is_deleted": "deleted"}
    latest_df = last_per_key(snapshots_df, keys, ["fetched_at", *ARRIVAL_ORDER])
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), INSERT)
        .when(new.isNull(), RETAINED)
        .when(old != new, UPDATE)
        .otherwise(UNCHANGED)
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(~old[name].eqNullSafe(new[name]), label)
            for name, label in column_labels.items()
        ),
    )
    return (
        target_df.select(*keys, struct(*column_labels).alias("old"))
        .join(
            latest_df.select(*keys, struct(*column_labels).alias("new")), keys, "full"
        )
        .select(
            *keys,
            action.alias("action"),
            when(old != new, changed_columns).otherwise("").alias("changed_columns"),
        )
    )
