"""Window calculations that avoid processing an entire group in a single task.

A regular window sorts each group in one task. Here each group is split into contiguous *slices* that
are processed independently, and only a one-row aggregate per slice is combined across slices.
Callers add ``SLICE_COLUMN``, either by deriving it from the sort column (the hour of a timestamp, the
high bits of an index) or with :func:`slice_by_range`. Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from crewbrief.functions.times import hour_start
from crewbrief.operators.lookups import lookup
from crewbrief.session import checkpoint

SLICE_COLUMN = "_slice"


def slice_by_range(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition rows into slices of similar size. A checkpoint keeps the sampled boundaries stable."""
    return checkpoint(
        rows.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def number_rows(rows: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """Add consecutive row numbers starting at 0. ``order`` must not have ties.

    Rows are sorted globally and numbered within each partition. Only per-partition statistics are
    collected to the driver, to offset each partition by the row count of the preceding ones.
    """
    numbered_df = checkpoint(
        rows.orderBy(*order).withColumns(
            {SLICE_COLUMN: spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    offsets, cumulative_count = {}, 0
    for partition_id, min_id, row_count in sorted(
        numbered_df.groupBy(SLICE_COLUMN).agg(F.min(name), count("*")).collect()
    ):
        offsets[partition_id] = cumulative_count - min_id
        cumulative_count += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return numbered_df.withColumn(
        name, col(name) + expr(f"array({offsets_sql})")[col(SLICE_COLUMN)]
    ).drop(SLICE_COLUMN)


def with_preceding_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows in each group, ignoring nulls.

    If ``value`` is a struct that starts with the sort columns, this gives the most recent preceding value.
    """
    return _with_running_aggregate(rows, keys, order, value, name, asc, F.max, greatest)


def with_following_min(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the minimum ``value`` over the following rows in each group, ignoring nulls."""
    return _with_running_aggregate(rows, keys, order, value, name, desc, F.min, least)


def _with_running_aggregate(
    rows, keys, order, value, name, sort_func, agg_func, combine_func
) -> DataFrame:
    preceding_frame = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*map(sort_func, order))
        .rowsBetween(*preceding_frame)
    )
    cross_slice_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_func(SLICE_COLUMN))
        .rowsBetween(*preceding_frame)
    )
    prefix_agg_df = (
        rows.groupBy(*keys, SLICE_COLUMN)
        .agg(agg_func(value).alias("_summary"))
        .select(
            *keys,
            SLICE_COLUMN,
            agg_func("_summary").over(cross_slice_window).alias("_carried"),
        )
        .where(col("_carried").isNotNull())
    )
    return (
        rows.withColumn(name, agg_func(value).over(slice_window))
        .join(prefix_agg_df, [*keys, SLICE_COLUMN], "left")
        .withColumn(name, combine_func(name, "_carried"))
        .drop("_carried")
    )


def number_runs(
    rows: DataFrame, keys: Sequence[str], order: str, state_columns: Sequence[str]
) -> DataFrame:
    """Number runs of equal ``state_columns`` per group (gaps and islands), adding a 0-based ``run_index`` and ``n_runs``."""
    state = struct(*state_columns)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order)
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    starts_run = ~state.eqNullSafe(lag(state).over(slice_window))
    slice_runs_df = rows.withColumn("_starts", starts_run.cast("int")).withColumn(
        "_run", F.sum("_starts").over(slice_window)
    )

    continues_run = col("_opens").eqNullSafe(lag("_closes").over(cross_slice_window))
    offsets_df = (
        slice_runs_df.groupBy(*keys, SLICE_COLUMN)
        .agg(
            min_by(state, order).alias("_opens"),
            max_by(state, order).alias("_closes"),
            F.max("_run").alias("_runs"),
        )
        .withColumn("_new_runs", col("_runs") - continues_run.cast("int"))
        .select(
            *keys,
            SLICE_COLUMN,
            (F.sum("_new_runs").over(cross_slice_window) - col("_runs") - 1).alias(
                "_offset"
            ),
            F.sum("_new_runs").over(Window.partitionBy(*keys)).alias("n_runs"),
        )
    )
    return slice_runs_df.join(offsets_df, [*keys, SLICE_COLUMN]).select(
        *rows.columns, (col("_offset") + col("_run")).alias("run_index"), "n_runs"
    )


def with_next_event_time(
    rows: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    name: str,
) -> DataFrame:
    """Add the time of the key's first event at or after each row's time (a forward as-of join).

    Both sides are unioned into one timeline of distinct timestamps per key, so the join never matches
    a row to more than one event.
    """
    timestamps_df = rows.select(
        *keys, row_time_col, lit(False).alias("_is_event")
    ).unionByName(
        events_df.select(
            *keys, col(event_time_col).alias(row_time_col), lit(True).alias("_is_event")
        )
    )
    timeline_df = checkpoint(
        timestamps_df.groupBy(*keys, row_time_col).agg(
            F.max("_is_event").alias("_is_event")
        )
    )
    event_time = when(col("_is_event"), col(row_time_col))
    next_event_df = with_following_min(
        timeline_df.withColumn(SLICE_COLUMN, hour_start(col(row_time_col))),
        keys,
        [row_time_col],
        event_time,
        name,
    )
    return lookup(
        rows,
        next_event_df.select(
            *keys, row_time_col, coalesce(event_time, name).alias(name)
        ),
        [*keys, row_time_col],
    )
