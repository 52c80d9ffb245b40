"""Assign unique logins in parallel, with the same result as sequential assignment.

Each person gets the first available login among ``base``, ``base_1``, ``base_2``..., called *slots* 0,
1, 2... of their base. The k-th applicant for a base therefore gets its k-th free slot. Slots are
processed in blocks to avoid data skew from very common names.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from crewbrief.operators.lookups import first_per_key, lookup, spread, union_all
from crewbrief.operators.ordering import number_rows
from crewbrief.session import (
    checkpoint,
    checkpoint_with_metrics,
    run_in_parallel,
    stage,
)

SLOTS_PER_BLOCK = 4096
# Broadcast threshold for the measured size of the applicants' bases, and the hash table overhead added per base.
_BROADCAST_BYTES, _ENTRY_BYTES = 16 << 20, 64
_BLOCK_KEY = ["login_base", "block"]
_SUFFIX_PATTERN = r"(?s)\A(.*)_([1-9][0-9]{0,17})\z"


def assign_unique_logins(
    applicants: DataFrame,
    existing_logins: DataFrame,
    order: Sequence[str],
    slots_per_block: int = SLOTS_PER_BLOCK,
) -> DataFrame:
    """Add a unique ``login`` to ``applicants``, derived from their ``login_base`` and prioritized by ``order``.

    Values in the ``login`` column of ``existing_logins`` are taken; gaps between them are filled first.
    If the applicants' bases are small enough to broadcast, unrelated logins are dropped before any shuffle.

    One base can be a slot of another, as ``Ivanov_A_1`` is of ``Ivanov_A``. These conflicts are
    resolved up front, in one pass per nesting level.
    """
    tasks = partial(number_rows, applicants, ["login_base", *order], "_place"), partial(
        _distinct_bases, applicants
    )
    ranked_applicants, (bases, has_nested_bases) = run_in_parallel(
        applicants.sparkSession, tasks
    )
    taken_slots = lookup(
        _taken_slots(existing_logins), bases, ["login_base"], "left_semi"
    )
    if has_nested_bases:
        taken_slots = stage(taken_slots.distinct())
        taken_slots = taken_slots.unionByName(
            _resolve_login_conflicts(
                stage(_find_login_conflicts(ranked_applicants, taken_slots, order))
            )
        )
    return _assign_free_slots(ranked_applicants, taken_slots, slots_per_block).drop(
        "_place"
    )


def login_matches_base() -> Column:
    """Return whether a row's ``login`` is a slot of its ``login_base``, or null if the login is null."""
    return (col("login") == col("login_base")) | (_stem("login") == col("login_base"))


def _stem(column: str) -> Column:
    return regexp_extract(column, _SUFFIX_PATTERN, 1)


def _suffix(column: str) -> Column:
    return nullif(regexp_extract(column, _SUFFIX_PATTERN, 2), lit("")).cast("bigint")


def _taken_slots(existing_logins: DataFrame) -> DataFrame:
    """Return the slots each login occupies: slot 0 of itself and, if it has a numeric suffix, a slot of its stem."""
    slots = array(
        struct(col("login").alias("login_base"), lit(0).cast("bigint").alias("slot")),
        struct(_stem("login").alias("login_base"), _suffix("login").alias("slot")),
    )
    return (
        existing_logins.where(col("login").isNotNull())
        .select(inline(slots))
        .where(col("slot").isNotNull())
    )


def _distinct_bases(applicants: DataFrame) -> tuple[DataFrame, bool]:
    """Return the distinct bases, with a broadcast hint if small enough, and whether any is a slot of another."""
    bases, metrics = checkpoint_with_metrics(
        applicants.select("login_base").distinct(),
        n_bytes=zeroifnull(F.sum(octet_length("login_base") + _ENTRY_BYTES)),
        n_suffixed=count(_suffix("login_base")),
    )
    stems = bases.where(_suffix("login_base").isNotNull()).select(
        _stem("login_base").alias("login_base")
    )
    has_nested_bases = (
        metrics["n_suffixed"] > 0
        and not lookup(stems, bases, ["login_base"], "left_semi").isEmpty()
    )
    return (
        broadcast(bases) if metrics["n_bytes"] <= _BROADCAST_BYTES else bases
    ), has_nested_bases


def _free_slots(
    ranked_applicants: DataFrame, taken_slots: DataFrame, slots_per_block: int
) -> DataFrame:
    """Return the ``free`` slots per base and block, with the first and last rank of the base's applicants."""
    taken_by_block = taken_slots.groupBy(
        "login_base", expr(f"slot div {slots_per_block}").alias("block")
    ).agg(collect_set("slot").alias("taken"))
    # The applicant count plus the taken slot count is an upper bound on the slots a base needs.
    bases = (
        ranked_applicants.select("login_base", "_place")
        .unionByName(taken_slots.select("login_base"), allowMissingColumns=True)
        .groupBy("login_base")
        .agg(
            F.min("_place").alias("first_place"),
            F.max("_place").alias("last_place"),
            count("*").alias("n_slots"),
        )
        .where(col("first_place").isNotNull())
    )
    block_start = col("block") * slots_per_block
    slots = sequence(
        block_start, least(block_start + slots_per_block, col("n_slots")) - 1
    )
    block_numbers = sequence(lit(0), expr(f"(n_slots - 1) div {slots_per_block}"))
    blocks = bases.withColumn("block", explode(block_numbers)).join(
        taken_by_block, _BLOCK_KEY, "left"
    )
    free_slots = array_except(slots, coalesce("taken", array())).alias("free")
    return checkpoint(
        spread(blocks, *_BLOCK_KEY).select(
            *_BLOCK_KEY, "first_place", "last_place", free_slots
        )
    )


def _assign_free_slots(
    ranked_applicants: DataFrame, taken_slots: DataFrame, slots_per_block: int
) -> DataFrame:
    """Assign each base's k-th free slot to its k-th applicant."""
    blocks = _free_slots(ranked_applicants, taken_slots, slots_per_block)
    preceding_window = (
        Window.partitionBy("login_base")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocks.select(*_BLOCK_KEY, size("free").alias("n_free"))
        .select(
            *_BLOCK_KEY, F.sum("n_free").over(preceding_window).alias("free_before")
        )
        .where(col("free_before").isNotNull())
    )
    rank = col("first_place") + coalesce("free_before", lit(0)) + col("index")
    logins = (
        blocks.join(block_offsets, _BLOCK_KEY, "left")
        .select("*", posexplode("free").alias("index", "slot"))
        .where(rank <= col("last_place"))
        .select(
            rank.alias("_place"),
            concat_ws("_", "login_base", nullif("slot", lit(0))).alias("login"),
        )
    )
    # Force a sort-merge join: Spark's size estimates ignore explode, so it might broadcast the logins.
    return ranked_applicants.join(logins.hint("merge"), "_place")


def _find_login_conflicts(
    ranked_applicants: DataFrame, taken_slots: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return each available ``name`` that is both an applicant's base and a ``slot`` of another ``login_base``.

    The name goes to its first applicant unless earlier applicants for the other base reach that slot
    first. ``lead`` is the number of free slots still remaining before it at that point.
    """
    with_free_base = lookup(
        ranked_applicants,
        taken_slots.where("slot = 0").drop("slot"),
        ["login_base"],
        "left_anti",
    )
    conflicts = first_per_key(
        with_free_base.where(_suffix("login_base").isNotNull()), ["login_base"], order
    ).select(
        col("login_base").alias("name"),
        _stem("login_base").alias("login_base"),
        _suffix("login_base").alias("slot"),
        *order,
    )
    conflicts = lookup(
        conflicts,
        ranked_applicants.select("login_base").distinct(),
        ["login_base"],
        "left_semi",
    )
    conflicts = _count_earlier(conflicts, ranked_applicants, order, "n_rivals")
    conflicts = _count_earlier(conflicts, taken_slots, ["slot"], "n_taken")
    level = regexp_count("login_base", lit("_[0-9]")).alias("level")
    return conflicts.select(
        "name", "login_base", "slot", expr("slot - n_taken - n_rivals AS lead"), level
    )


def _count_earlier(
    conflicts: DataFrame, df: DataFrame, order: Sequence[str], output_column: str
) -> DataFrame:
    """Add to each conflict the number of rows in ``df`` with the same base that precede it in ``order``."""
    combined = conflicts.unionByName(
        df.select("login_base", *order), allowMissingColumns=True
    )
    numbered = number_rows(combined, ["login_base", *order], "_number")
    base_offsets = numbered.groupBy("login_base").agg(F.min("_number").alias("_first"))
    n_preceding_conflicts = (
        row_number().over(Window.partitionBy("login_base").orderBy("_number")) - 1
    )
    n_preceding_rows = (col("_number") - col("_first") - n_preceding_conflicts).alias(
        output_column
    )
    return (
        numbered.dropna(subset="name")
        .join(base_offsets, "login_base")
        .select(*conflicts.columns, n_preceding_rows)
    )


def _resolve_login_conflicts(conflicts: DataFrame) -> DataFrame:
    """Return the slot that the losing base of each conflict must skip.

    A base that loses a slot reaches its later slots one applicant sooner. Its conflicts are therefore
    resolved in slot order, after the conflict over its own name at the parent nesting level.
    """

    def accumulate_lost_slots(acc: Column, conflict: Column) -> Column:
        return when(
            size(acc) <= conflict["lead"], array_append(acc, conflict["slot"])
        ).otherwise(acc)

    skipped_slots = conflicts.select("login_base", "slot").limit(0)
    for (level,) in sorted(conflicts.select("level").distinct().collect()):
        level_conflicts = conflicts.where(col("level") == level)
        lost_base_slots = skipped_slots.where("slot = 0").select(
            "login_base", array("slot").alias("lost")
        )
        resolved = (
            level_conflicts.groupBy("login_base")
            .agg(sort_array(collect_list(struct("slot", "lead"))).alias("contests"))
            .join(lost_base_slots, "login_base", "left")
            .withColumn(
                "lost",
                aggregate("contests", coalesce("lost", array()), accumulate_lost_slots),
            )
        )
        lost_slots = resolved.select(
            "login_base",
            explode(array_intersect("contests.slot", "lost")).alias("slot"),
        )
        retained_slots = resolved.select(
            "login_base", explode(array_except("contests.slot", "lost")).alias("slot")
        )
        blocked_nested_slots = retained_slots.selectExpr(
            "concat(login_base, '_', slot) AS login_base", "0L AS slot"
        )
        skipped_slots = stage(
            union_all([skipped_slots, lost_slots, blocked_nested_slots])
        )
    return skipped_slots
