"""Partition documents into evenly sized shards, co-locating linked documents.

Implements balanced label propagation (Ugander and Backstrom, 2013) using only DataFrame operations. Linked
documents start in random shards, either individually or by community. In each round they request the shard
that holds most of their neighbours, and quotas limit the moves to that shard's free capacity plus what it
swaps out. Unlinked documents don't affect the edge cut, so they are assigned last to balance the shard sizes.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from crewbrief.llm.columns import text_digest, sanitized_text
from crewbrief.llm.joins import join_with_auto_broadcast
from crewbrief.operators.lookups import lookup
from crewbrief.session import stage

# Per-document overhead in a shard, in addition to the text.
RECORD_BYTES = 16
# Running totals are computed within 2 ** _HASH_BITS hash ranges, so that no task sorts a whole shard.
_HASH_BITS = 10
# Enough rounds for dense communities to converge on a label, but too few for one label to take over the graph.
_LABEL_PROPAGATION_ROUNDS = 3


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    max_rounds: int = 12,
    min_gain: float = 0.005,
) -> DataFrame:
    """Return a manifest with one row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``links`` is an edge list with two id columns; by default, documents with identical text are linked.
    Each shard's byte size differs from the mean by at most the largest document, so a group that exceeds
    a shard is split. Slots are consecutive from 0, in a deterministic pseudo-random order. Propagation
    stops early after two consecutive rounds that each gain less than the fraction ``min_gain`` of the
    links. It finds a local optimum: swaps can't merge a dense community that is split across full shards,
    so when ``links`` is given, each community starts in a single shard.

    A null text is treated as empty and counts only the record overhead. Ties are broken by a hash of the
    id, so the result doesn't depend on partitioning. Rows with the same id move together but each get a
    slot. A null id has no links; self-loops and links to null or unknown ids are ignored, and links are
    deduplicated. Other columns are ignored, and empty input gives an empty manifest.
    A very long text is read once, for its size and digests, and is never split between shards.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    fingerprints = stage(
        docs.select(*_doc_fingerprint_columns(), text_digest().alias("digest"))
    )
    total_bytes = fingerprints.agg(F.sum("size")).first()[0] or 0
    capacities = [
        total_bytes * (shard + 1) // n_shards - total_bytes * shard // n_shards
        for shard in range(n_shards)
    ]
    edges = stage(
        _symmetrize_edges(
            _duplicate_text_edges(fingerprints) if links is None else links
        )
    )
    linked = lookup(
        fingerprints, edges.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    sizes = linked.groupBy("doc_id").agg(F.sum("size").alias("size"))
    initial_nodes = (
        _assign_by_hash(sizes, n_shards)
        if links is None
        else _assign_by_community(stage(sizes), edges, n_shards)
    )
    nodes = _propagate_shard_labels(
        stage(initial_nodes), edges, capacities, max_rounds, min_gain
    )
    row_hash = xxhash64("doc_id", "size", "text_crc32")
    provisional = join_with_auto_broadcast(
        fingerprints.drop("digest"),
        nodes.select("doc_id", "shard", "anchor"),
        ["doc_id"],
        "left",
    )
    balanced = _rebalance_shards(provisional.withColumn("lot", row_hash), capacities)
    with_slots = _add_preceding_total(balanced, ["shard"], lit(0), lit(1))
    return with_slots.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "before AS slot"
    )


def write_shards(docs: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` to a new directory partitioned by shard, with consecutive slots per file."""
    join_key = struct("doc_id", "size", "text_crc32").alias("key")
    texts = (
        docs.select(*_doc_fingerprint_columns(), "text")
        .select(join_key, "text")
        .dropDuplicates(["key"])
    )
    joined = lookup(
        manifest.select(join_key, "doc_id", "shard", "slot"), texts, ["key"], "inner"
    ).drop("key")
    ordered = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(output_dir, partitionBy="shard")


def _doc_fingerprint_columns() -> list[Column]:
    text_bytes = sanitized_text().cast("binary")
    size = octet_length(text_bytes).cast("long") + RECORD_BYTES
    return [
        col("doc_id").cast("long"),
        size.alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    ]


def _duplicate_text_edges(fingerprints: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest id with the same text, giving a star graph per group instead of all pairs."""
    groups = fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n_rows")
    )
    return lookup(fingerprints, groups.where("n_rows > 1"), ["digest"], "inner").select(
        "doc_id", "first"
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    edges = (
        links.toDF("a", "b")
        .selectExpr("bigint(a) AS a", "bigint(b) AS b")
        .where("a != b")
    )
    return edges.selectExpr("stack(2, a, b, b, a) AS (doc_id, neighbour)").distinct()


def _assign_by_hash(sizes: DataFrame, n_shards: int) -> DataFrame:
    return sizes.withColumn(
        "shard", pmod(xxhash64("doc_id"), lit(n_shards)).cast("int")
    )


def _assign_by_community(
    sizes: DataFrame, edges: DataFrame, n_shards: int
) -> DataFrame:
    """Order communities by hash, split their cumulative size into equal ranges, and assign each by its midpoint."""
    members = join_with_auto_broadcast(
        sizes, _detect_communities(sizes, edges), ["doc_id"], "inner"
    )
    community_sizes = stage(
        members.groupBy("label")
        .agg(F.sum("size").alias("size"))
        .withColumn("lot", xxhash64("label"))
    )
    total_bytes = community_sizes.agg(F.sum("size")).first()[0] or 0
    shard = _bucket_index(
        expr("before + size div 2"),
        [total_bytes * n // n_shards for n in range(1, n_shards)],
    )
    community_shards = _add_preceding_total(
        community_sizes, [], lit(0), col("size")
    ).select("label", shard.alias("shard"))
    return lookup(members, community_shards, ["label"], "inner").select(
        "doc_id", "size", "shard"
    )


def _detect_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's community ``label`` from label propagation without quotas. Ties go to the lowest label."""
    labels = nodes.selectExpr("doc_id", "doc_id AS label")
    edges_with_self_loops = edges.union(labels)
    for _ in range(_LABEL_PROPAGATION_ROUNDS):
        neighbour_labels = join_with_auto_broadcast(
            edges_with_self_loops,
            labels.toDF("neighbour", "label"),
            ["neighbour"],
            "inner",
        )
        votes = neighbour_labels.groupBy("doc_id", "label").agg(
            count("*").alias("votes")
        )
        labels = stage(
            votes.groupBy("doc_id").agg(
                expr("min_by(label, struct(-votes, label)) AS label")
            )
        )
    return labels


def _propagate_shard_labels(
    initial_nodes: DataFrame,
    edges: DataFrame,
    capacities: list[int],
    max_rounds: int,
    min_gain: float,
) -> DataFrame:
    """Return the linked documents with their shards after propagation, plus the :func:`_add_target_shard` columns.

    Two neighbours that moved simultaneously would just swap shards. To prevent this, a document may
    only move toward a lower id in even rounds, and toward a higher id in odd rounds.
    """
    nodes = _add_target_shard(initial_nodes, edges)
    gain_threshold = min_gain * edges.count() / 2
    stalled_rounds = 0
    for round_index in range(max_rounds):
        if stalled_rounds == 2 or nodes.where("gain > 0").isEmpty():
            break
        can_move = (col("anchor") < col("doc_id")) == (round_index % 2 == 0)
        moves = stage(
            _select_moves_within_quota(
                nodes.where((col("gain") > 0) & can_move),
                _remaining_capacities(nodes, capacities),
            )
        )
        gain = moves.agg(F.sum("gain")).first()[0] or 0
        stalled_rounds = 0 if gain > gain_threshold else stalled_rounds + 1
        if gain:
            with_moves = join_with_auto_broadcast(
                nodes.select("doc_id", "size", "shard"), moves, ["doc_id"], "left"
            )
            nodes = _add_target_shard(
                stage(
                    with_moves.selectExpr(
                        "doc_id", "size", "coalesce(target, shard) AS shard"
                    )
                ),
                edges,
            )
    return nodes


def _add_target_shard(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``target`` (the shard with most neighbours), ``anchor`` (the lowest neighbour id there) and the move's ``gain``."""
    neighbour_shards = join_with_auto_broadcast(
        edges,
        nodes.selectExpr("doc_id AS neighbour", "shard AS target"),
        ["neighbour"],
        "inner",
    )
    votes = neighbour_shards.groupBy("doc_id", "target").agg(
        count("*").alias("votes"), F.min("neighbour").alias("anchor")
    )
    best_targets = (
        join_with_auto_broadcast(votes, nodes, ["doc_id"], "inner")
        .groupBy("doc_id", "size", "shard")
        .agg(
            expr(
                "min(struct(-votes AS against, target != shard AS away, anchor, target)) AS best"
            ),
            expr("sum(if(target = shard, votes, 0)) AS at_home"),
        )
    )
    target_exprs = ["best.target", "best.anchor", "-best.against - at_home AS gain"]
    return stage(best_targets.selectExpr("doc_id", "size", "shard", *target_exprs))


def _remaining_capacities(df: DataFrame, capacities: Sequence[int]) -> list[int]:
    """Return each shard's remaining capacity in bytes, which is negative if the shard is over capacity."""
    used_bytes = dict(df.groupBy("shard").sum("size").collect())
    return [
        capacity - used_bytes.get(shard, 0) for shard, capacity in enumerate(capacities)
    ]


def _select_moves_within_quota(
    requests: DataFrame, remaining_capacities: list[int]
) -> DataFrame:
    """Return the move requests that fit the quota of their (shard, target) pair, prioritised by gain.

    Each pair may move as many bytes as are requested in the opposite direction. In addition, a target's
    free capacity is divided among its source shards in proportion to their unmet demand.
    """
    shard_pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    swapped_bytes = least(
        "asked", F.sum("asked").over(shard_pair_window) - col("asked")
    )
    unmet_bytes = col("asked") - col("traded")
    free_bytes = lit([float(max(remaining, 0)) for remaining in remaining_capacities])[
        col("target")
    ]
    extra_quota = coalesce(
        try_divide(
            unmet_bytes * free_bytes,
            F.sum(unmet_bytes).over(Window.partitionBy("target")),
        ),
        lit(0),
    )
    quotas = (
        requests.groupBy("shard", "target")
        .agg(F.sum("size").alias("asked"))
        .withColumn("traded", swapped_bytes)
        .select("shard", "target", (col("traded") + extra_quota).alias("quota"))
    )
    hashed = requests.withColumn("lot", xxhash64("doc_id"))
    ranked = _add_preceding_total(
        hashed, ["shard", "target"], -col("gain"), col("size")
    )
    accepted = lookup(ranked, quotas, ["shard", "target"], "inner").where(
        "before + size / 2 <= quota"
    )
    return accepted.select("doc_id", "target", "gain")


def _rebalance_shards(df: DataFrame, capacities: list[int]) -> DataFrame:
    """Evict rows from over-capacity shards, group by group, then fill the remaining capacity with all unassigned rows."""
    linked = _add_preceding_total(
        df.where("shard IS NOT NULL"), ["shard"], xxhash64("anchor") % 64, col("size")
    )
    within_capacity = (
        col("before") + col("size")
        <= lit([float(capacity) for capacity in capacities])[col("shard")]
    )
    trimmed = linked.withColumn("shard", when(within_capacity, col("shard"))).drop(
        "before"
    )
    df = stage(trimmed.unionByName(df.where("shard IS NULL")))
    boundaries = list(accumulate(_remaining_capacities(df, capacities)))[:-1]
    unassigned = _add_preceding_total(
        df.where("shard IS NULL"), [], lit(0), col("size")
    )
    newly_assigned = unassigned.withColumn(
        "shard", _bucket_index(expr("before + size div 2"), boundaries)
    ).drop("before")
    return stage(df.where("shard IS NOT NULL").unionByName(newly_assigned))


def _bucket_index(
    position: Column, boundaries: Sequence[int], base_index: int = 0
) -> Column:
    """Build a binary search expression for the bucket index of ``position`` among ascending ``boundaries``."""
    if not boundaries:
        return lit(base_index)
    middle = len(boundaries) // 2
    below = _bucket_index(position, boundaries[:middle], base_index)
    above = _bucket_index(position, boundaries[middle + 1 :], base_index + middle + 1)
    return when(position < boundaries[middle], below).otherwise(above)


def _add_preceding_total(
    df: DataFrame, keys: Sequence[str], rank: Column, weight: Column
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``weight`` per group, ordered by ``rank`` and then the ``lot`` hash.

    Rows are summed within slices of one rank and one hash range. Only the slice totals go through a group-wide window.
    """
    sliced = df.withColumns(
        {"rank": rank, "slice": shiftright("lot", 64 - _HASH_BITS), "weight": weight}
    )
    slice_keys = [*keys, "rank", "slice"]
    group_window = Window.partitionBy(*keys).orderBy("rank", "slice")
    totals = sliced.groupBy(*slice_keys).agg(F.sum("weight").alias("total"))
    offsets = totals.select(
        *slice_keys, (F.sum("total").over(group_window) - col("total")).alias("offset")
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = sliced.withColumn(
        "within", F.sum("weight").over(slice_window) - col("weight")
    )
    return summed.join(offsets, slice_keys).select(
        *df.columns, (col("offset") + col("within")).alias("before")
    )
