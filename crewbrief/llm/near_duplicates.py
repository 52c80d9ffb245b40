"""Cluster exact and near-duplicate documents using ProbMinHash LSH banding and exact verification.

Texts that share a band are candidate pairs, and get an edge if their exact similarity meets the threshold.
Each cluster is a connected component of that graph. Buckets are never capped or exploded into all pairs:

1. Identical texts are deduplicated into one node.
2. Each bucket's members are verified against its most central member. This resolves duplicate
   clusters of any size in linear time.
3. In buckets that still span several components, members with too much unique text to match any
   other component are pruned. This resolves buckets caused by shared boilerplate.
4. Buckets from different bands with mostly the same members are merged. The remaining members are
   compared exhaustively, in size-bounded tiles that return only spanning edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from crewbrief.llm.batches import build_list_array, map_texts
from crewbrief.llm.columns import text_digest, sanitized_text
from crewbrief.llm.joins import join_with_auto_broadcast
from crewbrief.llm.probminhash import (
    ShingleBags,
    compute_band_keys,
    probability_jaccard,
    build_shingle_bags,
)
from crewbrief.operators.graphs import connected_components
from crewbrief.operators.lookups import lookup
from crewbrief.session import stage

# Ensures a similarity exactly at the threshold matches despite floating-point rounding.
_TOLERANCE = 1e-9
_SHINGLES_PER_MATMUL = 4096


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    With the default bands, the false negative rate is 3 in a million at the threshold and negligible at 0.9.
    A tile contains two blocks, each limited to roughly ``block_texts`` texts or ``block_bytes`` bytes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_rows: int = 5
    block_texts: int = 256
    block_bytes: int = 2 << 20


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (lowest id in its cluster) and ``class_size`` (cluster row count).

    Clustering uses only the full text, ignoring case and ASCII punctuation. Null and empty texts are
    duplicates of each other; other texts without words match only exact duplicates. The threshold is
    inclusive. Repeated rows count as ordinary duplicates. Rows with a null id are clustered, but ``class_id``
    is null only if the cluster has no other id. Other columns are ignored, and empty input gives empty output.
    """
    rows = docs.select(col("doc_id").cast("long"), text_digest().alias("digest"))
    return join_with_auto_broadcast(
        rows, _find_duplicate_texts(docs, config), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, preserving all columns.

    Ties on id are broken by row content, and only one of any identical rows is kept.
    """
    rows = docs.select(struct("*").alias("doc"), text_digest().alias("digest"))
    flagged = join_with_auto_broadcast(
        rows,
        _find_duplicate_texts(docs, config).select("digest", "leads"),
        ["digest"],
        "left",
    )
    sort_key = struct(isnull("doc.doc_id"), "doc.doc_id", md5(to_json("doc")))
    representatives = (
        flagged.where("leads")
        .groupBy("digest")
        .agg(min_by("doc", sort_key).alias("doc"))
    )
    return (
        flagged.where(isnull("leads"))
        .select("doc.*")
        .union(representatives.select("doc.*"))
    )


def _find_duplicate_texts(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each ``digest`` in a multi-row cluster with ``class_id``, ``class_size`` and a representative flag, ``leads``."""
    docs = docs.select(
        col("doc_id").cast("long"),
        text_digest().alias("digest"),
        sanitized_text().alias("text"),
    )
    nodes = stage(_build_lsh_nodes(docs, config))
    members = stage(_find_shared_buckets(nodes))
    texts = stage(_get_node_texts(docs, nodes.join(members, "node", "left_semi")))
    components = connected_components(
        stage(_find_edges_to_centers(members, texts, config))
    )
    unresolved = _find_unresolved_members(
        _with_component(members.select("bucket", "node"), components), texts, config
    )
    merged_components = connected_components(
        stage(_find_edges_in_tiles(_merge_buckets_by_center(unresolved), texts, config))
    )

    assignments = (
        _with_component(nodes.drop("buckets"), components)
        .drop("node")
        .withColumnRenamed("component", "node")
    )
    assignments = stage(_with_component(assignments, merged_components))
    clusters = assignments.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("n_rows").alias("class_size"),
        F.min(struct(isnull("doc_id"), "doc_id", "digest"))["digest"].alias("leader"),
    )
    duplicates = lookup(
        assignments, clusters.where("class_size > 1"), ["component"], "inner"
    )
    return stage(
        duplicates.selectExpr(
            "digest", "class_id", "class_size", "digest = leader AS leads"
        )
    )


def _build_lsh_nodes(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return one ``node`` id per distinct text, with its lowest ``doc_id``, ``n_rows`` and LSH ``buckets``."""

    def compute_buckets(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        has_words = bags.sizes > 0
        keys = compute_band_keys(bags, config.n_bands, config.band_rows)
        return build_list_array(keys[has_words].ravel(), has_words * config.n_bands)

    return (
        docs.withColumn(
            "buckets", map_texts(compute_buckets, pa.list_(pa.int64()), col("text"))
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_rows"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .where("n_members > 1")
    )
    return join_with_auto_broadcast(members, stage(shared_buckets), ["bucket"], "inner")


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's text from its lowest-id document, so a heavily duplicated text is read only once."""
    join_keys = [xxhash64("doc_id").alias("id_hash"), "digest"]
    joined = join_with_auto_broadcast(
        docs.select(*join_keys, "text"),
        stage(nodes.select(*join_keys, "node")),
        ["id_hash", "digest"],
        "inner",
    )
    return joined.select("node", "text").dropDuplicates(["node"])


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return join_with_auto_broadcast(df, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def _with_bucket_center(members: DataFrame) -> DataFrame:
    """Add each bucket's ``centre``: the member with the largest total size across all its buckets.

    Among edited copies this selects the original, so most of a cluster's buckets share the same center.
    """
    with_centrality = members.withColumn(
        "centrality", F.sum("n_members").over(Window.partitionBy("node"))
    )
    centers = with_centrality.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("centre")
    )
    return lookup(members, centers, ["bucket"], "inner")


def _find_edges_to_centers(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return an edge from each member to its bucket's center if their similarity meets the threshold."""

    def verify_pairs(member_texts: pa.Array, center_texts: pa.Array) -> list[bool]:
        bags = build_shingle_bags(
            pa.concat_arrays([member_texts, center_texts]), config.shingle_words
        )
        return [
            _meets_threshold(bags, row, len(member_texts) + row, config)
            for row in range(len(member_texts))
        ]

    pairs = (
        _with_bucket_center(members)
        .where("node != centre")
        .select("node", "centre")
        .distinct()
    )
    pairs = lookup(
        lookup(pairs, texts.toDF("centre", "centre_text"), ["centre"], "inner"),
        texts,
        ["node"],
        "inner",
    )
    is_similar = map_texts(verify_pairs, pa.bool_(), col("text"), col("centre_text"))
    return (
        pairs.withColumn("similar", is_similar)
        .where("similar")
        .select("node", "centre")
    )


def _meets_threshold(
    bags: ShingleBags, first: int, second: int, config: NearDuplicateConfig
) -> bool:
    return probability_jaccard(bags, first, second) >= config.threshold - _TOLERANCE


def _find_unresolved_members(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the members that could still match another component in their bucket, with their ``n_bytes``.

    A text's ``surplus`` is the weight of its shingles found in no other component, divided by the weight of
    the rest. The similarity of texts a and b in different components is at most 1 / (1 + surplus_a + surplus_b).
    """
    members = stage(
        lookup(
            members,
            _find_multi_component_keys(members, "bucket"),
            ["bucket"],
            "left_semi",
        )
    )
    texts = join_with_auto_broadcast(
        texts, stage(members.select("node", "component").distinct()), ["node"], "inner"
    )
    max_surplus = 1 / (config.threshold - _TOLERANCE) - 1
    candidates = stage(
        _compute_unique_shingle_weights(texts, config).where(
            col("surplus") <= max_surplus
        )
    )
    members = join_with_auto_broadcast(members, candidates, ["node"], "inner")
    bucket_minimums = members.groupBy("bucket").agg(
        F.min("surplus").alias("least_surplus")
    )
    members = lookup(members, bucket_minimums, ["bucket"], "inner").where(
        col("surplus") + col("least_surplus") <= max_surplus
    )
    return stage(members.select("bucket", "node", "component", "n_bytes"))


def _compute_unique_shingle_weights(
    texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    entry_type = pa.struct({"shingle": pa.int64(), "share": pa.float64()})

    def compute_normalized_weights(batch: pa.Array) -> pa.Array:
        bags = build_shingle_bags(batch, config.shingle_words)
        columns = (
            bags.shingles.view(np.int64),
            bags.weights / np.bincount(bags.owners, bags.weights)[bags.owners],
        )
        return build_list_array(
            pa.StructArray.from_arrays(columns, fields=list(entry_type)), bags.sizes
        )

    node_columns = ["node", "component", octet_length("text").alias("n_bytes")]
    bags = texts.select(
        *node_columns,
        map_texts(compute_normalized_weights, pa.list_(entry_type), col("text")).alias(
            "bag"
        ),
    )
    shingles = bags.select("node", "component", "n_bytes", inline("bag"))
    shared_shingles = lookup(
        shingles,
        stage(_find_multi_component_keys(shingles, "shingle")),
        ["shingle"],
        "left_semi",
    )
    return shared_shingles.groupBy("node", "n_bytes").agg(
        (1 / F.sum("share") - 1).alias("surplus")
    )


def _find_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one component."""
    return (
        df.groupBy(key)
        .agg(expr("min(component) < max(component) AS spans"))
        .where("spans")
        .select(key)
    )


def _merge_buckets_by_center(members: DataFrame) -> DataFrame:
    """Merge buckets that share a center, unless doing so would increase the number of pairs to compare.

    Similar texts collide in many bands; after merging, each pair is compared once. Buckets are
    never split, so no candidate pair is lost.
    """
    sizes = members.groupBy("bucket").agg(count("*").alias("n_members"))
    with_centers = stage(
        _with_bucket_center(lookup(members, sizes, ["bucket"], "inner"))
    )
    unmerged_counts = (
        _count_cross_component_pairs(with_centers, "centre", "bucket")
        .groupBy("centre")
        .agg(F.sum("n_pairs").alias("n_apart"))
    )
    merged_counts = _count_cross_component_pairs(
        with_centers.select("centre", "node", "component").distinct(), "centre"
    )
    merged_buckets = (
        merged_counts.join(unmerged_counts, "centre")
        .where("n_pairs <= n_apart")
        .selectExpr("centre", "xxhash64(centre) AS pool")
    )
    reassigned = lookup(with_centers, merged_buckets, ["centre"]).withColumn(
        "bucket", coalesce("pool", "bucket")
    )
    return stage(reassigned.select(*members.columns).distinct())


def _count_cross_component_pairs(members: DataFrame, *keys: str) -> DataFrame:
    """Count the pairs of members in each group that belong to different components."""
    component_sizes = members.groupBy(*keys, "component").agg(
        count("*").cast("double").alias("n")
    )
    return component_sizes.groupBy(*keys).agg(
        expr("(sum(n) * sum(n) - sum(n * n)) / 2 AS n_pairs")
    )


def _find_edges_in_tiles(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Find edges between components by comparing tiles that cover every cross-component pair in a bucket.

    A bucket's largest component, its core, does not need comparing with itself. Non-core members are hashed
    into the first blocks and core members into the last. Each non-core block is paired with every later block.
    """

    def block_count_sql(n_texts: str, n_bytes: str) -> str:
        return f"ceil(greatest(({n_texts}) / {config.block_texts}, ({n_bytes}) / {config.block_bytes}))"

    component_sizes = members.groupBy("bucket", "component").agg(
        count("*").alias("n_texts"), F.sum("n_bytes").alias("n_bytes")
    )
    layouts = (
        component_sizes.groupBy("bucket")
        .agg(
            F.max(struct("n_texts", "component", "n_bytes")).alias("core"),
            F.sum("n_texts").alias("n_texts"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .where("n_texts > core.n_texts")
        .selectExpr(
            "bucket",
            "core.component AS core",
            f"{block_count_sql('core.n_texts', 'core.n_bytes')} AS n_core",
            f"{block_count_sql('n_texts - core.n_texts', 'n_bytes - core.n_bytes')} AS n_outer",
        )
    )
    in_core = col("component") == col("core")
    node_hash = xxhash64("node")
    block = when(in_core, col("n_outer") + pmod(node_hash, "n_core")).otherwise(
        pmod(node_hash, "n_outer")
    )
    n_partners = when(in_core, col("n_outer")).otherwise(col("n_outer") + col("n_core"))
    tile_assignments = (
        lookup(lookup(members, layouts, ["bucket"], "inner"), texts, ["node"], "inner")
        .select(
            "*",
            block.alias("block"),
            explode(sequence(lit(0), n_partners - 1)).alias("partner"),
        )
        .where("block != partner")
        .selectExpr(
            "bucket",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "component",
            "text",
        )
    )
    tiles = tile_assignments.groupBy("bucket", "low", "high")
    return tiles.applyInArrow(
        lambda tile: _find_spanning_edges(tile, config), "one long, other long"
    )


def _find_spanning_edges(tile: pa.Table, config: NearDuplicateConfig) -> pa.Table:
    """Return the edges of a spanning forest over the tile's components, connecting those with similar texts."""
    bags = build_shingle_bags(tile["text"].combine_chunks(), config.shingle_words)
    components = tile["component"].to_numpy()
    containment = _compute_containment(bags, components)
    product = containment * containment.T
    # Apply the surplus bound per pair, rearranged to avoid division. The margin allows for float32 rounding.
    is_candidate = (product > 0) & (
        product >= (config.threshold - 1e-3) * (containment + containment.T - product)
    )
    labels, edges = components.copy(), []
    for i in range(len(labels)):
        for j in np.flatnonzero(is_candidate[i, :i] & (labels[:i] != labels[i])):
            if labels[i] != labels[j] and _meets_threshold(bags, i, j, config):
                edges.append((components[i], components[j]))
                labels[labels == labels[i]] = labels[j]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])


def _compute_containment(bags: ShingleBags, components: np.ndarray) -> np.ndarray:
    """Return, for texts i and j in different components, the fraction of i's weight on shingles that also occur in j."""
    sort_order = np.argsort(bags.shingles)
    shingles = bags.shingles[sort_order]
    text_indices = bags.owners[sort_order]
    weights = bags.weights[sort_order]
    shared_shingles = np.unique(
        shingles[1:][
            (shingles[1:] == shingles[:-1]) & (np.diff(components[text_indices]) != 0)
        ]
    )
    is_shared = np.isin(shingles, shared_shingles)
    columns = np.searchsorted(shared_shingles, shingles[is_shared])
    text_indices = text_indices[is_shared]
    weights = weights[is_shared]
    overlap = np.zeros((len(components), len(components)), np.float32)
    for start in range(0, len(shared_shingles), _SHINGLES_PER_MATMUL):
        width = min(_SHINGLES_PER_MATMUL, len(shared_shingles) - start)
        entries = slice(*np.searchsorted(columns, [start, start + width]))
        block = np.zeros((len(components), width), np.float32)
        block[text_indices[entries], columns[entries] - start] = weights[entries]
        overlap += block @ np.sign(block).T
    return overlap / np.bincount(bags.owners, bags.weights)[:, None]
