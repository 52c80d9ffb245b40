"""Entry points that run each corpus operator on a directory of tables: ``query(spark, data_dir)``.

The results are reports with one row per document. Long outputs, such as token ids, are reduced to
digests so that results can be compared across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    posexplode,
    sha2,
    try_add,
    try_multiply,
    zip_with,
)

from crewbrief.llm import bpe, ppm, quality_classifier, unigram, whitening
from crewbrief.llm.columns import sanitized_text
from crewbrief.llm.decontamination import compute_contamination
from crewbrief.llm.likelihood import score_texts
from crewbrief.llm.near_duplicates import cluster_near_duplicates
from crewbrief.llm.pieces import get_tokenizer_path
from crewbrief.llm.pii import find_pii
from crewbrief.llm.pii_patterns import PATTERN_KINDS
from crewbrief.llm.positional_index import build_index
from crewbrief.llm.quality_rules import REPEATED_PASSAGES, TOO_SHORT, apply_rules
from crewbrief.llm.secret_scan import BASE_RULES, find_secrets
from crewbrief.llm.sharding import assign_shards
from crewbrief.llm.spans import count_spans_of_kind, listed
from crewbrief.llm.tables import read_documents, read_table
from crewbrief.llm.token_counts import TokenCounter, count_tokens
from crewbrief.session import run_in_parallel

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
# Embeddings are quantised to integers so that sums are exact. These are the scale (steps per unit) and zero point.
GRID_STEPS, GRID_ZERO = 64, 1_000_000


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.round_trip(
        read_documents(spark, data_dir), ranks, packed=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a model's context ``limit``."""
    counter = TokenCounter.from_file(
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), counter).select(
        "doc_id",
        octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and rule results. ``base_failed`` flags too-short or repetitive texts."""
    base_failed = arrays_overlap(
        "failed_rules", lit([TOO_SHORT.name, REPEATED_PASSAGES.name])
    )
    return apply_rules(read_documents(spark, data_dir).select("doc_id", "text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the validated spans, plus a list of all spans."""
    detections = find_pii(read_documents(spark, data_dir))
    return _build_span_report(
        detections,
        col("pii"),
        F.filter("pii", lambda span: span["validated"]),
        PATTERN_KINDS,
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the spans matched by base rules, plus a list of all spans."""
    detections = find_secrets(read_documents(spark, data_dir))
    kinds = tuple(rule.kind for rule in BASE_RULES)
    return _build_span_report(
        detections,
        col("secrets"),
        F.filter("secrets", lambda span: span["kind"].isin(*kinds)),
        kinds,
    )


def _build_span_report(
    detections: DataFrame,
    spans: Column,
    base_spans: Column,
    base_kinds: tuple[str, ...],
) -> DataFrame:
    return detections.select(
        "doc_id",
        *(
            count_spans_of_kind(base_spans, kind).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(listed(base_spans), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, using five-word shingles and a similarity of at least 0.8."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts where they fit.

    ``grown_shard`` is null because assignments depend on the whole corpus, so adding a shard requires a full reshard.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), n_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, which items match, and whether it is contaminated."""
    index = build_index(read_documents(spark, data_dir))
    return compute_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` third."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = quality_classifier.score(
        docs, quality_classifier.fit(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", quality_classifier.held_out().alias("held_out"), "score", "predicted"
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~quality_classifier.held_out())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model (``score``) and a unigram model (``base_score``).

    Both models use lower-cased words plus an end-of-text marker, and are trained on all documents except
    the ``held_out`` tenth. ``n_known`` is how many of the ``n_tokens`` occur among the ``train_tokens``.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    train_docs = docs.where(~is_held_out)
    unigram_model, ppm_model = run_in_parallel(
        spark,
        [
            lambda: unigram.train(train_docs),
            lambda: ppm.train(train_docs, normalise=True),
        ],
    )
    return score_texts(docs, {"words": unigram_model, "trie": ppm_model}).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("words.n_events").alias("n_tokens"),
        "words.n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        col("words.log10_p").alias("base_score"),
        col("trie.log10_p").alias("score"),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 32
) -> DataFrame:
    """Return one row per finite embedding and top ``component``, with its ``whitened`` value and ``explained`` variance.

    ``deviation`` is the vector's squared distance from the mean of all ``n`` vectors, times n squared. It is
    exact, or null on 64-bit overflow. ``identity_error`` is computed from the whitened output itself.
    """
    quantised = expr(
        f"transform(embedding, entry -> floor({GRID_STEPS} * double(entry)) + {GRID_ZERO}) AS x"
    )
    vectors = read_table(spark, data_dir, "embeddings").where(
        whitening.is_finite(col("embedding"))
    )
    vectors = vectors.select("vec_id", quantised)
    model = whitening.fit(vectors, n_components, "x")
    whitened = whitening.whiten(vectors, model, "x")

    n = lit(model.moments.n).cast("long")
    sums = lit(model.moments.total.tolist()).cast("array<bigint>")
    scaled_diffs = zip_with("x", sums, lambda value, total: n * value - total)
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, d: try_add(acc, try_multiply(d, d)),
    )
    exploded = whitened.withColumn("deviation", deviation).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    return exploded.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
    )
