"""Prepare documents for LLM training: quality filter, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is materialized to shared storage before the next stage starts, so losing an executor never
recomputes more than part of one stage. Every stage accepts an empty table and treats null text as
empty. Columns outside the ``documents`` schema are passed through unchanged to the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from crewbrief.llm import bpe, quality_classifier
from crewbrief.llm.columns import sanitized_text
from crewbrief.llm.decontamination import drop_contaminated
from crewbrief.llm.near_duplicates import drop_near_duplicates
from crewbrief.llm.pieces import get_tokenizer_path
from crewbrief.llm.queries import RANK_FILE, read_training_labels
from crewbrief.llm.secret_scan import redact_secrets
from crewbrief.llm.tables import read_documents, read_table
from crewbrief.session import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Nothing is dropped if there are no labels. Long texts are scored without truncation. A score of
    exactly 0.5 passes, and duplicate rows get the same result.
    """
    return quality_classifier.drop_low_quality(
        docs, quality_classifier.fit(docs, read_training_labels(spark, sf_dir))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per cluster of exact and near duplicates.

    Long texts are shingled without truncation. Ties on id are broken by content.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items.

    Long texts are searched without truncation, so they need more matches to be dropped. Duplicate
    rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No rows are dropped.

    Long texts are scanned without truncation. If matches start at the same offset, the first rule's
    placeholder is used.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents into ``doc_id``, ``token_ids``, ``n_tokens`` and the round-trip check ``restores_text``.

    No rows are dropped. Long texts are encoded without truncation, and merges of equal rank are
    applied left to right.
    """
    return bpe.round_trip(docs, bpe.read_ranks(get_tokenizer_path(RANK_FILE))).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitized_text().cast("binary")).alias("restores_text"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
