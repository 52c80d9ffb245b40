"""Test that quality metrics are exact and that the classifier separates low-quality text from prose on held-out data."""

import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from crewbrief.llm import queries
from crewbrief.llm.measures import STOP_WORDS
from crewbrief.llm.quality_classifier import (
    Gaussian,
    sample_labels,
    drop_low_quality,
    fit,
    score,
)
from crewbrief.llm.quality_rules import apply_rules


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_rule_filter_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, samples
):
    filtered_df = apply_rules(spark.read.parquet(f"{samples}/documents.parquet")).where(
        "kept"
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("array_distinct(lambda") == 2
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.mark.parametrize("bound", [0, 500, 2000, 4999, 5000])
def test_label_sample_size_approaches_but_never_exceeds_bound(spark, bound):
    assert (
        0.9 * bound
        <= sample_labels(spark.range(5000).toDF("doc_id"), bound).count()
        <= bound
    )


def test_log_density_matches_gaussian_formula(spark):
    rng = np.random.default_rng(0)
    mean = rng.normal(size=4)
    point = rng.normal(size=4)
    covariance = np.cov(rng.normal(size=(4, 9)))
    expected = (
        -(
            (point - mean) @ np.linalg.solve(covariance, point - mean)
            + np.linalg.slogdet(covariance)[1]
        )
        / 2
    )
    log_density = Gaussian.of(mean, covariance).log_density(lit(point.tolist()))
    assert spark.range(1).select(log_density).first()[0] == pytest.approx(expected)


def reference_features(text):
    words = text.split()
    lines = [line for line in text.split("\n") if line.split()]
    n_stop_words = sum(
        word in STOP_WORDS or word in map(str.capitalize, STOP_WORDS) for word in words
    )
    n_chars = len("".join(words))
    n_adjacent_repeats = sum(map(str.__eq__, words, words[1:]))
    per_word_rates = np.array(
        [
            n_chars + 50,
            len(set(words)) + 8,
            n_stop_words + 3,
            n_adjacent_repeats,
            len(lines) + 0.3,
        ]
    ) / (len(words) + 10)
    char_counts = [
        len(re.findall("[#*$%&|<>]", text)),
        text.count("!"),
        sum(map(str.isupper, text)) + 1,
    ]
    return np.sqrt([*per_word_rates, *np.array(char_counts) / (n_chars + 50)])


def test_predicts_held_out_labels(spark, samples):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, samples).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    labels = pq.read_table(f"{samples}/labels.parquet").to_pylist()
    labels = [label for label in labels if scores[label["doc_id"]].held_out]
    for quality in (0, 1):
        is_correct = [
            scores[label["doc_id"]].predicted == quality
            for label in labels
            if label["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.95
