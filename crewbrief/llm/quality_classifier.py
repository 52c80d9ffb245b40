"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text metrics. Spark aggregates the per-class moments,
the covariances are shrunk and factorised once on the driver, and scoring runs entirely in the JVM.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    crc32,
    exp,
    expr,
    lit,
    pmod,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from crewbrief.llm.columns import let
from crewbrief.llm.joins import join_with_auto_broadcast
from crewbrief.llm.measures import with_text_metrics
from crewbrief.session import stage

# Each feature is (numerator metric, denominator metric, typical rate in prose).
_RATE_FEATURES = (
    ("word_chars", "n_words", 5.0),
    ("n_distinct_words", "n_words", 0.8),
    ("n_stop_words", "n_words", 0.3),
    ("n_echoed_words", "n_words", 0.0),
    ("n_lines", "n_words", 0.03),
    ("n_symbols", "word_chars", 0.0),
    ("n_exclamations", "word_chars", 0.0),
    ("n_capitals", "word_chars", 0.02),
)
_REQUIRED_METRICS = [
    name
    for numerator, denominator, _ in _RATE_FEATURES
    for name in (numerator, denominator)
]
# Additive smoothing pulls each rate towards typical prose, so that very short texts don't become outliers.
_SMOOTHING_PSEUDOCOUNTS = {"n_words": 10, "word_chars": 50}
# Added to each variance to keep the covariance positive definite when a feature is constant.
_VARIANCE_FLOOR = 1e-6
_SAMPLING_HASH_RANGE = 1 << 62


def _build_features() -> list[Column]:
    """Return the square roots of the smoothed rates, which are much closer to normally distributed than raw counts."""
    return [
        sqrt(
            (col(numerator) + prior_rate * _SMOOTHING_PSEUDOCOUNTS[denominator])
            / (col(denominator) + _SMOOTHING_PSEUDOCOUNTS[denominator])
        )
        for numerator, denominator, prior_rate in _RATE_FEATURES
    ]


@dataclass(frozen=True)
class Gaussian:
    """The feature distribution of one class. ``whitening`` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: Column) -> Column:
        """Return the log density, up to an additive constant shared by all classes."""

        def array_sum(values: Column) -> Column:
            return aggregate(values, lit(0.0), lambda acc, x: acc + x)

        def squared_mahalanobis(centred: Column) -> Column:
            rows = lit(self.whitening.tolist())
            return array_sum(
                transform(
                    rows,
                    lambda row: array_sum(zip_with(row, centred, lambda a, b: a * b))
                    ** 2,
                )
            )

        centred = zip_with(
            features, lit(self.mean.tolist()), lambda value, mean: value - mean
        )
        return (
            float(np.log(np.diag(self.whitening)).sum())
            - let(centred, squared_mahalanobis) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of good quality, and the (bad, good) class distributions if both had training examples."""

    prior: float
    classes: tuple[Gaussian, Gaussian] | None

    def log_odds(self, features: Column) -> Column:
        if self.classes is None:
            return lit(self.prior)
        bad, good = self.classes
        return self.prior + good.log_density(features) - bad.log_density(features)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.1,
    max_labels: int = 1_000_000,
) -> QualityModel:
    """Fit the classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, and then towards its
    own diagonal by ``shrinkage``. Labels are downsampled by id hash to at most ``max_labels``. Null ids
    and other label values are ignored, duplicate labels count once, and conflicting labels count for
    both classes. If either class has no examples, every text is scored with the smoothed fraction of
    good examples, which is 0.5 when there are no labels.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    valid_labels = stage(
        valid_labels.select(
            col("doc_id").cast("long"), col("quality").cast("int")
        ).distinct()
    )
    sampled_labels = sample_labels(valid_labels, max_labels)
    examples = join_with_auto_broadcast(
        docs.select(col("doc_id").cast("long"), "text"),
        sampled_labels,
        ["doc_id"],
        "inner",
    )
    moments = _compute_class_moments(with_text_metrics(examples, _REQUIRED_METRICS))

    counts = moments[:, 0, 0]
    prior = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        return QualityModel(prior, None)
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    blended = (1 - pooling) * covariances + pooling * np.average(
        covariances, axis=0, weights=counts
    )
    shrunk = [
        (1 - shrinkage) * cov + np.diag(shrinkage * np.diag(cov) + _VARIANCE_FLOOR)
        for cov in blended
    ]
    return QualityModel(prior, tuple(map(Gaussian.of, means, shrunk)))


def sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Return all ``labels`` if they fit in ``max_labels``, or else roughly that many with the lowest id hashes.

    The limit is never exceeded, because a single label over the broadcast threshold would shuffle the corpus.
    """
    id_hash = pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
    threshold = _SAMPLING_HASH_RANGE
    sampled = labels
    while threshold > 0 and (n_sampled := sampled.count()) > max_labels:
        threshold = threshold * max_labels // n_sampled
        sampled = labels.where(id_hash < threshold)
    return sampled


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of (1, features) per class, giving the count, feature sums and sums of products."""
    features = _build_features()
    size = len(features) + 1
    index_pairs = list(zip(*(indices.tolist() for indices in np.triu_indices(size))))
    vectors = examples.select("quality", array(lit(1.0), *features).alias("x"))
    moments = np.zeros((2, size, size))
    products = [expr(f"sum(x[{i}] * x[{j}])") for i, j in index_pairs]
    for quality, *sums in vectors.groupBy("quality").agg(*products).collect():
        for (i, j), value in zip(index_pairs, sums):
            moments[quality, i, j] = moments[quality, j, i] = value
    return moments


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``, which is 1 when ``score`` is at least 0.5.

    Each text is scored as a whole; null and empty texts are scored normally, with all counts 0.
    Time and memory scale with text length. All rows are preserved, including duplicates, and empty
    input gives empty output. Other columns pass through unless an output column has the same name.
    """
    with_metrics = with_text_metrics(
        docs.select(struct("*").alias("row"), "text"), _REQUIRED_METRICS
    )
    probability = 1 / (1 + exp(-let(array(*_build_features()), model.log_odds)))
    scored = with_metrics.select(
        col("row").withField("score", probability).alias("row")
    ).select("row.*")
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`score` predicts to be good, with the input columns unchanged."""
    return (
        score(docs.select(struct("*").alias("doc"), "text"), model)
        .where("predicted = 1")
        .select("doc.*")
    )


def held_out() -> Column:
    """Return a predicate for the third of all ids whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1
