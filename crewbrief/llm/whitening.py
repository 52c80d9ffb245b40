"""PCA whitening: rotate embeddings to decorrelate their components, then scale each component to unit variance.

Each task computes partial sums over its own vectors, and Spark aggregates them element-wise. Only the covariance
matrix, whose size depends on the dimension alone, is decomposed on the driver. Vectors are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    size,
    struct,
    when,
)

from crewbrief.llm.batches import counts_to_offsets
from crewbrief.llm.eigen import compute_eigenpairs

# A variance below this fraction of the largest is rounding noise, and its direction can't be whitened.
_VARIANCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """The count, sum and population covariance (divided by ``n``) of a set of vectors."""

    n: int
    total: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.total / self.n


@dataclass(frozen=True)
class Whitening:
    """A fitted model. The columns of ``components`` are the covariance's unit eigenvectors, by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and every element is a finite number."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, centring before multiplying so that a large mean costs no precision.

    A vector is valid if it is finite, non-empty, and has the most common length among such vectors.
    Ties go to the greater length. Duplicate rows are each counted.
    """
    finite_vectors = df.select(col(column).cast("array<double>").alias("vector")).where(
        is_finite(col("vector"))
    )
    length_counts = (
        finite_vectors.groupBy(size("vector").alias("length"))
        .count()
        .where("length > 0")
    )
    n, dimension = length_counts.agg(F.max(struct("count", "length"))).first()[0] or (
        0,
        0,
    )
    if not n:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    vectors = finite_vectors.where(size("vector") == dimension)
    total = _sum_over_blocks(vectors, dimension, lambda block: block.sum(axis=0))

    def compute_scatter_matrix(block: np.ndarray) -> np.ndarray:
        centred = block - total / n
        return centred.T @ centred

    return Moments(
        n,
        total,
        _sum_over_blocks(vectors, dimension, compute_scatter_matrix).reshape(
            dimension, dimension
        )
        / n,
    )


def fit(
    df: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> Whitening:
    """Fit the top ``n_components`` principal components (default: all) on the valid vectors (see :func:`moments`).

    Zero-variance directions are dropped, so empty input, a single vector or identical vectors give
    no components. Components of equal variance form an arbitrary orthonormal basis.
    """
    stats = moments(df, column)
    if not stats.n:
        return Whitening(stats, np.zeros(0), np.zeros((0, 0)))
    variances, components = compute_eigenpairs(stats.covariance)
    rank = np.count_nonzero(
        variances
        > max(
            _VARIANCE_TOLERANCE * variances[0],
            (_VARIANCE_TOLERANCE * np.linalg.norm(stats.mean)) ** 2,
        )
    )
    return Whitening(
        stats, variances[:rank][:n_components], components[:, :rank][:, :n_components]
    )


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component, in units of standard deviation.

    The result is null if the vector is null, non-finite or doesn't match the model's dimension. All rows are
    preserved, including duplicates. An existing ``whitened`` column is overwritten; other columns pass through.
    """
    mean = model.moments.mean
    projection = model.components / np.sqrt(model.variances)
    dimension, n_components = projection.shape

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            values = (_to_matrix(vectors.drop_null(), dimension) - mean) @ projection
            offsets = counts_to_offsets(
                vectors.is_valid().to_numpy(zero_copy_only=False) * n_components
            )
            yield pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), values.ravel(), mask=vectors.is_null()
            )

    vector = col(column).cast("array<double>")
    valid_vector = when(
        is_finite(vector) & (size(vector) == dimension) & lit(dimension > 0), vector
    )
    # Mark the UDF as nondeterministic so that Spark doesn't evaluate it again for a filter on its result.
    return df.withColumn(
        "whitened",
        arrow_udf(project, "array<double>").asNondeterministic()(valid_vector),
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the max absolute difference between the covariance of ``whitened`` and the identity, or 0 with no vectors."""
    covariance = moments(whitened, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def _sum_over_blocks(
    vectors: DataFrame, dimension: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``block_fn`` over all blocks. Each task emits one partial sum, whatever its row count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = block_fn(np.zeros((0, dimension)))
        for batch in batches:
            total += block_fn(_to_matrix(batch["vector"], dimension))
        yield pa.record_batch({"entry": np.arange(total.size), "part": total.ravel()})

    partial_sums = vectors.mapInArrow(sum_partition, "entry bigint, part double")
    return (
        partial_sums.groupBy("entry")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("entry")["sum"]
        .to_numpy()
    )
