"""Test that refined eigenvectors reach double precision and that whitening matches a NumPy reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewbrief.llm import eigen, whitening
from crewbrief.llm.queries import whitened_embeddings

SPECTRA = {
    "well apart": np.linspace(1, 100, 64),
    "clusters that float32 can't split": np.r_[
        1 + 1e-10 * np.arange(20), 2 + 1e-7 * np.arange(20), np.arange(3, 27)
    ],
    "clusters within a cluster": (
        1 + 1e-5 * np.arange(8)[:, None] + 1e-12 * np.arange(8)
    ).ravel(),
    "equal": np.r_[np.full(30, 3.0), np.zeros(30), 1, 2],
    "graded": np.logspace(0, -14, 64),
    "beyond the range of float32": 1e60 * np.arange(1, 9),
    "all zero": np.zeros(4),
    "single": np.array([3.0]),
}


def make_matrix_with_spectrum(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def embeddings(spark, vectors, **extra_columns):
    columns = {name: [value] * len(vectors) for name, value in extra_columns.items()}
    embedding_array = pa.array(
        [None if vector is None else list(vector) for vector in vectors],
        pa.list_(pa.float64()),
    )
    return spark.createDataFrame(
        pa.table(
            {"vec_id": np.arange(len(vectors)), "embedding": embedding_array, **columns}
        )
    )


def reference_whitening(vectors, n_components):
    centered = vectors - vectors.mean(axis=0)
    variances, components = np.linalg.eigh(centered.T @ centered / len(vectors))
    top_indices = np.argsort(-variances)[:n_components]
    return (
        centered @ components[:, top_indices] / np.sqrt(variances[top_indices]),
        variances[top_indices] / variances.sum(),
    )


def assert_allclose_up_to_sign(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-8
    )


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(spectrum):
    matrix, _ = make_matrix_with_spectrum(spectrum)
    eigenvalues, eigenvectors = eigen.compute_eigenpairs(matrix)
    tolerance = 2e-14 * spectrum.max()
    np.testing.assert_allclose(
        eigenvalues, np.sort(spectrum)[::-1], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(spectrum)), rtol=0, atol=2e-14
    )


def test_subspace_solve_separates_eigenvectors_unresolved_in_single_precision():
    matrix, basis = make_matrix_with_spectrum(
        np.r_[9, 5, 1 + 1e-9 * np.arange(6)[::-1]]
    )
    assert (
        np.abs(basis.T @ eigen.single_precision_eigenvectors(matrix)).max(axis=0).min()
        < 0.95
    )
    np.testing.assert_allclose(
        np.abs(basis.T @ eigen.compute_eigenpairs(matrix)[1]), np.eye(8), atol=1e-5
    )


def test_report_matches_reference_and_excludes_invalid_rows(spark, samples, tmp_path):
    sample = pq.read_table(f"{samples}/embeddings.parquet")["embedding"].to_pylist()
    sample += sample[:1] * 200
    invalid_vectors = [
        None,
        *(
            [value, *sample[0][1:]]
            for value in (None, float("nan"), float("inf"), -float("inf"))
        ),
    ]
    embedding_array = pa.array(sample + invalid_vectors, pa.list_(pa.float32()))
    table = pa.table(
        {
            "vec_id": np.arange(len(embedding_array)),
            "embedding": embedding_array,
            "x": embedding_array,
            "n": embedding_array,
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    report_df = whitened_embeddings(spark, str(tmp_path))
    assert [
        dtype for _, dtype in report_df.dtypes
    ] == "bigint int bigint bigint double double double".split()
    report_table = report_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    result = {
        name: report_table[name].to_numpy().reshape(len(sample), 32)
        for name in report_table.column_names
    }

    quantized = np.floor(64 * np.array(sample)).astype(np.int64) + 1_000_000
    whitened, explained = reference_whitening(quantized, 32)
    assert (result["component"] == np.arange(1, 33)).all() and (
        result["n"] == len(quantized)
    ).all()
    assert (
        result["deviation"].T
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert_allclose_up_to_sign(result["whitened"], whitened)
    np.testing.assert_allclose(result["explained"][7], explained, rtol=1e-12)
    assert 0 < result["identity_error"].min() == result["identity_error"].max() < 1e-12


def test_invalid_vectors_yield_null_without_affecting_other_rows(spark):
    vectors = (
        np.random.default_rng(2).normal(size=(300, 5)) * [1, 10, 100, 0.1, 3] + 1e5
    )
    invalid_vectors = [None, [], [1.0, 2.0], [None, 1, 1, 1, 1], [float("nan")] * 5]
    df = embeddings(
        spark,
        [*vectors, *invalid_vectors],
        whitened="the caller's own",
        vector=1,
        length=2,
    ).repartition(7)
    result = whitening.whiten(df, whitening.fit(df)).orderBy("vec_id").collect()
    assert_allclose_up_to_sign(
        np.array([row.whitened for row in result[:300]]),
        reference_whitening(vectors, 5)[0],
    )
    assert [(row.whitened, row.vector, row.length) for row in result[300:]] == [
        (None, 1, 2)
    ] * len(invalid_vectors)


def test_whitens_tied_variances_and_drops_zero_variance_components(spark):
    axis_points = np.c_[np.r_[np.eye(4), -np.eye(4)], np.full(8, 0.1)]
    df = embeddings(spark, np.c_[axis_points, axis_points[:, 0]])
    model = whitening.fit(df, n_components=32)
    assert model.explained == pytest.approx([0.4, 0.2, 0.2, 0.2])
    assert whitening.identity_error(whitening.whiten(df, model)) < 1e-14


@pytest.mark.parametrize(
    "vectors", [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 7], ids=len
)
def test_zero_variance_input_has_no_components(spark, vectors, tmp_path):
    df = embeddings(spark, vectors)
    whitened_rows = whitening.whiten(df, whitening.fit(df)).collect()
    assert [row.whitened for row in whitened_rows] == [
        vector and [] for vector in vectors
    ]
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
