"""Compare the eigensolver with LAPACK, and whitening with a NumPy reference on collected vectors."""

import math

import numpy as np
import pytest

from lanewise.llm import queries
from lanewise.llm.eigen import leading_eigenpairs, tridiagonalise
from lanewise.llm.whitening import Whitening
from tests.llm.folders import read_sample_table, write_corpus
from tests.support import data_folder, make_frame, collect_sorted_rows

RNG = np.random.default_rng(5)
INVALID_VECTORS = [None, [1.0, None, 2.0], [math.nan, 0.0, 0.0], [0.0, -math.inf, 0.0]]


def make_matrix_with_spectrum(eigenvalues):
    basis, _ = np.linalg.qr(RNG.normal(size=(len(eigenvalues), len(eigenvalues))))
    return basis * eigenvalues @ basis.T


WILKINSON = np.diag(np.abs(np.arange(-10.0, 11))) + np.eye(21, k=1) + np.eye(21, k=-1)
MATRICES = {
    "random": make_matrix_with_spectrum(RNG.normal(size=200)),
    "tied": make_matrix_with_spectrum([3.0] * 6 + [1.0] * 20),
    "nearly tied": make_matrix_with_spectrum(1 + 1e-13 * np.arange(30)),
    "graded": make_matrix_with_spectrum(10.0 ** -np.arange(20)),
    "rank one": np.ones((9, 9)),
    "identity": np.eye(7),
    "diagonal": np.diag([2.0, 5, 0, 5, 1]),
    "close pairs": WILKINSON,
    "equal blocks": np.kron(np.eye(3), WILKINSON),
    "huge": 1e200 * make_matrix_with_spectrum([4.0, 3, 2]),
    "tiny": 1e-200 * make_matrix_with_spectrum([4.0, 3]),
    "single": np.array([[2.5]]),
    "zero": np.zeros((3, 3)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_leading_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    expected = np.linalg.eigvalsh(MATRICES[name])[::-1]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 12)
    tolerance = 2e-13 * np.abs(expected).max()
    np.testing.assert_allclose(eigenvalues, expected[:12], rtol=0, atol=tolerance)
    np.testing.assert_allclose(
        eigenvectors @ matrix,
        eigenvalues[:, None] * eigenvectors,
        rtol=0,
        atol=tolerance,
    )
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), atol=1e-12
    )


def test_sturm_count_matches_number_of_eigenvalues_below_shift():
    shifts = np.linspace(-4, 4, 81)
    eigenvalues = np.linalg.eigvalsh(MATRICES["random"])
    assert (
        tridiagonalise(MATRICES["random"])[0].count_below(shifts).tolist()
        == eigenvalues.searchsorted(shifts).tolist()
    )


def test_whitening_gives_identity_covariance_despite_large_mean(spark):
    vectors = 1e9 + RNG.normal(size=(3000, 6)) @ RNG.normal(size=(6, 6))
    rows = [
        (n, vector, "theirs", "theirs")
        for n, vector in enumerate([*vectors.tolist(), *INVALID_VECTORS])
    ]
    df = make_frame(
        spark,
        "place int, embedding array<double>, vector string, whitened string",
        rows,
    ).repartition(5)
    result_df = Whitening.fit(df, n_components=99).apply(df)
    whitened = [row[1] for row in collect_sorted_rows(result_df, "place", "whitened")]
    assert result_df.columns == df.columns and whitened[3000:] == [None] * len(
        INVALID_VECTORS
    )
    np.testing.assert_allclose(
        np.cov(np.transpose(whitened[:3000]), bias=True), np.eye(6), atol=1e-8
    )


def assert_matches_reference_whitening(result_df, rows, n_components):
    n_dims = max(len(vector) for _, vector in rows)
    points = [
        [math.floor(256 * entry) for entry in vector] + [0] * (n_dims - len(vector))
        for _, vector in rows
    ]
    unique_points = np.unique(points, axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(unique_points.T, bias=True))
    )
    expected = (
        (points - unique_points.mean(axis=0))
        @ eigenvectors[:, :n_components]
        / np.sqrt(eigenvalues[:n_components])
    )
    result_pdf = result_df.orderBy("component", "vec_id").toPandas()
    by_component = {
        name: column.to_numpy().reshape(n_components, -1)
        for name, column in result_pdf.items()
    }
    assert (by_component["vec_id"] == [vec_id for vec_id, _ in rows]).all() and set(
        result_pdf.n
    ) == {len(unique_points)}
    assert by_component["component"][:, 0].tolist() == list(range(1, n_components + 1))
    scaled_deviations = len(unique_points) * np.array(points) - unique_points.sum(
        axis=0
    )
    assert (by_component["deviation"] == np.square(scaled_deviations).sum(axis=1)).all()
    whitened = by_component["whitened"].T
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        by_component["explained"][:, 0], eigenvalues[:n_components] / eigenvalues.sum()
    )
    assert (
        result_pdf.identity_error.nunique() == 1
        and result_pdf.identity_error[0] < 1e-12
    )


def test_whitened_sample_embeddings_match_reference(spark):
    rows = sorted(
        (vec_id, vector.tolist())
        for vec_id, vector in read_sample_table("embeddings").embedding.items()
    )
    assert_matches_reference_whitening(
        queries.whitened_embeddings(spark, data_folder("sf0.01")), rows, 4
    )


def test_fit_deduplicates_vectors_and_drops_zero_variance_components(spark, tmp_path):
    vectors = [[0.5, -1.0, 0.0], [0.25, 2.0], [], *[[1.0, 1.0, 0.001]] * 40]
    rows = [(0, vectors[0]), *enumerate(vectors)]
    input_dir = write_corpus(
        tmp_path, embeddings=[*rows, *enumerate(INVALID_VECTORS, start=100)]
    )
    assert_matches_reference_whitening(
        queries.whitened_embeddings(spark, input_dir), rows, 2
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    input_dir = write_corpus(tmp_path, embeddings=[(None, [1e12]), (2, [-1e12])])
    assert collect_sorted_rows(
        queries.whitened_embeddings(spark, input_dir), "vec_id", "deviation"
    ) == [(None, None), (2, None)]


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[]], [[0.1, 0.7]] * 3])
def test_returns_no_components_without_variance(spark, tmp_path, vectors):
    rows = list(enumerate(vectors))
    assert queries.whitened_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    ).isEmpty()
    assert not len(
        Whitening.fit(
            make_frame(spark, "n int, embedding array<double>", rows)
        ).variances
    )
