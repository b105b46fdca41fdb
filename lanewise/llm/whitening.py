"""PCA whitening: project embeddings onto the leading principal components and scale to unit variance.

The mean and centred covariance are computed in two passes to avoid losing precision when the mean
is large. Only the covariance matrix, whose size depends on the dimensionality, is collected and
decomposed. The components are then broadcast, so vectors are projected without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.arrays import all_finite
from lanewise.llm.eigen import leading_eigenpairs
from lanewise.llm.matrices import sum_matrices
from lanewise.runtime import broadcast_with_code

# Variance below this fraction of the total is rounding error, which whitening must not amplify.
_MIN_VARIANCE_RATIO = 1e-14


def finite_vector_or_null(vector_col: str) -> Column:
    """Cast the vector to doubles, returning null if it is null or contains a null, NaN or infinite element."""
    doubles = F.col(vector_col).cast("array<double>")
    return F.when(all_finite(doubles), doubles)


def _as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


class Moments(NamedTuple):
    """The ``count``, ``mean`` and population ``covariance`` of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, vector_col: str) -> Moments:
        """Compute the moments of the vectors accepted by ``finite_vector_or_null``, zero-padded to the longest."""
        vectors = df.select(finite_vector_or_null(vector_col).alias("vector")).dropna()
        # Prepend a 1 to count the vectors in the same scan.
        exploded = vectors.selectExpr(
            "posexplode(array_prepend(vector, 1D)) AS (place, entry)"
        )
        count, *sums = [
            total
            for _, total in sorted(exploded.groupBy("place").sum("entry").collect())
        ] or [0]
        mean = np.array(sums) / max(count, 1)

        def compute_scatter_matrix(batch: pa.RecordBatch) -> np.ndarray:
            centred = _as_matrix(batch["vector"], len(mean)) - mean
            return centred.T @ centred

        return cls(
            int(count),
            mean,
            sum_matrices(vectors, compute_scatter_matrix, (len(mean), len(mean)))
            / max(count, 1),
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: input ``moments``, unit-norm ``components`` as rows, and descending ``variances``."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, vector_col: str = "embedding", n_components: int = 32
    ) -> Whitening:
        """Fit up to ``n_components`` components on the vectors accepted by ``finite_vector_or_null``, including duplicates.

        Zero-variance directions are dropped, so empty input or all-identical vectors yield no
        components. Tied variances get an arbitrary orthogonal basis of their shared eigenspace.
        """
        if n_components < 1:
            raise ValueError("n_components must be at least 1")
        moments = Moments.of(df, vector_col)
        variances, components = leading_eigenpairs(moments.covariance, n_components)
        tolerance = _MIN_VARIANCE_RATIO * (
            moments.covariance.trace()
            + _MIN_VARIANCE_RATIO * moments.mean @ moments.mean
        )
        return cls(
            moments, components[variances > tolerance], variances[variances > tolerance]
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def apply(
        self, df: DataFrame, vector_col: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Add or replace ``output_col`` with one value per component, or null if ``finite_vector_or_null`` rejects the vector."""
        scaled_components = self.components.T / np.sqrt(self.variances)
        projection = broadcast_with_code(
            df.sparkSession, (self.moments.mean, scaled_components)
        )

        def project(vectors: pa.Array) -> pa.Array:
            mean, whitening_matrix = projection.value
            values = (_as_matrix(vectors, len(mean)) - mean) @ whitening_matrix
            offsets = (
                np.arange(len(vectors) + 1, dtype=np.int32) * whitening_matrix.shape[1]
            )
            return pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=vectors.is_null()
            )

        # The UDF is pure; it is marked nondeterministic only to stop Spark re-evaluating it for a downstream filter.
        return df.withColumn(
            output_col,
            F.arrow_udf(project, "array<double>").asNondeterministic()(
                finite_vector_or_null(vector_col)
            ),
        )
