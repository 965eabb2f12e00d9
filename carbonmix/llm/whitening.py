"""PCA whitening of embeddings: centre them and scale their principal components to unit variance.

Spark makes two passes, one for the mean and one for the scatter matrix. Each task emits one partial matrix regardless
of its row count, and these are summed row by row. Only the total, of size dimension squared, is collected to the
driver and factorised.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    floor,
    forall,
    lit,
    max_by,
    posexplode,
    spark_partition_id,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from carbonmix.functions.expressions import nested_literal
from carbonmix.llm.arrays import to_list_array
from carbonmix.llm.eigen import principal_axes

# At this dimension the collected matrix takes 134 MB.
MAX_DIMENSION = 4096

# Values below this limit cannot overflow a double when their products are summed.
_MAX_ABS_VALUE = 1e140
_PARTITIONS_PER_SUM = 256


class Moments(NamedTuple):
    """The count, mean (`origin` plus a small `offset`) and centred `scatter` matrix of a set of vectors.

    The offset preserves the low-order digits of the mean that a large double cannot represent.
    """

    n_vectors: int
    origin: np.ndarray
    offset: np.ndarray
    scatter: np.ndarray


class WhiteningModel(NamedTuple):
    """A fitted whitening transform.

    Holds the mean as in `Moments`, unit-length `components` (one per row), their `eigenvalues` in descending order,
    and the total variance across all directions.
    """

    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.total_variance

    def apply(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Return the valid rows of the fitted dimension, with `column` whitened and other columns unchanged."""
        scaled_components = self.components.T / np.sqrt(self.eigenvalues)
        broadcast_params = vectors.sparkSession.sparkContext.broadcast(
            (self.origin, self.offset, scaled_components)
        )

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            origin, offset, projection = broadcast_params.value
            for batch in batches:
                whitened = (
                    _to_matrix(batch[column], len(origin)) - origin - offset
                ) @ projection
                list_array = to_list_array(
                    whitened.ravel(), np.full(len(batch), projection.shape[1])
                )
                yield batch.set_column(
                    batch.schema.get_field_index(column), column, list_array
                )

        valid_vectors = filter_valid_vectors(vectors, column, len(self.origin))
        return valid_vectors.mapInArrow(
            whiten,
            valid_vectors.withColumn(column, lit(None).cast("array<double>")).schema,
        )

    def identity_error(self, vectors: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
        n_components = len(self.eigenvalues)
        moments = _compute_centered_moments(
            self.apply(vectors.select(column), column), np.zeros(n_components)
        )
        return float(
            np.abs(
                moments.scatter / max(moments.n_vectors, 1) - np.eye(n_components)
            ).max(initial=0)
        )


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top `n_components` of the population covariance of the rows that pass `filter_valid_vectors`.

    Rows are not deduplicated. Zero-variance directions cannot be whitened, so the number of components is capped at
    the rank of the covariance: zero for an empty table or identical vectors. Repeated eigenvalues get an arbitrary
    orthogonal basis of their eigenspace. Only `column` is read. Raises `ValueError` if the most common dimension
    exceeds `MAX_DIMENSION`.
    """
    dimension = get_most_common_dimension(vectors, column)
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"The vectors have {dimension} entries; at most {MAX_DIMENSION} can be whitened"
        )
    valid_vectors = filter_valid_vectors(vectors.select(column), column, dimension)
    means = (
        valid_vectors.select(posexplode(column).alias("axis", "entry"))
        .groupBy("axis")
        .avg("entry")
        .collect()
    )
    moments = _compute_centered_moments(
        valid_vectors, np.array([mean for _, mean in sorted(means)])
    )
    eigenvalues, components = principal_axes(moments.scatter)
    n = max(moments.n_vectors, 1)
    top_k = slice(n - 1 if n_components is None else min(n_components, n - 1))
    return WhiteningModel(
        moments.origin,
        moments.offset,
        components[top_k],
        eigenvalues[top_k] / n,
        moments.scatter.trace() / n,
    )


def filter_valid_vectors(
    vectors: DataFrame, column: str = "embedding", dimension: int | None = None
) -> DataFrame:
    """Drop rows whose vector is null or has an entry that is null, non-finite or at least 1e140 in magnitude.

    Vectors whose length is not `dimension` (by default the most common length) belong to a different embedding space
    and are also dropped.
    """
    dimension = (
        get_most_common_dimension(vectors, column) if dimension is None else dimension
    )
    return _filter_finite_vectors(vectors, column).filter(F.size(column) == dimension)


def get_most_common_dimension(vectors: DataFrame, column: str = "embedding") -> int:
    """Return the most common length of the finite, non-empty vectors (the largest on ties), or 0 if there are none."""
    length_counts = (
        _filter_finite_vectors(vectors, column)
        .groupBy(F.size(column).alias("length"))
        .count()
        .filter("length > 0")
    )
    return (
        length_counts.agg(max_by("length", struct("count", "length"))).first()[0] or 0
    )


def quantize_vectors(
    vectors: DataFrame, steps: int, shift: int = 0, column: str = "embedding"
) -> DataFrame:
    """Quantize each entry c to the integer floor(steps * c) + shift, or null if non-finite or on 64-bit overflow."""
    scaled = transform(column, lambda entry: entry.cast("double") * steps)
    quantized = transform(
        scaled,
        lambda value: when(F.abs(value) < 2.0**63, try_add(floor(value), lit(shift))),
    )
    return vectors.withColumn(column, quantized)


def with_exact_deviation(
    vectors: DataFrame, reference_vectors: DataFrame, column: str = "embedding"
) -> DataFrame:
    """Add the count `n` of `reference_vectors` and each integer vector's exact `deviation` from their mean.

    With S the per-axis sums of the reference vectors, the deviation is the sum of (n * x - S) ** 2, which is n squared
    times the squared distance from the mean. It is null on 64-bit overflow.
    """
    entries = reference_vectors.select(posexplode(column).alias("axis", "entry"))
    totals = sorted(
        entries.groupBy("axis")
        .agg(F.count("*"), F.sum(col("entry").cast("decimal(28)")))
        .collect()
    )
    n = lit(totals[0][1] if totals else 0).cast("long")
    # Splitting S into n * whole + rest avoids overflow: no intermediate value is larger than the result.
    means = [
        dict(zip(("whole", "rest"), divmod(int(total), count), strict=True))
        for _, count, total in totals
    ]
    scaled_diffs = zip_with(
        column,
        nested_literal(means, "array<struct<whole: long, rest: long>>"),
        lambda x, mean: try_subtract(
            try_multiply(n, try_subtract(x, mean["whole"])), mean["rest"]
        ),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    return vectors.withColumns({"n": n, "deviation": deviation})


def _filter_finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    return vectors.filter(
        forall(column, lambda entry: F.abs(entry.cast("double")) < _MAX_ABS_VALUE)
    )


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(float, copy=False)
        .reshape(len(vectors), dimension)
    )


def _compute_centered_moments(vectors: DataFrame, origin: np.ndarray) -> Moments:
    """Compute the moments of a single-column DataFrame of vectors, centring them on `origin` before multiplying.

    A 1 is prepended to each vector so that a single Gram matrix also holds the count and the sums.
    """
    size = len(origin) + 1
    partial_schema = "axis long, cohort long, sums array<double>"

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, bucket_id = np.zeros((size, size)), None
        for batch in batches:
            centred = np.column_stack(
                [np.ones(len(batch)), _to_matrix(batch.column(0), size - 1) - origin]
            )
            sums += centred.T @ centred
            bucket_id = batch.column(1)[0].as_py() // _PARTITIONS_PER_SUM
        if bucket_id is not None:
            rows = to_list_array(sums.ravel(), np.full(size, size))
            yield pa.record_batch(
                {
                    "axis": np.arange(size),
                    "cohort": np.full(size, bucket_id),
                    "sums": rows,
                }
            )

    def sum_arrays_by(df: DataFrame, *keys: str) -> DataFrame:
        zeros = array_repeat(lit(0.0), size).cast("array<double>")
        total = aggregate(
            collect_list("sums"), zeros, lambda acc, x: zip_with(acc, x, try_add)
        )
        return df.groupBy(*keys).agg(total.alias("sums"))

    # Aggregate in two stages, by bucket of tasks (`cohort`) first, so that no group collects one row per task.
    partial_sums = vectors.select("*", spark_partition_id().alias("task")).mapInArrow(
        compute_partial_gram, partial_schema
    )
    totals = (
        sum_arrays_by(sum_arrays_by(partial_sums, "axis", "cohort"), "axis")
        .toArrow()
        .sort_by("axis")
    )
    if not len(totals):
        return Moments(0, origin, np.zeros_like(origin), np.zeros((size - 1, size - 1)))
    gram = _to_matrix(totals["sums"].combine_chunks(), size)
    n, offset = gram[0, 0], gram[0, 1:] / gram[0, 0]
    return Moments(int(n), origin, offset, gram[1:, 1:] - n * np.outer(offset, offset))
