"""PCA whitening: centre embeddings and scale their principal components to unit variance.

Vectors are quantised by flooring to an integer grid, so their moments are exact integer sums. The
fit is therefore independent of partitioning and loses no precision when the mean is far from zero.
Only the moments are shuffled, and the data collected to the driver is O(dimensions^2).

Moments can be saved, added and subtracted without rounding error. A fit can thus be updated
incrementally as vectors are added or removed, and matches a full refit exactly without a rescan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.batches import matrix_to_lists, lists_to_matrix
from reelmood.learning.vectors import sum_over_batches
from reelmood.llm.exact_spectrum import leading_eigenpairs
from reelmood.runtime import share, ship_library
from reelmood.sources.storage import Location

# Up to this magnitude, the moments of 10^13 vectors fit in Spark's widest decimal type.
MAX_QUANTISED_VALUE = 1 << 40
# A double can sum ROWS_PER_BATCH products of two LIMB_BITS-bit limbs without rounding error.
LIMB_BITS = 21
ROWS_PER_BATCH = 1 << 11


@dataclass(frozen=True)
class QuantisationGrid:
    """Maps ``c`` to ``floor(scale * c)``, saturating at ``MAX_QUANTISED_VALUE``, plus ``offset``."""

    scale: float = 2.0**16
    offset: int = 0

    def points(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Quantise equal-length vectors, returning a mask of finite ones and their integer rows."""
        values = (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
        is_valid = np.isfinite(values).all(axis=1)
        limit = MAX_QUANTISED_VALUE / self.scale
        quantised = np.floor(
            values[is_valid].astype(float).clip(-limit, limit) * self.scale
        )
        return is_valid, quantised.astype(np.int64) + self.offset


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A fitted transform: the ``sums`` of ``n`` points and their principal ``components`` as columns.

    ``variances`` are in squared grid units, and ``explained`` holds the explained variance ratios.
    """

    grid: QuantisationGrid
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        is_valid, points = self.grid.points(batch["embedding"])
        n = max(self.n, 1)
        shifted = points - (self.sums // n).astype(np.int64)
        remainders = (self.sums % n).astype(np.int64)
        centred = shifted - remainders / n
        # Integer overflow wraps, so the sum is exact whenever its float estimate shows it fits.
        deviations = ((n * shifted - remainders) ** 2).sum(axis=1)
        overflows = (((n * centred) ** 2).sum(axis=1) > 1.5 * 2.0**63) | (
            deviations < 0
        )
        columns = {
            "vec_id": batch["vec_id"].filter(is_valid),
            "deviation": pa.array(deviations, mask=overflows),
            "whitened": matrix_to_lists(
                centred @ (self.components / np.sqrt(self.variances))
            ),
        }
        return pa.record_batch(columns)


@dataclass(frozen=True, eq=False)
class Moments:
    """The summed outer ``products`` of points augmented with a leading 1, as Python integers."""

    grid: QuantisationGrid
    products: np.ndarray

    @classmethod
    def of(
        cls,
        embeddings_df: DataFrame,
        grid: QuantisationGrid = QuantisationGrid(),
        dimensions: int | None = None,
    ) -> Moments:
        """Compute moments of finite vectors of length ``dimensions`` (default: the most common)."""
        dimensions = dimensions or _infer_dimensions(embeddings_df)
        return cls(
            grid,
            _compute_moments(
                _filter_by_dimensions(embeddings_df, dimensions), dimensions, grid
            ),
        )

    @classmethod
    def load(cls, location: Location) -> Moments:
        state = location.read_json()
        return cls(
            QuantisationGrid(**state["grid"]), np.array(state["products"], object)
        )

    def save(self, location: Location) -> None:
        """Write the moments to a new JSON file at full precision."""
        location.write_json(
            {"grid": asdict(self.grid), "products": self.products.tolist()}
        )

    @property
    def n(self) -> int:
        return self.products[0, 0]

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments. Empty moments are compatible with any grid and dimensions."""
        if not (self.n and other.n):
            return self if self.n else other
        if (self.grid, self.products.shape) != (other.grid, other.products.shape):
            raise ValueError(
                "moments of different grids or dimensions cannot be combined"
            )
        return Moments(self.grid, self.products + other.products)

    def __sub__(self, other: Moments) -> Moments:
        """Subtract the moments of a subset of the accumulated vectors."""
        if other.n > self.n:
            raise ValueError(f"cannot withdraw {other.n} of {self.n} vectors")
        return self + Moments(other.grid, -other.products)

    def whitening(self, spark: SparkSession, components: int) -> WhiteningModel:
        n, sums = self.n, self.products[0, 1:]
        scatter = n * self.products[1:, 1:] - np.outer(sums, sums)
        eigenvalues, eigenvectors = leading_eigenpairs(spark, scatter, components)
        variances = np.array([float(value / n**2) for value in eigenvalues])
        explained_ratios = np.array(
            [float(value / scatter.trace()) for value in eigenvalues]
        )
        return WhiteningModel(
            self.grid, n, sums, eigenvectors, variances, explained_ratios
        )


def fit_whitening(
    embeddings_df: DataFrame,
    components: int,
    grid: QuantisationGrid = QuantisationGrid(),
) -> WhiteningModel:
    """Fit the top principal ``components`` of all valid vectors in the ``embedding`` column.

    A vector is valid if it has the most common length (the longest on ties) and contains no null,
    infinity or NaN. Null and empty vectors are always invalid. Rows are not deduplicated.

    Zero-variance directions cannot be whitened, so the number of components is capped at the rank
    of the centred data, which is zero for empty input or identical vectors. Components with equal
    variance form a deterministic orthonormal basis of their eigenspace.
    """
    return Moments.of(embeddings_df, grid).whitening(
        embeddings_df.sparkSession, components
    )


def whiten(embeddings_df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, the ``whitened`` vector and a ``deviation`` for each valid row.

    ``deviation`` ranks outliers. It is the exact squared distance from the mean, scaled by ``n``
    squared, or null if it overflows a long. Null and duplicate ids pass through, other columns are
    ignored, and empty input gives empty output. No shuffle is required.
    """
    broadcast_model = share(embeddings_df.sparkSession, model)
    filtered_df = _filter_by_dimensions(embeddings_df, len(model.sums))
    return filtered_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).mapInArrow(
        lambda batches: map(broadcast_model.value.apply, batches),
        "vec_id long, deviation long, whitened array<double>",
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix.

    Requires at least one vector in the ``whitened`` column.
    """

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.insert(lists_to_matrix(batch["whitened"]), 0, 1, axis=1)
        return augmented.T @ augmented

    sums = sum_over_batches(whitened_df.select("whitened"), compute_batch_moments)
    means = sums.reshape(round(len(sums) ** 0.5), -1) / sums[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_exact_gram_matrix(points: np.ndarray) -> np.ndarray:
    """Compute ``points.T @ points`` as Python integers, for at most ``ROWS_PER_BATCH`` rows."""
    signs = np.sign(points).astype(float)
    magnitudes = np.abs(points)
    shifts = range(0, int(magnitudes.max(initial=1)).bit_length(), LIMB_BITS)
    limbs = {
        shift: signs * (magnitudes >> shift & (1 << LIMB_BITS) - 1) for shift in shifts
    }
    return sum(
        (limbs[left].T @ limbs[right]).astype(np.int64).astype(object) << left + right
        for left, right in product(shifts, repeat=2)
    )


def _infer_dimensions(embeddings_df: DataFrame) -> int:
    length_counts_df = (
        embeddings_df.groupBy(F.size("embedding").alias("length"))
        .count()
        .filter("length > 0")
    )
    return (
        length_counts_df.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
        or 1
    )


def _filter_by_dimensions(embeddings_df: DataFrame, dimensions: int) -> DataFrame:
    return embeddings_df.filter(F.size("embedding") == dimensions)


def _compute_moments(
    embeddings_df: DataFrame, dimensions: int, grid: QuantisationGrid
) -> np.ndarray:
    ship_library(embeddings_df.sparkSession)
    size = dimensions + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size), object)
        for batch in batches:
            points = np.insert(grid.points(batch["embedding"])[1], 0, 1, axis=1)
            for start in range(0, len(points), ROWS_PER_BATCH):
                sums += compute_exact_gram_matrix(
                    points[start : start + ROWS_PER_BATCH]
                )
        row_indices, col_indices = np.nonzero(np.triu(sums))
        totals = pa.array(sums[row_indices, col_indices], pa.decimal128(38))
        yield pa.record_batch(
            {"row": row_indices, "column": col_indices, "total": totals}
        )

    partial_sums_df = embeddings_df.select("embedding").mapInArrow(
        sum_partition, "row long, column long, total decimal(38, 0)"
    )
    row_indices, col_indices, totals = (
        partial_sums_df.groupBy("row", "column").sum("total").toArrow().columns
    )
    moments = np.zeros((size, size), object)
    indices = row_indices.to_numpy(), col_indices.to_numpy()
    moments[indices] = moments[indices[::-1]] = [
        int(total) for total in totals.to_pylist()
    ]
    return moments
