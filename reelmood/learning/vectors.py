"""Feature vector assembly and aggregation helpers for model training.

Every vector ends with a constant 1, whose coefficient is the intercept of a linear model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrays import total
from reelmood.functions.vectors import as_vector, assemble_features
from reelmood.runtime import ship_library

VECTOR = "_vector"
SUMS_PER_KEY = 4_096
# Up to this many partitions, partial sums are merged on the driver to avoid a shuffle.
SMALL_PARTITION_COUNT = 16


def with_vector(
    df: DataFrame, features_col: str, size: int, output_col: str = VECTOR
) -> DataFrame:
    """Add a vector column with the ``size`` values of ``features_col`` followed by a constant 1."""
    return assemble_features(
        df, output_col, (as_vector(df, features_col, size), size), (F.lit(1.0), 1)
    )


def to_coo_entries(
    entries: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of ``active_entries`` to COO row indices, feature indices and values."""
    indices, values = entries.flatten()
    row_indices = np.repeat(np.arange(len(entries)), values.value_lengths().to_numpy())
    return (
        row_indices,
        indices.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    n_partitions: int | None = None,
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and return the flattened element-wise sum.

    All results must have the same shape. ``n_partitions`` is the input's partition count, if known.
    """
    ship_library(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map(batch_fn, batches)
        if (first := next(results, None)) is not None:
            flat = sum(results, first).ravel().astype(float, copy=False)
            offsets = np.append(np.arange(0, len(flat), SUMS_PER_KEY), len(flat))
            chunks = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)
            yield pa.record_batch({"piece": offsets[:-1], "sums": chunks})

    chunks_df = df.mapInArrow(sum_partition, "piece long, sums array<double>")
    if n_partitions is None or n_partitions > SMALL_PARTITION_COUNT:
        merged = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums"))))
        chunks_df = chunks_df.groupBy("piece").agg(merged)
    sums: dict[int, np.ndarray] = {}
    for offset, partial_sum in zip(*chunks_df.toArrow().columns):
        sums[offset.as_py()] = (
            sums.get(offset.as_py(), 0) + partial_sum.values.to_numpy()
        )
    return np.concatenate([sums[offset] for offset in sorted(sums)])


def with_dot_product(df: DataFrame, weights: np.ndarray, output_col: str) -> DataFrame:
    """Add a column with the dot product of ``VECTOR`` and ``weights``."""
    scaling_vec = Vectors.dense(weights)
    scaler = ElementwiseProduct(
        scalingVec=scaling_vec, inputCol=VECTOR, outputCol=output_col
    )
    return scaler.transform(df).withColumn(
        output_col, total(F.unwrap_udt(F.col(output_col))["values"])
    )
