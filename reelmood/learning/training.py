"""Core training abstractions: training sets, learners, fit specifications and models."""

from __future__ import annotations

import math
import threading
import warnings
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelmood.functions.vectors import as_vector, active_entries, vector_size
from reelmood.learning.packing import PackedRows
from reelmood.learning.vectors import VECTOR, sum_over_batches, with_vector
from reelmood.runtime import run_concurrently, stage

ENTRIES_PER_PARTITION = 500_000
MIN_PARTITIONS = 2
# Up to this many partitions, the cost of copying or scanning the data is mostly startup overhead.
SMALL_PARTITIONS = 4
# Launching a Spark ML solver task takes about as long as reading this many partitions.
PARTITIONS_PER_SOLVER_TASK = 8
# Enough to run all boosted fits of a stacked ensemble at once; a second wave leaves cores idle.
CONCURRENT_FITS = 16


class ConvergenceWarning(UserWarning):
    """A fit stopped before converging, so its model may not be optimal."""


class Model(Protocol):
    """A classifier over ``size`` features that predicts class 1 when its score exceeds ``cut``."""

    size: int
    cut: float

    def score(self, df: DataFrame, output: str) -> DataFrame:
        """Score the ``VECTOR`` column and add the result as the ``output`` column."""


class Learner(Protocol):
    """Hashable hyperparameters of a classifier."""

    def family(self, held_out_fold: int | None) -> Hashable:
        """Return a grouping key; fits with equal keys share work in one :meth:`fit_all` call."""

    @staticmethod
    def fit_all(training: TrainingSet, fits: list[FitSpec]) -> list[Model]: ...


@dataclass(frozen=True)
class FitSpec:
    """A learner to be fitted on all rows, or on all but one fold."""

    learner: Learner
    without_fold: int | None = None


class TrainingSet:
    """Staged training data: ``id``, a 0/1 ``sentiment``, ``features`` and an optional ``fold``."""

    def __init__(
        self, df: DataFrame, size: int | None = None, staged: bool = True
    ) -> None:
        """Build a training set. ``size`` is required for ``struct<indices, values>`` features.

        If ``staged`` is false, the features are recomputed on every pass. This suits learners that
        read them only once, and features derived from already materialised rows.
        """
        fold = F.col("fold") if "fold" in df.columns else F.lit(0)
        features = as_vector(df, "features", size).alias("features")
        train_df = df.select("id", "sentiment", fold.alias("fold"), features)
        self.spark = df.sparkSession
        self.is_staged = staged
        self.rows = stage(train_df) if staged else train_df
        stats_df = self.rows.groupBy("fold", "sentiment").agg(
            F.count("*").alias("rows"),
            _total_active_entries().alias("entries"),
            F.max(vector_size("features")).alias("size"),
        )
        if not (
            group_stats := (
                stats_df if staged else stats_df.drop("entries", "size")
            ).collect()
        ):
            raise ValueError("there are no training rows")
        self._counts = Counter(
            {(group.fold, group.sentiment): group.rows for group in group_stats}
        )
        self._entries, self.size = None, size
        if staged:
            self._entries = sum(group.entries for group in group_stats)
            self.size = max(group.size for group in group_stats)
        elif size is None:
            self.size = train_df.select(vector_size("features")).first()[0]
        if not staged and isinstance(df.schema["features"].dataType, ArrayType):
            self._entries = len(self) * self.size
        self.folds = sorted({fold for fold, _ in self._counts})
        self._vectors: dict[int, DataFrame] = {}
        self._packed: dict[bool, PackedRows] = {}
        self._staging = threading.RLock()

    def __len__(self) -> int:
        return self._counts.total()

    @property
    def n_entries(self) -> int:
        """The total number of active entries across all feature vectors."""
        if self._entries is None:
            self._entries = self.rows.agg(_total_active_entries()).first()[0]
        return self._entries

    @property
    def is_sparse(self) -> bool:
        return self.n_entries < len(self) * self.size

    @property
    def is_small(self) -> bool:
        return self._partitions <= SMALL_PARTITIONS

    @property
    def _partitions(self) -> int:
        return max(MIN_PARTITIONS, math.ceil(self.n_entries / ENTRIES_PER_PARTITION))

    @property
    def _tasks(self) -> int:
        """The task count per pass, capped at one per core as each sends model-sized aggregates."""
        cores = self.spark.sparkContext.defaultParallelism
        return max(MIN_PARTITIONS, min(self._partitions, cores))

    def fold_size(self, fold: int) -> int:
        return self._counts[fold, 0] + self._counts[fold, 1]

    def class_sizes(self, held_out_fold: int | None = None) -> np.ndarray:
        """Return the row counts of classes 0 and 1, excluding the held-out fold."""
        train_folds = [fold for fold in self.folds if fold != held_out_fold]
        return np.array(
            [sum(self._counts[fold, label] for fold in train_folds) for label in (0, 1)]
        )

    def vectors(
        self, held_out_fold: int | None = None, max_partitions: int = 0
    ) -> DataFrame:
        """Return ``id, fold, label`` and ``VECTOR`` for Spark ML, staged once for all fits.

        Partitioning and row order depend only on the data, so seeded fits give the same model on
        any cluster. ``max_partitions`` is for learners with high per-partition overhead.
        """
        n_partitions = min(self._partitions, max_partitions or self._partitions)
        with self._staging:
            if n_partitions not in self._vectors:
                self._vectors[n_partitions] = repartition_by_id(
                    self._with_vectors(), n_partitions
                )
        return self._vectors[n_partitions].filter(
            ~F.col("fold").eqNullSafe(held_out_fold)
        )

    def unordered(self, held_out_fold: int | None = None) -> DataFrame:
        """Return the rows of :meth:`vectors` in any order, for fits that only sum over them.

        Large datasets that already have enough partitions are read in place to avoid another copy.
        """
        if self.is_small or 2 * self.rows.rdd.getNumPartitions() < self._tasks:
            return self.vectors(held_out_fold)
        return self._with_vectors().filter(~F.col("fold").eqNullSafe(held_out_fold))

    def for_solver(self, df: DataFrame) -> DataFrame:
        """Coalesce a DataFrame derived from :meth:`unordered` for Spark ML's solvers.

        The solvers ship the query plan on every pass, so small datasets are staged to truncate it.
        """
        if self.is_small:
            return stage(df.coalesce(self._partitions))
        n_partitions = max(
            MIN_PARTITIONS, math.ceil(self._partitions / PARTITIONS_PER_SOLVER_TASK)
        )
        return df.coalesce(min(n_partitions, self._tasks))

    def packed(self, dense: bool = False) -> PackedRows:
        """Return packed ``fold, label`` and vector ``entries``: active only, or all if ``dense``."""
        with self._staging:
            if dense not in self._packed:
                entries = (
                    vector_to_array(F.col(VECTOR)) if dense else active_entries(VECTOR)
                )
                entries_df = self.unordered().select(
                    "fold", "label", entries.alias("entries")
                )
                self._packed[dense] = PackedRows(entries_df, self._tasks)
        return self._packed[dense]

    def sum_over(
        self, df: DataFrame, aggregate_fn: Callable[[pa.RecordBatch], np.ndarray]
    ) -> np.ndarray:
        """Sum the per-batch results of ``aggregate_fn`` into a flat array.

        ``df`` should be derived from :meth:`vectors`.
        """
        return sum_over_batches(df.coalesce(self._tasks), aggregate_fn, self._tasks)

    def _with_vectors(self) -> DataFrame:
        label = F.col("sentiment").cast("double").alias("label")
        return with_vector(self.rows, "features", self.size).select(
            "id", "fold", label, VECTOR
        )


def _total_active_entries() -> Column:
    return F.sum(F.size(F.unwrap_udt("features")["values"]))


def repartition_by_id(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort by ``id`` for a deterministic row order, then stage the result."""
    return stage(df.repartition(n_partitions, "id").sortWithinPartitions("id"))


def fit_until_converged(estimator: Estimator, df: DataFrame) -> Transformer:
    """Fit an iterative Spark ML estimator, and warn if it stops before converging."""
    model = estimator.fit(df)
    summary = model.summary() if callable(model.summary) else model.summary
    if summary.totalIterations >= estimator.getMaxIter():
        message = f"{type(estimator).__name__} stopped after {estimator.getMaxIter()} iterations"
        warnings.warn(message, ConvergenceWarning)
    elif has_stalled(summary.objectiveHistory, estimator.getTol()):
        message = f"{type(estimator).__name__} found no step while its objective was still falling"
        warnings.warn(message, ConvergenceWarning)
    return model


def has_stalled(objectives: Sequence[float], tolerance: float) -> bool:
    """Return whether a solver stalled while its last relative improvement exceeded ``tolerance``.

    Spark ML reports a failed line search only by repeating the previous objective value. That is
    harmless once the improvements have shrunk to rounding error.
    """
    if len(objectives) < 3 or len(set(objectives[-3:])) > 1:
        return False
    last = objectives[-1]
    previous = next(
        (value for value in reversed(objectives) if value != last), math.inf
    )
    return previous - last > tolerance * abs(objectives[0])


def group_fits(fits: Iterable[FitSpec]) -> list[list[FitSpec]]:
    """Deduplicate the fits and group them into families that can share work."""
    families: dict[Hashable, list[FitSpec]] = defaultdict(list)
    for fit in dict.fromkeys(fits):
        families[fit.learner.family(fit.without_fold)].append(fit)
    return list(families.values())


def fit_family(training: TrainingSet, family: list[FitSpec]) -> dict[FitSpec, Model]:
    return dict(zip(family, family[0].learner.fit_all(training, family), strict=True))


def fit_models(training: TrainingSet, fits: Iterable[FitSpec]) -> dict[FitSpec, Model]:
    """Fit all requested models, running families concurrently, largest first."""
    families = sorted(group_fits(fits), key=len, reverse=True)
    results = run_concurrently(
        training.spark, partial(fit_family, training), families, CONCURRENT_FITS
    )
    return {fit: model for models in results for fit, model in models.items()}


def fit_model(
    training: TrainingSet, learner: Learner, held_out_fold: int | None = None
) -> Model:
    return learner.fit_all(training, [FitSpec(learner, held_out_fold)])[0]
