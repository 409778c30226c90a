"""Deterministic holdout splits and stratified folds with exact sizes.

Rows are ordered by a seeded hash of their id. Ranking them with a single window would send a whole
class to one task, so they are ranked within hash ranges, and each range is offset by the row count
of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.operators.lookup import fits_broadcast
from reelmood.operators.ranking import with_place
from reelmood.runtime import stage

SEED = 42
RANGE_BITS = 15
VALIDATION_FOLD = 0
RANK = "_rank"


def with_folds(frame: DataFrame, label: str = "sentiment", **folds: int) -> DataFrame:
    """Add a fold column per keyword argument; within a class, fold sizes differ by at most one."""
    fold_cols = {
        name: (F.col(RANK) % n_folds).cast("int") for name, n_folds in folds.items()
    }
    ranked_df = with_rank(frame, F.xxhash64("id", F.lit("folds")), label)
    return ranked_df.withColumns(fold_cols).drop(RANK)


def assign_folds_by_id(
    frame: DataFrame, n_folds: int, label: str = "sentiment"
) -> DataFrame:
    """Assign ``fold`` round-robin by id within each class, so other tools can reproduce it."""
    ranked_df = with_place(frame, "fold", ["id"], within=[label])
    return ranked_df.withColumn("fold", (F.col("fold") % n_folds).cast("int"))


def with_holdout(frame: DataFrame, one_in: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``role``: 'validation' for ``1 / one_in`` of the rows (rounded up), 'fit' otherwise."""
    role = F.when(F.col(RANK) % one_in == 0, "validation").otherwise("fit")
    return (
        with_rank(frame, F.xxhash64("id", F.lit(seed)))
        .withColumn("role", role)
        .drop(RANK)
    )


def assign_holdout_fold(frame: DataFrame) -> DataFrame:
    """Add a ``fold`` column that equals ``VALIDATION_FOLD`` where ``role`` is 'validation'."""
    fold = F.when(F.col("role") == "validation", VALIDATION_FOLD).otherwise(
        VALIDATION_FOLD + 1
    )
    return frame.withColumn("fold", fold)


def split_by_key(
    frame: DataFrame,
    split_fn: Callable[[DataFrame], DataFrame],
    label: str = "sentiment",
    stage_moved: bool = False,
) -> DataFrame:
    """Split wide rows by applying ``split_fn`` to their id and label and joining the result back.

    This avoids sorting the full rows, and avoids shuffling them if the assignments can be
    broadcast. Duplicate (id, label) keys make the join ambiguous, so the full rows are ranked
    instead. With ``stage_moved``, shuffled results are staged so the shuffle runs only once.
    """
    key_aliases = {name: f"_key_{name}" for name in ("id", label)}
    assignments_df = stage(split_fn(frame.select(*key_aliases)))
    if (
        not assignments_df.groupBy(*key_aliases)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return stage(split_fn(frame)) if stage_moved else split_fn(frame)
    strategy = "broadcast" if fits_broadcast(assignments_df) else "shuffle_hash"
    assignments_df = assignments_df.withColumnsRenamed(key_aliases)
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    joined_df = (
        frame.drop(*assignments_df.columns)
        .join(assignments_df.hint(strategy), conditions)
        .drop(*key_aliases.values())
    )
    return stage(joined_df) if stage_moved and strategy != "broadcast" else joined_df


def with_rank(frame: DataFrame, hash_col: Column, *strata: str) -> DataFrame:
    """Add a zero-based ``RANK`` per stratum, ordered by a 64-bit hash. Assumes few strata."""
    hashed_df = frame.withColumns(
        {"_hash": hash_col, "_range": F.shiftright(hash_col, 64 - RANGE_BITS)}
    )
    keys = [*strata, "_range"]
    running_count = F.sum("count").over(Window.partitionBy(*strata).orderBy("_range"))
    # At most 2 ** RANGE_BITS rows per stratum, regardless of table size.
    offsets_df = (
        hashed_df.groupBy(keys)
        .count()
        .withColumn("_skip", running_count - F.col("count"))
    )
    rank_in_range = (
        F.row_number().over(Window.partitionBy(keys).orderBy("_hash", "id")) - 1
    )
    return (
        hashed_df.join(F.broadcast(offsets_df), keys)
        .withColumn(RANK, F.col("_skip") + rank_in_range)
        .select(*frame.columns, RANK)
    )
