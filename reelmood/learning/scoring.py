"""Apply fitted models to feature columns. Scoring never triggers a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.learning.training import Model
from reelmood.learning.vectors import VECTOR, with_vector


@dataclass(frozen=True, eq=False)
class SparkModel:
    """A fitted Spark ML classifier that outputs probabilities."""

    classifier: Transformer
    size: int
    cut = 0.5

    def score(self, df: DataFrame, output: str) -> DataFrame:
        # Nest the input columns in a struct to avoid name collisions with Spark ML's output.
        scored_df = self.classifier.transform(
            df.select(F.struct("*").alias("given"), VECTOR)
        )
        return scored_df.select(
            "given.*", vector_to_array(F.col("probability"))[1].alias(output)
        )


def score_rows(
    df: DataFrame,
    models: Mapping[str, Model],
    keep_cols: Sequence[str] = ("id",),
    input_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``keep_cols`` and one score column per named model, computed in a single pass.

    Each model reads the ``features`` column unless ``input_cols`` maps its name to another.
    """
    feature_cols = {name: (input_cols or {}).get(name, "features") for name in models}
    sizes = {column: models[name].size for name, column in feature_cols.items()}
    for column, size in sizes.items():
        df = with_vector(df, column, size, f"_{column}_vector")
    df = df.select(*keep_cols, *(f"_{column}_vector" for column in sizes))
    for name, model in models.items():
        df = model.score(
            df.withColumn(VECTOR, F.col(f"_{feature_cols[name]}_vector")), name
        )
    return df.select(*keep_cols, *models)


def binarise(value: str | Column, threshold: float = 0.5) -> Column:
    """Return 1 where the value exceeds ``threshold``, else 0."""
    return ((F.col(value) if isinstance(value, str) else value) > threshold).cast("int")


def logistic(margin: str | Column) -> Column:
    """Convert a margin or log-odds to a probability."""
    return 1 / (1 + F.exp(F.negative(margin)))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the log loss in nats for a 0/1 label, in a form that avoids overflow."""
    error_log_odds = (1 - 2 * label) * log_odds
    return F.greatest(error_log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
