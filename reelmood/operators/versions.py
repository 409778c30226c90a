"""Deduplication by key and numbering of exact duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort columns that determine the latest version of a review, in order of precedence.
REVIEW_VERSION_ORDER = ("posted_at", "received_at", "review", "film_id")

COPIES_PER_CHUNK = 1_000
SECONDS_PER_DAY = 86_400


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key; nulls sort lowest.

    Map-side partial aggregation prevents keys with many versions from causing skew.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_greatest")
    )
    return deduplicated_df.select(*keys, "_greatest.*").select(df.columns)


def get_latest_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return the latest version of each review ``id``."""
    return deduplicate_by_key(reviews_df, ["id"], REVIEW_VERSION_ORDER)


def review_version() -> Column:
    """Return a feed row as a struct, using epoch microseconds to avoid time zones and rounding."""
    timestamps = (F.unix_micros(name) for name in ("posted_at", "received_at"))
    return F.struct("id", "review", "film_id", *timestamps)


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def number_duplicates(df: DataFrame, chunk_size: int = COPIES_PER_CHUNK) -> DataFrame:
    """Add ``copy``, a zero-based index within each group of identical rows.

    Duplicates are counted and then regenerated in chunks. Chunks after the first are
    repartitioned, so a heavily duplicated row is still distributed across the cluster.
    """
    counts_df = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    last_index = F.col("_copies") - 1
    overflow_starts = F.sequence(
        F.lit(chunk_size).cast("long"), last_index, F.lit(chunk_size)
    )
    overflow_chunks_df = (
        counts_df.filter(last_index >= chunk_size)
        .withColumn("_start", F.explode(overflow_starts))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    chunks_df = counts_df.withColumn("_start", F.lit(0).cast("long")).unionByName(
        overflow_chunks_df
    )
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + (chunk_size - 1), last_index)
    )
    return chunks_df.select(*df.columns, F.explode(copy_indices).alias("copy"))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
