"""Shuffle helpers that avoid task skew: staging tables, key salting and document blocks."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.runtime import new_staging_folder
from reelmood.sources.storage import Location

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MIN_SALTS = 64
MIN_DOCUMENTS_PER_FILE = 10_000
ROW_OVERHEAD_BYTES = 64

Saver = Callable[[DataFrame], DataFrame]
# A partial aggregate computed per salt, and the function that merges the partial results.
GroupAggregate = tuple[Column, Callable[[str], Column]]

_cleanup_lock = threading.Lock()
# Per-session stack of the setting's value before each active write. The first is the original value.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}


def save_table(frame: DataFrame, folder: Location | None = None) -> DataFrame:
    """Materialise ``frame`` as Parquet so it survives executor loss, and clean up its shuffle files.

    ``folder`` defaults to a new staging folder under ``spark.checkpoint.dir``.
    """
    spark = frame.sparkSession
    path = (folder or new_staging_folder(spark)).path
    with _shuffle_cleanup(spark):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def make_table_saver(documents: DataFrame) -> Saver:
    """Wrap :func:`save_table` to avoid small files for tables with about one row per document."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_files = max(parallelism, documents.count() // MIN_DOCUMENTS_PER_FILE)
    return lambda frame: save_table(frame.repartition(n_files))


def with_group_totals(
    df: DataFrame, key: str, spread_by: str, **totals: GroupAggregate
) -> DataFrame:
    """Add per-``key`` aggregates to every row, tolerating arbitrary key skew.

    Rows are aggregated and joined on key and salt, so merging a key takes only one row per salt.
    """
    salted = _add_salt(df, spread_by)
    key_window = Window.partitionBy(key)
    aggregates = [aggregate.alias(name) for name, (aggregate, _) in totals.items()]
    partial = salted.groupBy(key, "_salt").agg(*aggregates)
    merged = {name: merge(name).over(key_window) for name, (_, merge) in totals.items()}
    return salted.join(partial.withColumns(merged), [key, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with unique keys, replicating each row only for its key's salts."""
    salted = _add_salt(df, spread_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id, text`` from rows with a non-null id, replacing null text with an empty string."""
    with_id = documents.filter(F.col("doc_id").isNotNull())
    return with_id.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def dedup_priority(text: Column) -> Column:
    """Return the sort key for deduplicating by id: byte length, then hash. The highest is kept."""
    return F.struct(F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("hash"))


class DocumentBlocks:
    """Documents hash-partitioned by id into blocks of about ``block_bytes``, regardless of file layout.

    ``rows`` holds ``block, doc_id, text``, one row per id. All references to it within a query
    reuse the same exchange, so the texts are shuffled only once.
    """

    def __init__(self, documents: DataFrame, block_bytes: int) -> None:
        texts = select_texts_with_id(documents)
        total_bytes = texts.agg(
            F.sum(F.octet_length("text") + F.lit(ROW_OVERHEAD_BYTES))
        ).first()[0]
        self.count = max(1, math.ceil((total_bytes or 0) / block_bytes))
        dedup_window = Window.partitionBy("block", "doc_id").orderBy(
            dedup_priority(F.col("text")).desc()
        )
        partitioned = self.with_block(texts).repartition("block")
        ranked = partitioned.withColumn("rank", F.row_number().over(dedup_window))
        self.rows = ranked.filter("rank = 1").select("block", "doc_id", "text")

    def with_block(self, frame: DataFrame) -> DataFrame:
        """Add a ``block`` column derived from the hash of ``doc_id``."""
        return frame.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(self.count))
        )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The last concurrent write to finish restores the original setting."""
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                SHUFFLE_CLEANUP_SETTING, _saved_cleanup_settings[spark].pop()
            )


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    n_salts = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MIN_SALTS
    )
    return df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
