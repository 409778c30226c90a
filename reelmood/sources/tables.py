"""Readers for the input tables, with explicit schemas."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.sources.storage import Location

SPLITS = ("labeled", "test", "unlabeled")

SCHEMAS = {
    "labeled_reviews": "id string, sentiment int, review string",
    "test_reviews": "id string, review string",
    "unlabeled_reviews": (
        "id string, review string, film_id bigint, posted_at timestamp, received_at timestamp"
    ),
    "review_lines": "file_name string, line_no bigint, line string",
    "word_vectors": "term string, vector array<float>",
    "word_probes": "probe_id bigint, kind string, words array<string>, minus_words array<string>",
    "stop_words": "word string, list_name string",
    "noun_lexicon": "noun string, irregular_plural string",
    "word_pieces": "piece string, piece_id bigint",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
}

# Below this size per core, a table has too few Parquet row groups to fully utilize the cluster.
SMALL_BYTES_PER_CORE = 32 << 20
STREAM_BYTES_PER_CORE = 256 << 20


def is_training_row() -> Column:
    """Return a predicate matching reviews with a valid training label (0 or 1)."""
    return F.col("sentiment").isin(0, 1)


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List ``path, length, modificationTime`` of data files under ``paths`` without opening any."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.select("path", "length", "modificationTime")


def compute_fingerprint(files_df: DataFrame) -> str:
    """Return a digest of the file metadata from :func:`list_files`."""
    metadata_hash = F.xxhash64("path", "length", "modificationTime").cast(
        "decimal(38, 0)"
    )
    file_count, hash_sum = files_df.agg(F.count("*"), F.sum(metadata_hash)).first()
    return hashlib.sha256(f"{file_count}:{hash_sum}".encode()).hexdigest()[:20]


@dataclass(frozen=True)
class Tables:
    """Tables stored as ``<folder>/<name>.parquet``, with path overrides in ``elsewhere``."""

    spark: SparkSession
    folder: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, data: str | Tables) -> Tables:
        return data if isinstance(data, Tables) else cls(spark, str(data))

    def replacing(self, **paths: str) -> Tables:
        """Return a copy with the paths of the named tables overridden."""
        return Tables(self.spark, self.folder, {**self.elsewhere, **paths})

    def location(self, name: str) -> Location:
        if name in self.elsewhere:
            return Location(self.spark, self.elsewhere[name])
        return Location(self.spark, self.folder) / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).path)

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning small tables across all cores."""
        cores = self.spark.sparkContext.defaultParallelism
        df = self.read(name)
        is_small = self.location(name).size() < cores * SMALL_BYTES_PER_CORE
        return df.repartition(cores) if is_small else df

    def read_stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, with micro-batches sized to the cluster."""
        location = self.location(name)
        path = location.path
        if location.is_file():
            # The file source requires a directory or glob, so use a glob matching only this file.
            path = f"{path.removesuffix(location.name)}{{{location.name}}}"
        batch_bytes = self.spark.sparkContext.defaultParallelism * STREAM_BYTES_PER_CORE
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)

    def reviews(self, *splits: str) -> DataFrame:
        """Return the union of the given splits as ``split, id, sentiment, review``."""
        return reduce(DataFrame.unionByName, map(self._review_set, splits))

    def training_reviews(self) -> DataFrame:
        return self.reviews("labeled").filter(is_training_row())

    def training_labels(self) -> DataFrame:
        """Return ``id, sentiment`` for the training rows without reading the review text."""
        return (
            self.read("labeled_reviews")
            .filter(is_training_row())
            .select("id", "sentiment")
        )

    def fingerprint(self, *names: str) -> str:
        """Return a digest of the named tables' file metadata for change detection."""
        return compute_fingerprint(
            list_files(self.spark, [self.location(name).path for name in names])
        )

    def _review_set(self, split: str) -> DataFrame:
        sentiment = (
            F.col("sentiment") if split == "labeled" else F.lit(None).cast("int")
        )
        return self.read_spread(f"{split}_reviews").select(
            F.lit(split).alias("split"), "id", sentiment.alias("sentiment"), "review"
        )


Data = str | Tables
