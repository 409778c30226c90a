"""Run a job by name on Parquet tables or raw review files."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.catalog import find_job, require_inputs
from reelmood.plans.deliveries import ingest_review_files
from reelmood.plans.run import Run
from reelmood.runtime import new_staging_folder
from reelmood.sources.cache import get_or_compute_table
from reelmood.sources.review_files import Deliveries
from reelmood.sources.tables import SPLITS, Data, Tables


def run_job_from_tables(
    spark: SparkSession, data: Data, output: str, job: str, **options: Any
) -> DataFrame:
    """Run a job on Parquet tables, failing fast on an unknown job name or a missing table."""
    job_spec = find_job(job)
    tables = Tables.of(spark, data)
    require_inputs(
        name for name in job_spec.reads if not tables.location(name).exists()
    )
    return job_spec.run(tables, output, **options)


def run_job_from_files(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    job: str = "predict_tfidf_logistic",
    **options: Any,
) -> DataFrame:
    """Ingest raw review files and run a job on them, writing results to ``<output>/<job>``.

    An unknown job name or missing input raises an error before anything is written. A rerun with
    the same input and ``output`` skips ingestion and the job itself if they already completed.
    """
    job_spec, tables = find_job(job), Tables.of(spark, data)
    deliveries = Deliveries.find(tables)
    splits = {
        f"{split}_reviews": split
        for split in SPLITS
        if f"{split}_reviews" in job_spec.reads
    }

    def input_exists(name: str) -> bool:
        if name in splits:
            return deliveries.has_split(splits[name])
        return tables.location(name).exists()

    require_inputs(name for name in job_spec.reads if not input_exists(name))

    output = output or new_staging_folder(spark).path
    reviews_df = ingest_review_files(spark, tables, output)
    cache = Run(spark, job, tables, output).cache_folder

    def materialize_split(split: str) -> str:
        key = f"{split} rows of {sorted(reviews_df.inputFiles())}"
        return get_or_compute_table(
            cache, key, lambda: reviews_df.filter(F.col("split") == split)
        ).path

    tables = tables.replacing(
        **{name: materialize_split(split) for name, split in splits.items()}
    )
    cached_result = Run(spark, job, tables, output).cached(
        (job, options), job_spec.reads, lambda: job_spec.run(tables, output, **options)
    )
    return cached_result.read_table()
