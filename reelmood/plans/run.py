"""Context for a single job run: input tables, output location and metrics report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from reelmood.runtime import run_concurrently, new_staging_folder, get_shared_folder
from reelmood.sources.cache import get_or_compute_table
from reelmood.sources.storage import Location, Versions
from reelmood.sources.submission import write_submission
from reelmood.sources.tables import Data, Tables

log = logging.getLogger(__name__)


class Run:
    """A job run that writes under ``<output>/<job>`` and shares ``<output>/cache`` with other jobs.

    Without ``output``, results go to a new folder under ``spark.checkpoint.dir``, which also holds
    the cache. To resume an interrupted job, rerun it with the same ``output``.
    """

    def __init__(
        self, spark: SparkSession, job: str, data: Data, output: str | None
    ) -> None:
        self.spark = spark
        self.job = job
        self.tables = Tables.of(spark, data)
        root = Location(spark, str(output)) if output else new_staging_folder(spark)
        self.folder = root / job
        self.cache_folder = (root if output else get_shared_folder(spark)) / "cache"
        self._facts: dict[str, Any] = {}

    def report(self, **metrics: Any) -> None:
        """Log metrics, merge them with those already reported, and publish the updated report."""
        for name, value in metrics.items():
            log.info("%s: %s = %s", self.job, name, value)
        self._facts |= metrics
        report_store = self.versions("report")
        report_store.publish(
            lambda staging_folder: (staging_folder / "report.json").write_json(
                self._facts
            )
        )

    def versions(self, name: str) -> Versions:
        return Versions(self.folder / name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a table under ``name`` and return the stored copy."""
        stored_df = self.versions(name).publish_table(df)
        log.info("%s: stored %s", self.job, (self.folder / name).path)
        return stored_df

    def cached(
        self,
        config: object,
        input_tables: Iterable[str],
        compute: Callable[[], DataFrame],
    ) -> Location:
        """Return the cache location for ``config`` and ``input_tables``, populating it on a miss."""
        cache_key = (
            f"{config!r} of {self.tables.fingerprint(*sorted(set(input_tables)))}"
        )
        return get_or_compute_table(self.cache_folder, cache_key, compute)

    def submit(self, predictions: DataFrame, **sentiment_cols: Column) -> DataFrame:
        """Store and return ``predictions``, writing one submission per keyword argument.

        By default, write a single submission from the ``sentiment`` column.
        """
        stored_df = self.store("predictions", predictions)
        columns = {
            f"submission_{name}": column for name, column in sentiment_cols.items()
        }
        columns = columns or {"submission": stored_df["sentiment"]}

        def write(name: str) -> None:
            submission_df = stored_df.select("id", columns[name].alias("sentiment"))
            log.info(
                "%s: wrote %s",
                self.job,
                write_submission(submission_df, self.folder / name).path,
            )

        run_concurrently(self.spark, write, columns)
        return stored_df
