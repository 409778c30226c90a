"""Paths on any Hadoop file system, and atomic publishing of results.

This module never deletes data. A result is superseded by publishing a new version alongside it, so
readers never see partial output and publishing to a mistyped path cannot cause data loss.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_NAME_PATTERN = re.compile(r"v(?P<number>\d{8})-(?P<label>.+)")


def generate_unique_name() -> str:
    """Return a random directory name to avoid collisions between runs."""
    return uuid.uuid4().hex[:12]


@dataclass(frozen=True)
class Location:
    """A file or directory accessible to all executors."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def children(self) -> list[Location]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )
        return [self / name for name in names]

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def write_bytes(
        self,
        content: bytes,
        append_files: Iterable[Location] = (),
        overwrite: bool = False,
    ) -> None:
        """Write ``content``, then each of ``append_files``. By default, fail if the file exists."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, overwrite)) as stream:
            stream.write(content)
            for file in append_files:
                with file._open() as source:
                    source.transferTo(stream)

    def read_bytes(self, limit: int | None = None) -> bytes:
        with self._open() as stream:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content, indent=2).encode())

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_table(self, df: DataFrame) -> None:
        df.write.parquet(self.path)

    def read_table(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def rename(self, target: Location) -> None:
        file_system, path = self._resolve()
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _open(self) -> closing:
        file_system, path = self._resolve()
        return closing(file_system.open(path))

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Versions:
    """Numbered, immutable versions of a result, stored as ``<folder>/v00000001-<label>`` etc."""

    folder: Location

    def publish(
        self, write: Callable[[Location], None], label: str | None = None
    ) -> Location:
        """Call ``write`` on a hidden staging directory, then commit it as the latest version.

        The commit marker is written last because directory renames are not atomic on object stores.
        """
        staging_dir = self.folder / f"_draft-{generate_unique_name()}"
        write(staging_dir)
        version_numbers = [
            int(_VERSION_NAME_PATTERN.fullmatch(entry.name)["number"])
            for entry in self._entries()
        ]
        version = (
            self.folder
            / f"v{max(version_numbers, default=0) + 1:08d}-{label or generate_unique_name()}"
        )
        staging_dir.rename(version)
        (version / PUBLISHED_MARKER).write_bytes(b"")
        return version

    def publish_table(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet and return a DataFrame that reads the published version."""
        version = self.publish(lambda staging_dir: staging_dir.write_table(df))
        return df.sparkSession.read.schema(df.schema).parquet(version.path)

    def published(self) -> list[Location]:
        """Return the committed versions, oldest first."""
        return [
            entry for entry in self._entries() if (entry / PUBLISHED_MARKER).exists()
        ]

    def latest(self) -> Location:
        """Return the latest committed version."""
        versions = self.published()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return versions[-1]

    @staticmethod
    def label_of(version: Location) -> str:
        return _VERSION_NAME_PATTERN.fullmatch(version.name)["label"]

    def _entries(self) -> list[Location]:
        return [
            entry
            for entry in self.folder.children()
            if _VERSION_NAME_PATTERN.fullmatch(entry.name)
        ]
