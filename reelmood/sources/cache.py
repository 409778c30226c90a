"""A read-through cache for tables that are expensive to compute."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmood import __version__
from reelmood.sources.storage import Location, Versions

log = logging.getLogger(__name__)


def get_or_compute_table(
    cache_dir: Location, cache_key: str, compute: Callable[[], DataFrame]
) -> Location:
    """Return the location of the table cached under ``cache_key``, computing it on a miss.

    ``cache_key`` must include everything the table depends on, such as settings and a fingerprint
    of the inputs. A partially written entry from an interrupted run is treated as a cache miss.
    """
    key_hash = hashlib.sha256(f"{__version__}\n{cache_key}".encode()).hexdigest()[:24]
    entry = Versions(cache_dir / key_hash)
    if entry.published():
        log.info("cache hit in %s", entry.folder.path)
        return entry.latest()
    log.info("cache miss in %s", entry.folder.path)
    return entry.publish(lambda staging_dir: staging_dir.write_table(compute()))
