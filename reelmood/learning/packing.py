"""Rows serialised once into Arrow blocks for repeated passes in Python."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmood.learning.vectors import sum_over_batches
from reelmood.runtime import ship_library

BLOCK_BYTES = 4 << 20


class PackedRows:
    """Rows stored as Arrow IPC blocks, cached while any ``with`` statement uses them.

    Spark transfers arrays to Python element by element, which takes far longer than summing them.
    A block is transferred as a single binary value.
    """

    def __init__(self, df: DataFrame, n_tasks: int) -> None:
        ship_library(df.sparkSession)
        self._blocks = df.coalesce(n_tasks).mapInArrow(_packed, "block binary")
        self._tasks = n_tasks
        self._users = 0
        self._lock = threading.Lock()

    def __enter__(self) -> PackedRows:
        with self._lock:
            if not self._users:
                self._blocks.persist()
            self._users += 1
        return self

    def __exit__(self, *_: object) -> None:
        with self._lock:
            self._users -= 1
            if not self._users:
                self._blocks.unpersist()

    def map(
        self,
        map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_fn`` to the deserialised batches with ``mapInArrow``."""
        return self._blocks.mapInArrow(
            lambda blocks: map_fn(_unpack_batches(blocks)), schema
        )

    def sum(self, aggregate_fn: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
        """Sum the same-shaped arrays that ``aggregate_fn`` returns per batch into a flat array."""

        def aggregate_blocks(blocks: pa.RecordBatch) -> np.ndarray:
            return sum(map(aggregate_fn, _unpack_batches([blocks])))

        return sum_over_batches(self._blocks, aggregate_blocks, self._tasks)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows_per_block = math.ceil(len(batch) / math.ceil(batch.nbytes / BLOCK_BYTES))
        for offset in range(0, len(batch), rows_per_block):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch.slice(offset, rows_per_block))
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())
