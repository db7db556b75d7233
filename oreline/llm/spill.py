"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files in Spark's local directory and do not outlive the task. Nothing else reads
them, so losing an executor only requires rerunning its tasks.
"""

from __future__ import annotations

import os
import tempfile
from collections import deque
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

# Upper bound on the temporary array memory needed per item while processing a block.
WORKING_BYTES_PER_ITEM = 256


@dataclass(frozen=True)
class Workspace:
    """A memory budget that limits each individual array, queue or processing step to ``memory_bytes``."""

    memory_bytes: int = 32 << 20

    @property
    def block(self) -> int:
        """The number of items to process per block."""
        return max(self.memory_bytes // WORKING_BYTES_PER_ITEM, 2)

    def stretches(self, size: int) -> list[slice]:
        """Split the index range from 0 to ``size`` into block-sized slices."""
        return [
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        ]

    def array(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the budget."""
        if size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))


def create_spill_file() -> BinaryIO:
    """Create an anonymous temporary file in the executor's spill directory."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


class BucketQueue:
    """A priority queue of integer tuples, with one FIFO bucket per integer priority.

    Tuples are pushed and popped in batches, as matrix columns. New batches that exceed the memory budget spill to disk.
    """

    def __init__(
        self, n_priorities: int, width: int, dtype: DTypeLike, workspace: Workspace
    ) -> None:
        self._buckets: list[deque[np.ndarray | tuple[int, int]]] = [
            deque() for _ in range(n_priorities)
        ]
        self._nothing = np.empty((width, 0), dtype)
        self._free_bytes = workspace.memory_bytes
        self._file: BinaryIO | None = None

    def push(self, priorities: np.ndarray, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must be sorted by ascending priority."""
        stops = (np.flatnonzero(priorities[1:] != priorities[:-1]) + 1).tolist()
        for start, stop in zip([0, *stops], [*stops, len(priorities)], strict=True):
            self._buckets[priorities[start]].append(
                self._keep(tuples[:, start:stop].copy())
            )

    def pop(self, priority: int, min_tuples: int) -> np.ndarray:
        """Dequeue a priority's oldest batches until at least ``min_tuples`` are collected or the bucket is empty."""
        bucket = self._buckets[priority]
        batches = [self._nothing]
        while bucket and min_tuples > 0:
            batches.append(self._fetch(bucket.popleft()))
            min_tuples -= batches[-1].shape[1]
        return np.concatenate(batches, axis=1)

    def close(self) -> None:
        """Close the spill file to release its disk space."""
        if self._file:
            self._file.close()

    def _keep(self, batch: np.ndarray) -> np.ndarray | tuple[int, int]:
        if batch.nbytes <= self._free_bytes:
            self._free_bytes -= batch.nbytes
            return batch
        self._file = self._file or create_spill_file()
        return self._file.seek(0, os.SEEK_END), self._file.write(batch.data)

    def _fetch(self, entry: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(entry, np.ndarray):
            self._free_bytes += entry.nbytes
            return entry
        offset, size = entry
        self._file.seek(offset)
        return np.frombuffer(self._file.read(size), self._nothing.dtype).reshape(
            len(self._nothing), -1
        )
