"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files in Spark's local directories and are deleted along with the objects that use
them. They are never shared between tasks, so losing an executor only requires retrying its own tasks.
"""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from tillhouse.llm.arrays import runs


@dataclass(frozen=True)
class Workspace:
    """The memory budget per array or queue, and the number of elements processed per block."""

    memory_bytes: int = 32 << 20
    block: int = 1 << 16

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory budget."""
        if length * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(length, dtype)
        with open_spill_file() as spill_file:
            return np.asarray(np.memmap(spill_file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> list[slice]:
        """Return slices that split an array of the given length into blocks."""
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


def open_spill_file() -> BinaryIO:
    """Open an anonymous temporary file in the executor's spill directory."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


class SpillingQueue:
    """A stable priority queue of tuples with small integer priorities. Tuples are stored as matrix columns.

    Implemented as a bucket queue: each priority has a list of batches, and older batches may be spilled to disk.
    """

    def __init__(self, space: Workspace):
        self._space = space
        self._in_memory: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._on_disk: dict[int, deque[int]] = defaultdict(deque)
        self._bytes_held = 0
        self._file: BinaryIO | None = None

    def push(self, priorities: np.ndarray, tuples: np.ndarray) -> None:
        """Enqueue tuples. This is most efficient when they are sorted by priority."""
        for run in runs(priorities):
            self._in_memory[int(priorities[run.start])].append(tuples[:, run].copy())
        self._bytes_held += tuples.nbytes
        if self._bytes_held > self._space.memory_bytes:
            self._spill()

    def drain(self, priority: int) -> Iterator[np.ndarray]:
        """Dequeue blocks of tuples with the given priority in FIFO order, including any pushed while draining."""
        while self._on_disk[priority] or self._in_memory[priority]:
            if self._on_disk[priority]:
                self._file.seek(self._on_disk[priority].popleft())
                yield np.load(self._file)
            else:
                yield self._take_block(self._in_memory[priority])
        del self._on_disk[priority], self._in_memory[priority]

    def close(self) -> None:
        if self._file:
            self._file.close()

    def _take_block(self, batches: deque[np.ndarray]) -> np.ndarray:
        dequeued, num_tuples = [], 0
        while batches and num_tuples < self._space.block:
            dequeued.append(batches.popleft())
            num_tuples += dequeued[-1].shape[1]
        block = np.concatenate(dequeued, axis=1)
        self._bytes_held -= block.nbytes
        return block

    def _spill(self) -> None:
        self._file = self._file or open_spill_file()
        for priority, batches in self._in_memory.items():
            while batches:
                self._on_disk[priority].append(self._file.seek(0, os.SEEK_END))
                np.save(self._file, self._take_block(batches))
