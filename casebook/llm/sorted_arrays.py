"""Tables too large for memory, stored as sorted arrays that Python workers map.

A table has a long key, spread evenly over all values (a hash), and numeric
columns.  It is cut into parts by the key's highest bits.  Each part has one
file per column in a folder that all executors share, and a task touches only
the pages of a file in which its keys lie.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from casebook.session import output_path


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for arrays below the shared folder, which every executor must have mounted."""
    path = output_path(spark, "steps", f"{name}-{uuid.uuid4().hex}")
    local = path.removeprefix("file://").removeprefix("file:")
    if "://" in local:
        raise ValueError(f"Workers can't map files below {path}: set casebook.output.dir to a mounted folder")
    os.makedirs(local)
    return local


def slices(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The runs of equal numbers in an ascending array."""
    edges = np.flatnonzero(np.diff(groups, prepend=-1, append=-1)) if len(groups) else []
    return ((int(groups[start]), slice(start, end)) for start, end in zip(edges[:-1], edges[1:]))


@lru_cache(4096)
def _mapped(path: str, dtype: str) -> np.ndarray | None:
    return np.memmap(path, dtype, "r") if os.path.exists(path) else None


class SortedArrays(NamedTuple):
    """A stored table, cut by the highest ``bits`` bits of its keys."""

    folder: str
    name: str
    bits: int
    columns: dict[str, str]

    def part(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's part, which ascends with signed keys."""
        return (keys >> (64 - self.bits)) + (1 << (self.bits - 1))

    def _path(self, part: int, column: str) -> str:
        return f"{self.folder}/{self.name}-{part}.{column}"

    def write(self, part: int, keys: np.ndarray, *values: np.ndarray) -> None:
        """Store a part: ascending keys, no value twice, and its columns.

        Files are written whole and then renamed, keys last, so a task that
        runs again, or twice at once, leaves the same part.
        """
        for column, dtype, array in [*((c, t, v) for (c, t), v in zip(self.columns.items(), values)), ("key", "i8", keys)]:
            path = self._path(part, column)
            fresh = f"{path}.{uuid.uuid4().hex}"
            array.astype(dtype).tofile(fresh)
            os.replace(fresh, path)

    def get(self, keys: np.ndarray) -> list[np.ndarray]:
        """Where each key stands in its part, -1 for one that the table lacks, and the values of every column, else 0."""
        wanted, back = np.unique(keys, return_inverse=True)
        places = np.full(len(wanted), -1)
        found = [np.zeros(len(wanted), dtype) for dtype in self.columns.values()]
        for part, run in slices(self.part(wanted)):
            stored = _mapped(self._path(part, "key"), "i8")
            if stored is None:
                continue
            at = np.minimum(np.searchsorted(stored, wanted[run]), len(stored) - 1)
            hits = np.flatnonzero(stored[at] == wanted[run])
            places[run.start + hits] = at[hits]
            for values, (column, dtype) in zip(found, self.columns.items()):
                values[run.start + hits] = _mapped(self._path(part, column), dtype)[at[hits]]
        return [values[back] for values in (places, *found)]
