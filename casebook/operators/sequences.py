"""Counts of consecutive value pairs within ordered keys, safe for hot keys.

A window partitioned by the key sends all rows of one key to one task, so a
key holding a third of the table is one task's work.  Here rows are range
partitioned on (key, order), which cuts a large key across several tasks at
order boundaries.  Each task walks its sorted rows once with numpy, counts the
(value, next value) pairs inside its partition, and reports its first and last
row.  The pairs that cross partition boundaries are then found from those
reports alone: two rows per non-empty partition, so the linking window sees a
number of rows bounded by the partition count, never by the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.sources.sinks import stored

# Row kinds in the per-task output.
_PAIRS, _FIRST, _LAST = 0, 1, 2


def _same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Element-wise equality where two nulls are equal."""
    a_null, b_null = pd.isna(a), pd.isna(b)
    return (a_null & b_null) | (~a_null & ~b_null & (a == b))


def _walk(key: str, value: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        first = last = None
        counts: list[pd.Series] = []
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf[key].to_numpy(dtype=object)
            v = pdf[value].to_numpy(dtype=object)
            if last is not None:
                # the previous batch's last row leads this batch
                k = np.concatenate([[last[0]], k])
                v = np.concatenate([[last[1]], v])
            else:
                first = (k[0], v[0])
            step = _same(k[1:], k[:-1]) & ~pd.isna(v[1:]) & ~pd.isna(v[:-1])
            pairs = pd.DataFrame({"from_v": v[:-1][step], "to_v": v[1:][step]})
            counts.append(pairs.groupby(["from_v", "to_v"], sort=False).size())
            last = (k[-1], v[-1])
            if len(counts) > 64:
                counts = [pd.concat(counts).groupby(level=[0, 1]).sum()]
        if first is None:
            return
        counted = pd.concat(counts).groupby(level=[0, 1]).sum().rename("n").reset_index()
        m = len(counted)
        yield pd.DataFrame({
            "kind": [_PAIRS] * m + [_FIRST, _LAST],
            "pid": pid,
            "k": [None] * m + [first[0], last[0]],
            "from_v": list(counted["from_v"]) + [None, None],
            "to_v": list(counted["to_v"]) + [None, None],
            "v": [None] * m + [first[1], last[1]],
            "n": list(counted["n"]) + [0, 0],
        })

    return run


def next_value_counts(rows: DataFrame, key: str, order: Sequence[Column], value: str) -> DataFrame:
    """(from_value, to_value, n): how often ``value`` is followed by each value within a key.

    Rows of each ``key`` (nulls form one key) are taken in ``order``, which
    should break every tie; a pair is counted when two consecutive rows of
    the same key both have a non-null value.  A task holds one Arrow batch
    and the pair counts it has found so far.
    """
    key_type = rows.schema[key].dataType.simpleString()
    value_type = rows.schema[value].dataType.simpleString()
    sort = [F.col(key).asc_nulls_first(), *order]
    ranged = rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
    schema = (
        f"kind int, pid int, k {key_type}, from_v {value_type}, to_v {value_type}, v {value_type}, n long"
    )
    # Both parts below must come from the same cut of the rows, so the short reports are stored.
    walked = stored(ranged.select(key, value).mapInPandas(_walk(key, value), schema), "walks")
    inside = walked.where(F.col("kind") == _PAIRS).select("from_v", "to_v", "n")
    ends = walked.where(F.col("kind") != _PAIRS).select("kind", "pid", "k", "v")
    link = Window.orderBy("pid", "kind")
    linked = ends.select(
        "kind", "k", "v",
        F.lag("kind").over(link).alias("prev_kind"),
        F.lag("k").over(link).alias("prev_k"),
        F.lag("v").over(link).alias("prev_v"),
    )
    across = linked.where(
        (F.col("kind") == _FIRST) & (F.col("prev_kind") == _LAST) & F.col("k").eqNullSafe(F.col("prev_k"))
        & F.col("v").isNotNull() & F.col("prev_v").isNotNull()
    ).select(F.col("prev_v").alias("from_v"), F.col("v").alias("to_v"), F.lit(1).cast("long").alias("n"))
    return inside.unionByName(across).groupBy("from_v", "to_v").agg(F.sum("n").alias("n"))
