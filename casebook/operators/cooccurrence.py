"""Co-occurrence counts of products within transactions.

Counting pairs or triples by joining a basket with itself emits every pair of
every basket and shuffles them all.  Here products are numbered and cut into
blocks, and each basket becomes one bitmask fragment per block it touches.
Every combination of its fragments (block pairs or triples, with repetition)
is one row; identical rows collapse into weights by a partial aggregate.  Rows
are spread by block combination plus a salt, sorted, and each task adds them
into one dense block matrix at a time: the weighted ``X^T W Y`` (pairs) or the
third-order tensor (triples) of its 0/1 incidence matrices.

No task holds more than one block matrix, a basket holding a third of all lines
still yields at most one fragment per block, and the counts are exact for any
number of products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.sources.sinks import stored

# Products per dense block: a pair block is 2048^2 int64 (32 MiB) and a triple
# block 160^3 int64 (33 MiB), the most one task holds at a time.
PAIR_TILE = 2048
TRIPLE_TILE = 160
# Distinct baskets per incidence matrix inside a task.
BLOCK_ROWS = 4096
# Partitions sharing one block combination.
TILE_SALTS = 32


def _unpack(masks: np.ndarray, n_items: int) -> np.ndarray:
    """0/1 rows of ``n_items`` bits from rows of little-endian int64 words."""
    words = np.ascontiguousarray(masks, dtype=np.int64)
    return np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")[:, :n_items]


def _add_pairs(total: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray) -> None:
    total += np.rint((x * w[:, None]).T @ y).astype(np.int64)


def _add_triples(total: np.ndarray, x: np.ndarray, y: np.ndarray, z: np.ndarray, w: np.ndarray) -> None:
    for a in range(x.shape[1]):
        rows = x[:, a] > 0
        if rows.any():
            total[a] += np.rint((y[rows] * w[rows, None]).T @ z[rows]).astype(np.int64)


def _positions(ids: DataFrame) -> DataFrame:
    """(pos, item): positions 0..N-1 of the distinct ids in binary order, numbered by Spark."""
    indexed = ids.orderBy("item").rdd.zipWithIndex().map(lambda r: (r[1], r[0][0]))
    return stored(ids.sparkSession.createDataFrame(indexed, "pos long, item string"), "positions")


def _fragments(baskets: DataFrame, positions: DataFrame, tile: int) -> DataFrame:
    """(txn_id, frags): per basket, (block, mask) of each block it touches, sorted by block."""
    words = math.ceil(tile / 64)
    placed = baskets.where(F.col("item").isNotNull()).join(positions, "item")
    local = F.col("pos") % tile
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (local % 64).cast("int"))
    word = F.floor(local / 64)
    per_block = placed.groupBy("txn_id", F.floor(F.col("pos") / tile).alias("block")).agg(
        *[F.bit_or(F.when(word == w, bit).otherwise(F.lit(0).cast("long"))).alias(f"f{w}") for w in range(words)]
    )
    frag = F.struct(F.col("block"), F.array(*[f"f{w}" for w in range(words)]).alias("mask"))
    return per_block.groupBy("txn_id").agg(F.array_sort(F.collect_list(frag)).alias("frags"))


def _combinations(frags: DataFrame, order: int) -> DataFrame:
    """(b0, m0, b1, m1, ...): every combination with repetition of a basket's fragments, blocks ascending."""
    rows = frags.select(F.col("frags").alias("rest"))
    for i in range(order):
        rows = rows.select("*", F.posexplode("rest").alias("at", f"x{i}"))
        rows = rows.withColumn("rest", F.slice("rest", F.col("at") + 1, F.size("rest") - F.col("at"))).drop("at")
    return rows.select(*[F.col(f"x{i}.{name}").alias(f"{name[0]}{i}") for i in range(order) for name in ("block", "mask")])


def _block_sums(order: int, tile: int):
    """mapInPandas function: rows sorted by block combination in, nonzero sums by position out."""
    bcols = [f"b{i}" for i in range(order)]
    mcols = [f"m{i}" for i in range(order)]

    def emit(key: tuple[int, ...], total: np.ndarray) -> pd.DataFrame:
        local = np.nonzero(total)
        pos = [local[i] + key[i] * tile for i in range(order)]
        keep = pos[0] <= pos[1] if order == 2 else (pos[0] < pos[1]) & (pos[1] < pos[2])
        out = {f"p{i}": pos[i][keep].astype(np.int64) for i in range(order)}
        out["baskets"] = total[local][keep]
        return pd.DataFrame(out)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, total = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[bcols].to_numpy(dtype=np.int64)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            ends = np.r_[starts[1:], len(pdf)]
            for s, e in zip(starts, ends):
                k = tuple(int(v) for v in keys[s])
                if k != key:
                    if key is not None:
                        yield emit(key, total)
                    key, total = k, np.zeros((tile,) * order, dtype=np.int64)
                for c in range(s, e, BLOCK_ROWS):
                    part = pdf.iloc[c:min(e, c + BLOCK_ROWS)]
                    xs = [_unpack(np.stack(part[m].to_numpy()), tile).astype(np.float64) for m in mcols]
                    w = part["weight"].to_numpy(dtype=np.float64)
                    if order == 2:
                        _add_pairs(total, xs[0], xs[1], w)
                    else:
                        _add_triples(total, xs[0], xs[1], xs[2], w)
        if key is not None:
            yield emit(key, total)

    return run


def _counts(baskets: DataFrame, items: DataFrame, id_col: str, names: Sequence[str], tile: int) -> DataFrame:
    """Baskets per combination of products, one column in ``names`` for each of them."""
    positions = _positions(items.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("item")).distinct())
    tile = max(1, min(tile, positions.count()))  # no block is wider than the catalogue
    order = len(names)
    bcols, mcols, pcols = ([f"{name}{i}" for i in range(order)] for name in "bmp")
    combos = _combinations(_fragments(baskets, positions, tile), order)
    weighted = combos.groupBy(*bcols, *mcols).agg(F.count(F.lit(1)).alias("weight"))
    spread = (
        weighted.withColumn("salt", F.pmod(F.xxhash64(*mcols), F.lit(TILE_SALTS)))
        .repartition(*bcols, "salt")
        .sortWithinPartitions(*bcols)
    )
    schema = ", ".join(f"{p} long" for p in pcols) + ", baskets long"
    partial = spread.mapInPandas(_block_sums(order, tile), schema)
    counts = partial.groupBy(*pcols).agg(F.sum("baskets").alias("baskets"))
    for p, name in zip(pcols, names):
        counts = counts.join(positions.select(F.col("pos").alias(p), F.col("item").alias(name)), p)
    return counts.select(*names, "baskets")


def pair_counts_of(baskets: DataFrame, items: DataFrame, id_col: str, tile: int = PAIR_TILE) -> DataFrame:
    """(product_a, product_b, baskets) for a <= b over the ids of ``items``; a == b is a product's own basket count.

    ``baskets`` holds (txn_id, item) rows; a null or unlisted item adds nothing.
    """
    return _counts(baskets, items, id_col, ["product_a", "product_b"], tile)


def triple_counts_of(baskets: DataFrame, items: DataFrame, id_col: str, tile: int = TRIPLE_TILE) -> DataFrame:
    """(product_1, product_2, product_3, baskets) with ids ascending: baskets holding all three."""
    return _counts(baskets, items, id_col, ["product_1", "product_2", "product_3"], tile)
