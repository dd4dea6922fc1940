"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.batches import limit_batches
from casebook.llm.components import connected_components
from casebook.sources.sinks import stored

HASH_SEED = 42
#: Shingles hashed at a time, so that a very long text needs little memory.
SHINGLE_CHUNK = 1 << 16
#: Equal blocks that a fingerprint is cut into.  Two fingerprints with fewer
#: differing bits than blocks agree in a whole block, so their tries can be
#: dealt to tasks by block and value.
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
#: A trie node pair with more fingerprints than this is split before a task gets it.
NODE_ROWS = 50_000
SPLIT_BITS = 4
#: Node pairs that a task expands at a time.
FRONTIER = 1 << 18
#: A node pair with at most this many combinations is compared directly.
LEAF_PAIRS = 32


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLE_CHUNK):
        size = min(SHINGLE_CHUNK, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED, size)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return prints(text)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document with its fingerprint and near-duplicate group.

    Returns ``id_col``, ``bits`` (the fingerprint as a signed long) and
    ``component_id``: the smallest id among the documents reachable over links
    of ``max_bits`` or fewer differing bits, the document itself included.  ``root``
    names the group even where no member has an id; ``text_hash`` tells texts apart.
    Repeated rows stay repeated.  A document with a null id gets the smallest
    id of its group, null if no member has one.  An empty table gives no rows.
    """
    if max_bits >= BLOCKS:
        raise ValueError(f"max_bits must be below {BLOCKS}")
    limit_batches(docs.sparkSession)
    text = F.col(text_col)
    marked = docs.select(F.col(id_col), F.xxhash64(text).alias("text_hash"), fingerprint(text, shingle_words).alias("bits"))
    marked = stored(marked, "simhash")
    distinct = stored(marked.groupBy("bits").agg(F.min(id_col).alias("first_id")), "prints")
    groups = connected_components(fingerprint_links(distinct.select("bits"), max_bits))
    rooted = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = stored(rooted.join(smallest, "root").select("bits", "component_id", "root"), "groups")
    return marked.join(labels, "bits").select(id_col, "bits", "component_id", "root", "text_hash")


def keep_one(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of ``near_duplicates``: the one with the smallest id.

    A document is its id and its text.  Of several texts with a group's smallest
    id, or without any id, the one with the smallest hash stays, and one row of
    it.  Different texts in different groups stay even if they share an id.
    """
    document = [id_col, "text_hash"]
    first = F.col(id_col).eqNullSafe(F.col("component_id"))
    counts = stored(groups.groupBy("root", *document).agg(F.bool_or(first).alias("first"), F.count("*").alias("n")), "texts")
    # only texts with a group's smallest id, few of a large group, have to be told apart
    chosen = counts.where("first").groupBy("root").agg(F.min("text_hash").alias("chosen"))
    firsts = stored(counts.where("first").join(chosen, "root").withColumn("stays", F.col("text_hash") == F.col("chosen")), "firsts")
    others = counts.where(~F.col("first")).select(*document)
    dropped = stored(others.union(firsts.where(~F.col("stays")).select(*document)), "dropped").alias("d")
    repeated = stored(firsts.where(F.col("stays") & (F.col("n") > 1)).select(*document), "repeated").alias("d")
    same = F.col(f"t.{id_col}").eqNullSafe(F.col(f"d.{id_col}")) & (F.xxhash64(f"t.{text_col}") == F.col("d.text_hash"))
    left = docs.alias("t").join(dropped, same, "left_anti")
    once = left.alias("t").join(repeated, same, "left_anti")
    return once.union(left.alias("t").join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))


def fingerprint_links(prints: DataFrame, max_bits: int = 3, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Fingerprints connected by such steps stay connected in the links, but
    pairs that others already connect are left out: their number never exceeds
    that of the fingerprints times the blocks.
    """
    whole = F.col("bits")
    turned = F.array(
        *(
            F.struct(
                F.lit(k).alias("block"),
                F.shiftleft(whole, k * BLOCK_BITS)
                .bitwiseOR(F.shiftrightunsigned(whole, (64 - k * BLOCK_BITS) % 64) if k else whole)
                .alias("turned"),
            )
            for k in range(BLOCKS)
        )
    )
    top = F.shiftrightunsigned("turned", 64 - BLOCK_BITS)
    nodes = (
        prints.select("bits", F.explode(turned).alias("t"))
        .select("bits", "t.block", "t.turned")
        .select("block", F.lit(BLOCK_BITS).alias("depth"), top.alias("left"), top.alias("right"), "turned", "bits")
    )
    nodes = _split_large(nodes, max_bits, node_rows)
    dealt = nodes.repartition("block", "depth", "left", "right").sortWithinPartitions(*NODE, "turned")
    return dealt.mapInArrow(lambda batches: _join_tries(batches, max_bits), "a long, b long")


NODE = ("block", "depth", "left", "right")


def _split_large(nodes: DataFrame, max_bits: int, node_rows: int) -> DataFrame:
    """Replace pairs of trie nodes that hold too many fingerprints by pairs of their descendants.

    A pair goes on only while its prefixes differ in ``max_bits`` or fewer bits.
    """
    while True:
        large = stored(nodes.groupBy(*NODE).count().where(F.col("count") > node_rows).select(*NODE), "large-nodes")
        if large.isEmpty():
            return nodes
        rest = F.lit(64 - SPLIT_BITS) - F.col("depth")
        own = F.call_function("shiftrightunsigned", F.col("turned"), rest)
        of_left = F.shiftrightunsigned(own, SPLIT_BITS) == F.col("left")
        other = F.shiftleft(F.when(of_left, F.col("right")).otherwise(F.col("left")), SPLIT_BITS) + F.col("step")
        own_first = F.when(F.col("left") == F.col("right"), own <= other).otherwise(of_left)
        below = (
            nodes.join(large, list(NODE), "left_semi")
            .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit((1 << SPLIT_BITS) - 1))))
            .where(F.bit_count(own.bitwiseXOR(other)) <= max_bits)
            .select(
                "block",
                (F.col("depth") + SPLIT_BITS).alias("depth"),
                F.when(own_first, own).otherwise(other).alias("left"),
                F.when(own_first, other).otherwise(own).alias("right"),
                "turned",
                "bits",
            )
        )
        nodes = stored(nodes.join(large, list(NODE), "left_anti").select(below.columns).union(below), "nodes")


def _join_tries(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Join whole node pairs as they arrive in order; the last one may go on in the next batch."""
    kept: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([kept, table]) if kept is not None else table
        starts = _node_starts(table)
        last = int(starts[-1])
        kept = table.slice(last).combine_chunks()
        if last:
            yield _links(table.slice(0, last), starts[:-1], max_bits)
    if kept is not None:
        yield _links(kept, np.zeros(1, np.int64), max_bits)


def _node_starts(table: pa.Table) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for name in NODE:
        column = table[name].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _links(table: pa.Table, starts: np.ndarray, max_bits: int) -> pa.RecordBatch:
    turned = table["turned"].to_numpy().astype(np.uint64)
    left, right, depth = (table[name].to_numpy()[starts] for name in ("left", "right", "depth"))
    ends = np.append(starts[1:], len(turned))
    # In a pair of two nodes, the rows of the left one come first.
    prefix = turned >> np.repeat((64 - depth).astype(np.uint64), ends - starts)
    of_left = np.concatenate([[0], np.cumsum(prefix == np.repeat(left.astype(np.uint64), ends - starts))])
    middle = starts + of_left[ends] - of_left[starts]
    same = left == right
    frontier = np.stack(
        [starts, np.where(same, ends, middle), np.where(same, starts, middle), ends, np.zeros_like(starts)]
    )
    roots = trie_self_join(turned, frontier, max_bits)
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    bits = table["bits"].to_numpy()
    return pa.RecordBatch.from_arrays([pa.array(bits[linked]), pa.array(bits[roots[linked]])], ["a", "b"])


def trie_self_join(values: np.ndarray, frontier: np.ndarray, max_bits: int) -> np.ndarray:
    """Connect values that differ in ``max_bits`` or fewer bits; return each one's root position.

    A trie node is a range of the sorted ``values``.  ``frontier`` holds pairs
    of nodes as columns: start and end of the first, start and end of the
    second, and the bits in which their prefixes differ so far.  All pairs go
    down one bit at a time; a pair ends when its error budget is spent, when
    all its values are connected already, or when it is small enough to compare.
    """
    roots = np.arange(len(values))
    stack = [(64 - 1, frontier[:, (frontier[1] > frontier[0]) & (frontier[3] > frontier[2])])]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        turns = np.concatenate([[0], np.cumsum(roots[1:] != roots[:-1])])
        a0, a1, b0, b1, errors = pairs
        connected = (turns[a0] == turns[a1 - 1]) & (turns[b0] == turns[b1 - 1]) & (roots[a0] == roots[b0])
        pairs = pairs[:, ~connected]
        small = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= LEAF_PAIRS
        if small.any() or bit < 0:
            _connect(roots, *_close_pairs(values, pairs[:, small] if bit >= 0 else pairs, max_bits))
        pairs = pairs[:, ~small]
        if bit < 0 or not pairs.shape[1]:
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)])
        a0, a1, b0, b1, errors = pairs
        a, b = a1 - ones[a1] + ones[a0], b1 - ones[b1] + ones[b0]
        itself = a0 == b0
        below = np.concatenate(
            [
                np.stack([a0, a, b0, b, errors]),
                np.stack([a, a1, b, b1, errors]),
                np.stack([a0, a, b, b1, errors + 1]),
                np.stack([a, a1, b0, b, errors + 1])[:, ~itself],
            ],
            axis=1,
        )
        stack.append(
            (bit - 1, below[:, (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= max_bits)])
        )
    return roots


def _close_pairs(values: np.ndarray, pairs: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    a0, a1, b0, b1, _ = pairs
    width = b1 - b0
    area = (a1 - a0) * width
    nth = np.arange(area.sum()) - np.repeat(np.cumsum(area) - area, area)
    width = np.repeat(width, area)
    i, j = np.repeat(a0, area) + nth // width, np.repeat(b0, area) + nth % width
    near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
    return i[near], j[near]


def _connect(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the sets of ``i`` and ``j``; every root is the smallest position of its set."""
    while True:
        low, high = np.minimum(roots[i], roots[j]), np.maximum(roots[i], roots[j])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(roots, high[apart], low[apart])
        while not np.array_equal(roots, further := roots[roots]):
            roots[:] = further
        i, j = i[apart], j[apart]
