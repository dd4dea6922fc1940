"""A Merkle manifest: one digest for a whole dataset, and a short proof for every row.

Every row is hashed to a leaf.  The leaves of a tree (say, of a language) are
ordered, and runs of neighbours are hashed together, level by level, until one
digest is left.  The trees' digests are joined the same way to the root.  Who
holds the root can check a single row from the digests beside its path.

Levels are computed by windows over the leaves: a node stands on the row of its
first leaf, so its neighbours on level ``l`` lie a fixed ``fanout ** l`` rows
away.  A window never holds more than ``fanout ** HEIGHT`` rows; the digests of
these blocks are the leaves of the next pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.sources.sinks import stored

#: Most levels that one pass computes.
HEIGHT = 10
#: Per level, the digests before and after a node in its run.
STEPS = "array<struct<before string, after string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of all parts, joined."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def proof_digests(steps: Column) -> Column:
    """All digests beside a path, level by level, left to right."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(steps, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def merkle_manifest(
    rows: DataFrame,
    fields: Sequence[str],
    tree_col: str,
    order_col: str,
    fanout: int = 2,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Leaf, path and root of every row.

    Returns ``order_col``, ``leaf``, ``subroot`` (the digest of the row's
    tree), ``root``, ``steps`` (the digests beside the path, see
    ``proof_digests`` and ``folded``) and the columns of ``extra``, which are
    computed from the input row.  Rows of one tree ascend by ``order_col``,
    nulls first, equal ones by leaf; trees ascend by name, a null name first.
    Repeated rows are leaves of their own.  An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    extra = extra or {}
    leaves = rows.select(
        name.alias("tree"),
        F.col(order_col).alias("place"),
        leaf_digest(*map(F.col, fields)).alias("node"),
        F.struct(F.lit(True).alias("_"), *(column.alias(key) for key, column in extra.items())).alias("extra"),
    )
    numbered, most = _numbered(stored(leaves, "leaves"), "place", "node")
    paths, tops = _paths(numbered, most, fanout)
    subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "node", F.lit(None).alias("extra"))
    ranked, trees = _numbered(subroots, "place")
    above, _ = _paths(ranked, trees, fanout)
    above = stored(above.select(F.col("place").alias("tree"), F.col("top").alias("root"), F.col("steps").alias("rest")), "roots")
    return paths.join(above, "tree").select(
        F.col("place").alias(order_col),
        F.col("node").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("steps", "rest").alias("steps"),
        *(F.col("extra")[key].alias(key) for key in extra),
    )


def _numbered(nodes: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Number the nodes of every tree from 0 (``at``) and count them (``total``); also the largest count.

    Rows are sorted in ranges, so a tree of any size is spread over tasks; the
    count of each range gives the first number of the next one.
    """
    ranges = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id()
    by = ["tree", *order]
    ordered = nodes.repartitionByRange(ranges, *by).sortWithinPartitions(*by)
    ordered = stored(ordered.select("*", row.alias("row")).withColumn("range", F.shiftright("row", 33)), "ordered")
    counts = ordered.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    starts = stored(
        counts.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total")),
        "ranges",
    )
    most = starts.agg(F.max("total")).first()[0] or 0
    at = F.col("row") + F.col("shift")
    return ordered.join(starts, ["tree", "range"]).select("tree", at.alias("at"), "total", "place", "node", "extra"), most


def _paths(nodes: DataFrame, most: int, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Every node with its ``steps`` to the ``top`` of its tree, and the top node of every tree."""
    if most <= 1:
        return nodes.select("*", F.array().cast(STEPS).alias("steps"), F.col("node").alias("top")), nodes
    height = next((h for h in range(1, HEIGHT) if fanout**h >= most), HEIGHT)
    width = fanout**height
    levels = _climbed(nodes.withColumn("block", F.floor(F.col("at") / width)), fanout, height)
    parents = levels.where(F.col("at") % width == 0).select(
        "tree",
        F.col("block").alias("at"),
        F.ceil(F.col("total") / width).alias("total"),
        F.lit(None).alias("place"),
        F.col("above").alias("node"),
        F.lit(None).alias("extra"),
    )
    upper, tops = _paths(stored(parents, "parents"), -(-most // width), fanout)
    upper = upper.select("tree", F.col("at").alias("block"), F.col("steps").alias("rest"), "top")
    joined = levels.join(stored(upper, "paths"), ["tree", "block"])
    return joined.select(*nodes.columns, F.concat("steps", "rest").alias("steps"), "top"), tops


def _climbed(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """Add the ``steps`` of ``height`` levels, and on each block's first row the digest ``above`` them."""
    rows = Window.partitionBy("tree", "block").orderBy("at")
    node, columns = F.col("node"), list(nodes.columns)
    for level in range(height):
        span = fanout**level
        number, count = F.floor(F.col("at") / span), F.ceil(F.col("total") / span)
        slot = number % fanout
        run = F.least(F.lit(fanout), count - number + slot)
        beside = nodes.select(
            "*",
            node.alias("_node"),
            *(F.lag(node, i * span).over(rows).alias(f"_lag{i}") for i in range(1, fanout)),
            *(F.lead(node, i * span).over(rows).alias(f"_lead{i}") for i in range(1, fanout)),
        )
        before = [F.when(slot >= i, F.col(f"_lag{i}")).otherwise("") for i in range(fanout - 1, 0, -1)]
        after = [F.when(slot + i < run, F.col(f"_lead{i}")).otherwise("") for i in range(1, fanout)]
        step = F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after"))
        parent = F.when(count > 1, digest(F.col("_node"), *after)).otherwise(F.col("_node"))
        nodes = beside.select(
            *columns,
            F.when(F.col("at") % span == 0, step).alias(f"step{level}"),
            F.when(F.col("at") % (span * fanout) == 0, parent).alias("above"),
        )
        columns.append(f"step{level}")
        node = F.col("above")
    # a node's step holds for all leaves below it, the rows that follow its first one
    steps = F.array(*(F.last(f"step{level}", ignorenulls=True).over(rows) for level in range(height)))
    levels = sum(F.when(F.col("total") > fanout**level, 1).otherwise(0) for level in range(height))
    return nodes.select(*columns[:-height], "above", F.slice(steps, 1, levels).alias("steps"))
