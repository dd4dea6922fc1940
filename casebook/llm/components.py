"""Connected components of a graph given as links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.sources.sinks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``; order, repeats and
    self-links do not matter, and rows with a null are ignored.  The result has
    one row per node that has a link to another one: ``node``, ``component``
    (itself a node; a component's smallest node has no row of its own).

    Each pass links all larger neighbours of a node to its smallest neighbour,
    then does the same among smaller neighbours, which shrinks every component
    to a star in a few passes.  Hubs are only ever aggregated or joined, so a
    node with very many links is spread over tasks.
    """
    pairs = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
        if state == before:
            return pairs.withColumnRenamed("low", "component")
        before = state
        pairs = stored(_towards_smaller(_towards_larger(pairs)).distinct(), "links")


def _towards_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select(F.col("low").alias("node"), F.col("node").alias("low")))
    centre = both.groupBy("node").agg(F.min("low").alias("centre"))
    return (
        both.where(F.col("low") > F.col("node"))
        .join(centre, "node")
        .select(F.col("low").alias("node"), F.least("centre", "node").alias("low"))
    )


def _towards_smaller(pairs: DataFrame) -> DataFrame:
    centre = pairs.groupBy("node").agg(F.min("low").alias("centre"))
    nearest = F.col("low") == F.col("centre")
    return pairs.join(centre, "node").select(
        F.when(nearest, F.col("node")).otherwise(F.col("low")).alias("node"), F.col("centre").alias("low")
    )
