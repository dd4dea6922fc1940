"""Where customers go next: frequent paths over storage nodes, and where they settle."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.itemsets import least_support
from casebook.plans.allocation import node_transitions
from casebook.sources.sinks import stored

MIN_SHARE = 0.05
# Spark hands a path's remaining stays to one task below this many node ids.
TASK_ITEMS = 8_000_000
# Squaring goes on until no share of the matrix changes by more than this.
SETTLED = 1e-12


def node_sequences(stays: DataFrame) -> DataFrame:
    """Each customer's node ids in the order of their stays, as (customer_id, nodes).

    Takes the stays that ``node_transitions`` takes, in the same order.  One row
    holds a customer's whole history, which grows with the days it covers and
    not with the number of customers.
    """
    last = F.coalesce(F.unix_date("end_date"), F.lit(2**31 - 1)).alias("end")
    region = F.coalesce("region_id", F.lit(2**63 - 1)).alias("region")
    rows = stays.where(F.col("node_id").isNotNull()).distinct()
    in_order = F.array_sort(F.collect_list(F.struct("start_date", last, "node_id", region)))
    return rows.groupBy("customer_id").agg(in_order.getField("node_id").alias("nodes"))


def frequent_node_paths(stays: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Node lists of any length that at least ``min_share`` of the customers pass through in this order.

    Other stays may lie between those of a path.  Returns path, length and
    customers, each customer counted once; no rows for an empty table.
    """
    sequences = stored(node_sequences(stays).select(F.transform("nodes", lambda node: F.array(node)).alias("sequence")), "paths")
    least, support = least_support(sequences.count(), min_share)
    miner = PrefixSpan(minSupport=support, maxPatternLength=2**31 - 1, maxLocalProjDBSize=TASK_ITEMS)
    found = miner.findFrequentSequentialPatterns(sequences)
    path = F.flatten("sequence")
    return found.where(F.col("freq") >= least).select(
        path.alias("path"), F.size(path).alias("length"), F.col("freq").alias("customers")
    )


def _spread(parts: DataFrame) -> DataFrame:
    """Adds up ``share`` per (start, end) and scales each start's shares to a sum of 1."""
    total = F.sum("share").over(Window.partitionBy("start"))
    return parts.groupBy("start", "end").agg(F.sum("share").alias("share")).withColumn("share", F.col("share") / total)


def long_run_nodes(stays: DataFrame) -> DataFrame:
    """Share of customers that each node holds in the long run, if they keep moving as they have so far.

    Starts with equal shares on all nodes that a move starts from or leads to;
    a node without moves from it keeps its customers.  Returns node_id and
    long_run_share, the average over all steps.

    Letting half of the customers rest in every step leaves that average as it
    is, but makes the shares settle even where customers go round in circles.
    Squaring the matrix of steps doubles the steps it stands for, so slow
    exchange between groups of nodes takes few more rounds.  The matrix has a
    row per pair of nodes, however many customers move.
    """
    moves = stored(node_transitions(stays), "moves").select(
        F.col("from_node").alias("start"), F.col("to_node").alias("end"), F.col("moves").cast("double").alias("share")
    )
    resting = moves.select(F.explode(F.array("start", "end")).alias("start")).distinct().select(
        "start", F.col("start").alias("end"), F.lit(1.0).alias("share")
    )
    steps = stored(_spread(_spread(moves).unionByName(resting)), "moves")
    while True:
        onward = steps.select(F.col("start").alias("end"), F.col("end").alias("then"), F.col("share").alias("onward"))
        twice = steps.join(onward, "end").select("start", F.col("then").alias("end"), (F.col("share") * F.col("onward")).alias("share"))
        squared = stored(_spread(twice), "moves")
        before = steps.withColumnRenamed("share", "before")
        change = F.max(F.abs(F.col("share") - F.coalesce("before", F.lit(0.0))))
        moved = squared.join(before, ["start", "end"], "left").agg(change).first()[0]
        steps = squared
        if moved is None or moved <= SETTLED:
            break
    nodes = steps.agg(F.count_distinct("start")).scalar()
    return steps.groupBy(F.col("end").alias("node_id")).agg((F.sum("share") / nodes).alias("long_run_share"))
