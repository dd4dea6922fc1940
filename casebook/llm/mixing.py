"""Mixing document sources to target weights by hash thresholds, without a sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.sources.sinks import stored
from casebook.llm.words import word_count

#: A source gives at most this many times its own size.
MAX_REPEATS = 3
#: Documents are placed by a 60-bit hash, which is resolved 10 bits at a time.
HASH_BITS = 60
LEVEL_BITS = 10
LEVELS = 3
SEED = 17


def mix_plan(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How much each source gives to a mix as large as all documents together.

    Sources in code-point order, null last, take ``weights`` in turn.  Returns
    one row per ``source`` with ``source_size`` (words; 0 for a null text),
    ``target`` (words wanted from it), ``whole`` (how often each of its
    documents is taken) and ``threshold``: documents placed below it are taken
    once more, and so are those at the places ``fillers``, which bring the source
    nearer to its target.  An empty table gives no rows.
    """
    measured = stored(
        docs.select(
            F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), place(F.col(id_col)).alias("place")
        ),
        "sizes",
    )
    return stored(_thresholds(measured, source_targets(measured, weights)), "mix-plan")


def place(document: Column) -> Column:
    """A document's place on the hash line.

    It depends on the id alone, so a rerun takes the same documents, and a
    larger target keeps those of a smaller one.  Rows with the same id are
    taken or left together.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), document), 64 - HASH_BITS)


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The columns of ``docs`` in a struct ``doc``, that of the plan in ``plan``, and ``copies`` (0 to 3)."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return rows.join(
        plan.select(F.struct("*").alias("plan")), F.col(f"doc.{source_col}").eqNullSafe(F.col("plan.source"))
    ).withColumn(
        "copies", F.col("plan.whole") + _taken_again(place(F.col(f"doc.{id_col}")), "plan.").cast("int")
    )


def _taken_again(at: Column, plan: str) -> Column:
    return (at < F.col(f"{plan}threshold")) | F.array_contains(f"{plan}fillers", at)


def source_targets(measured: DataFrame, weights: Sequence[int]) -> DataFrame:
    """``source``, ``source_size``, ``target``: all sizes shared by weight, none above three times its source.

    What a capped source leaves over is shared among the others by weight until
    none is above its cap.  The driver only sees sums.
    """
    spark = measured.sparkSession
    totals = stored(measured.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    ordered = totals.orderBy(F.asc_nulls_last("source")).rdd.zipWithIndex()
    totals = stored(
        spark.createDataFrame(
            ordered.map(lambda pair: (pair[0][0], pair[0][1], weights[pair[1] % len(weights)])),
            "source string, source_size long, weight long",
        ),
        "weights",
    )
    cap = F.col("source_size") * MAX_REPEATS
    everything = totals.agg(F.sum("source_size")).first()[0] or 0
    share, capped = 0.0, None
    while True:
        above = F.col("weight") * F.lit(share) > cap
        n, held, free = totals.agg(
            F.count_if(above), F.sum(F.when(above, cap).otherwise(0)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if n == capped or not free:
            break
        share, capped = (everything - held) / free, n
    return totals.select("source", "source_size", F.least(F.col("weight") * F.lit(share), cap.cast("double")).alias("target"))


def _thresholds(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``whole``, the times that all documents are taken, and ``threshold`` for the rest of the target.

    A histogram of sizes by hash bucket shows in which bucket the budget is
    spent; only that one is cut into finer buckets at the next level.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    state = targets.withColumn("whole", F.floor(ratio).cast("int")).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("prefix")
    )
    for level in range(1, LEVELS + 1):
        state = stored(_refine(measured, state, HASH_BITS - level * LEVEL_BITS), "mix-level")
    state = state.select(
        "source", "source_size", "target", "whole", "budget",
        F.shiftleft("prefix", HASH_BITS - LEVELS * LEVEL_BITS).alias("threshold"),
        F.array().cast("array<long>").alias("fillers"),
    )
    for over in (False, False, True):
        state = stored(_fill(measured, state, over), "mix-filler")
    return state.drop("budget")


def _fill(measured: DataFrame, state: DataFrame, over: bool) -> DataFrame:
    """Take one more document per source: the one that comes nearest to what is left of its budget.

    Unless ``over`` is set, it must fit.  A source that no document helps keeps its state.
    """
    left = F.abs(F.col("budget") - F.col("size"))
    helps = (left < F.col("budget")) if over else (F.col("size") > 0) & (F.col("size") <= F.col("budget"))
    found = (
        measured.alias("m")
        .join(state.alias("s"), F.col("m.source").eqNullSafe(F.col("s.source")))
        .where(helps & ~_taken_again(F.col("place"), "s."))
        .groupBy(F.col("m.source").alias("source"))
        .agg(F.min(F.struct(left.alias("left"), "place", "size")).alias("filler"))
    )
    return (
        state.alias("s")
        .join(found.alias("f"), F.col("s.source").eqNullSafe(F.col("f.source")), "left")
        .select(
            "s.source", "source_size", "target", "whole",
            (F.col("budget") - F.coalesce("filler.size", F.lit(0))).alias("budget"),
            "threshold",
            F.when(F.col("filler").isNull(), F.col("fillers")).otherwise(F.array_append("fillers", F.col("filler.place"))).alias("fillers"),
        )
    )


def _refine(measured: DataFrame, state: DataFrame, shift: int) -> DataFrame:
    bucket: Column = F.shiftright("place", shift)
    sizes = (
        measured.alias("m")
        .join(
            state.select("source", "prefix").alias("s"),
            F.col("m.source").eqNullSafe(F.col("s.source")) & (F.shiftright("place", shift + LEVEL_BITS) == F.col("prefix")),
        )
        .groupBy(F.col("m.source").alias("source"), bucket.alias("bucket"))
        .agg(F.sum("size").alias("bucket_size"))
    )
    before = F.sum("bucket_size").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("bucket_size")
    boundary = (
        sizes.withColumn("before", before)
        .alias("b")
        .join(state.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
        .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("b.bucket_size")))
        .select(F.col("b.source").alias("source"), "bucket", "before")
    )
    return (
        state.alias("s")
        .join(boundary.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source")), "left")
        .select(
            "s.source",
            "source_size",
            "target",
            "whole",
            (F.col("budget") - F.coalesce("before", F.lit(0))).alias("budget"),
            F.coalesce("bucket", F.shiftleft("prefix", LEVEL_BITS)).alias("prefix"),
        )
    )
