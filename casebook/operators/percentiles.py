"""Percentiles per group: exact with interpolation, or rank-bounded approximate.

Exact percentiles do not hold a group's values in one aggregation buffer, nor
one group's values in one window partition.  The values are first reduced to
a histogram ``(group, value, count)`` by a partial aggregate (so repeated
values of a hot group collapse map-side).  Each histogram row then falls in
one of ``BUCKETS`` equal-width buckets of the value range; the bucket is a
monotone function of the value, so buckets hold consecutive values.  Bucket
totals and their running sum per group (at most ``BUCKETS`` rows per group)
give each bucket's first rank, and a running count inside each (group,
bucket) gives every value's exact rank.  The two order statistics around each
position ``p * (n - 1)`` are then picked by an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Equal-width value buckets per group for exact percentiles.
BUCKETS = 65536


def _on(groups: Sequence[str], extra: Sequence[str], left: DataFrame, right: DataFrame):
    """Join condition: ``groups`` equal with nulls matching, ``extra`` plainly equal."""
    cond = [left[g].eqNullSafe(right[f"_k_{g}"]) for g in groups]
    cond += [left[c] == right[f"_k_{c}"] for c in extra]
    return cond


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentages: Sequence[float],
    names: Sequence[str],
    buckets: int = BUCKETS,
) -> DataFrame:
    """Linear-interpolated percentiles (``percentile_cont``) of ``value_col`` per group.

    For sorted values v0..v(n-1), percentile p is v[lo] + (r - lo) * (v[lo+1] - v[lo])
    with r = p * (n - 1) and lo = floor(r).  Null values are ignored; a group
    with no values gets no row.
    """
    groups = list(group_cols)
    hist = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*groups, F.col(value_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    span = hist.agg(
        F.struct(F.min("_v").cast("double").alias("lo"), F.max("_v").cast("double").alias("hi"))
    ).scalar()
    lo = span.getField("lo")
    width = span.getField("hi") - lo
    scale = F.when(width > 0, F.lit(float(buckets - 1)) / width).otherwise(F.lit(0.0))
    placed = hist.withColumn("_b", F.floor((F.col("_v").cast("double") - lo) * scale).cast("long"))
    totals = placed.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bc"))
    per_group = Window.partitionBy(*groups)
    starts = totals.select(
        *[F.col(g).alias(f"_k_{g}") for g in groups], F.col("_b").alias("_k__b"),
        (F.sum("_bc").over(per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_bc")).alias("_base"),
        F.sum("_bc").over(per_group).alias("_n"),
    )
    based = placed.join(starts, _on(groups, ["_b"], placed, starts)).drop(
        *[f"_k_{g}" for g in groups], "_k__b"
    )
    in_bucket = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = based.withColumn("_hi", F.col("_base") + F.sum("_c").over(in_bucket)).withColumn(
        "_lo", F.col("_hi") - F.col("_c")
    )
    aggs = []
    for i, p in enumerate(percentages):
        r = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        k = F.floor(r)
        # the value whose rank range [_lo, _hi) holds rank k, and rank k + 1
        at_k = (F.col("_lo") <= k) & (k < F.col("_hi"))
        at_k1 = (F.col("_lo") <= k + 1) & (k + 1 < F.col("_hi"))
        ranked = ranked.withColumn(f"_f{i}", r - k)
        aggs += [
            F.max(F.when(at_k, F.col("_v"))).alias(f"_a{i}"),
            F.max(F.when(at_k1, F.col("_v"))).alias(f"_b{i}"),
            F.max(f"_f{i}").alias(f"_frac{i}"),
        ]
    picked = ranked.groupBy(*groups).agg(*aggs)
    outs = []
    for i, name in enumerate(names):
        a = F.col(f"_a{i}").cast("double")
        b = F.coalesce(F.col(f"_b{i}").cast("double"), a)
        outs.append((a + F.col(f"_frac{i}") * (b - a)).alias(name))
    return picked.select(*groups, *outs)


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentages: Sequence[float],
    names: Sequence[str],
    accuracy: int = 1000,
) -> DataFrame:
    """Rank-bounded percentiles in bounded memory, one stored value each.

    Uses Spark's ``percentile_approx`` (a Greenwald-Khanna summary per group
    and partition, merged); with ``accuracy`` A the rank error is at most n / A.
    """
    est = F.percentile_approx(value_col, list(percentages), accuracy).alias("_q")
    out = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(est)
    return out.select(
        *group_cols, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )
