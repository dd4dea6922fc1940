"""Bank node-allocation analyses over the stay history ``node_stays``.

Tenure is per (customer, node, region), summed over closed stays: rows with
a null end or the open marker 9999-12-31 are left out, there is no ``+ 1``,
and separate visits to a node add up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.ledger import DEPOSIT, signed_amount
from casebook.functions.numeric import ratio_sql, round_ratio
from casebook.operators.percentiles import approx_percentiles, exact_percentiles
from casebook.operators.sequences import next_value_counts
from casebook.plans.ledger import CLOSING_BALANCE_SQL, closing_balance

# End date that marks the current, open stay.
OPEN_END = dt.date(9999, 12, 31)
# Percentiles of the reallocation report, and the reference's column names.
REALLOCATION_PERCENTILES = (0.5, 0.8, 0.95)
REALLOCATION_NAMES = ("reallocated_days_mean", "reallocated_days_80th", "mean_reallocated_days_95th")


def node_tenure(stays: DataFrame) -> DataFrame:
    """Closed days and stays per (customer_id, node_id, region_id)."""
    closed = stays.where(F.col("end_date").isNotNull() & (F.col("end_date") != F.lit(OPEN_END)))
    return closed.groupBy("customer_id", "node_id", "region_id").agg(
        F.sum(F.datediff("end_date", "start_date")).cast("long").alias("days"),
        F.count(F.lit(1)).alias("stays"),
    )


def unique_nodes(stays: DataFrame) -> DataFrame:
    return stays.agg(F.count_distinct("node_id").alias("unique_nodes"))


def nodes_per_region(stays: DataFrame) -> DataFrame:
    """Allocation rows with a node per region (rows, not distinct nodes)."""
    return stays.groupBy("region_id").agg(F.count("node_id").alias("node_counts"))


def customers_per_region(stays: DataFrame) -> DataFrame:
    return stays.groupBy("region_id").agg(F.count_distinct("customer_id").alias("customer_counts"))


def avg_reallocation_days(stays: DataFrame) -> DataFrame:
    """Mean tenure over all (customer, node, region) groups, rounded to whole days."""
    return node_tenure(stays).agg(
        round_ratio(F.sum("days"), F.count("days")).alias("reallocated_days_avg")
    )


def reallocation_percentiles(stays: DataFrame) -> DataFrame:
    """Interpolated median, 80th and 95th percentile of tenure per region."""
    return exact_percentiles(
        node_tenure(stays), ["region_id"], "days", REALLOCATION_PERCENTILES, REALLOCATION_NAMES
    )


def approx_reallocation_percentiles(stays: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Stored tenure values within 1% rank error, in bounded memory per region."""
    out = approx_percentiles(
        node_tenure(stays), ["region_id"], "days", REALLOCATION_PERCENTILES,
        ("days_p50", "days_p80", "days_p95"), accuracy,
    )
    return out.select("region_id", *[F.col(c).cast("long").alias(c) for c in ("days_p50", "days_p80", "days_p95")])


def approx_customers_per_region(stays: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per region.

    With relative standard deviation 0.5% the 3% bound sits six deviations
    out; HLL++ is exact-by-list for small cardinalities.
    """
    return stays.groupBy("region_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customer_estimate")
    )


def current_allocation(stays: DataFrame) -> DataFrame:
    """Each customer's open stay with the latest start (ties: smallest node, then region)."""
    open_stays = stays.where(F.col("end_date") == F.lit(OPEN_END))
    best = open_stays.groupBy("customer_id").agg(
        F.min(
            F.struct(
                (-F.unix_date("start_date")).alias("k"),
                F.col("node_id").isNull().alias("n0"),
                F.col("node_id").alias("n"),
                F.col("region_id").isNull().alias("r0"),
                F.col("region_id").alias("r"),
                F.col("start_date").alias("s"),
            )
        ).alias("b")
    )
    return best.select(
        "customer_id",
        F.col("b.r").alias("region_id"),
        F.col("b.n").alias("node_id"),
        F.col("b.s").alias("since"),
    )


def allocation_as_of(stays: DataFrame, as_of: dt.date = dt.date(2020, 3, 31)) -> DataFrame:
    """Distinct customers per (region, node) whose stay covers ``as_of``."""
    day = F.lit(as_of)
    covering = stays.where((F.col("start_date") <= day) & (F.col("end_date") >= day))
    return covering.groupBy("region_id", "node_id").agg(
        F.count_distinct("customer_id").alias("customers")
    )


def node_utilisation(stays: DataFrame) -> DataFrame:
    """Distinct customers held on each (region, node) on every day they hold any.

    The days run from the first stay start to the last dated event (the
    latest start or closed end); every day's rows equal ``allocation_as_of``
    of that day.  Each stay adds +1 on its first day and -1 the day after its
    last; summed per (region, node, customer, day) by a partial aggregate,
    their running sum is how many of the customer's stays cover the day, so
    overlapping or repeated stays count once when that number turns positive
    and leave when it returns to zero.  Those turns, summed per node and day
    and run over a per-node calendar, give the daily count.  Every window runs
    over one row per event day, so its size is bounded by the calendar, not by
    how many stays a customer has.
    """
    valid = stays.where(
        F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    )
    edges = valid.select(
        "region_id", "node_id", "customer_id", F.explode(F.array(
            F.struct(F.col("start_date").alias("day"), F.lit(1).alias("delta")),
            F.struct(F.when(F.col("end_date") != F.lit(OPEN_END), F.date_add("end_date", 1)).alias("day"),
                     F.lit(-1).alias("delta")),
        )).alias("e"),
    ).select("region_id", "node_id", "customer_id", "e.day", "e.delta").where(F.col("day").isNotNull())
    keys = ["region_id", "node_id", "customer_id"]
    per_day = edges.groupBy(*keys, "day").agg(F.sum("delta").alias("delta"))
    covering = F.sum("delta").over(
        Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = per_day.withColumn("covering", covering)
    before = F.col("covering") - F.col("delta")
    turns = counted.select(
        "region_id", "node_id", "day",
        (F.when((before == 0) & (F.col("covering") > 0), 1)
         .when((before > 0) & (F.col("covering") == 0), -1)
         .otherwise(0)).alias("delta"),
    ).where(F.col("delta") != 0)
    dated = valid.select(F.col("start_date").alias("d")).unionByName(
        valid.where(F.col("end_date") != F.lit(OPEN_END)).select(F.col("end_date").alias("d"))
    )
    horizon = dated.agg(F.max("d")).scalar()
    nodes = turns.groupBy("region_id", "node_id").agg(F.min("day").alias("first_day"))
    calendar = nodes.select(
        "region_id", "node_id", F.explode(F.sequence("first_day", horizon)).alias("day"), F.lit(0).alias("delta")
    )
    daily = turns.where(F.col("day") <= horizon).unionByName(calendar).groupBy("region_id", "node_id", "day").agg(
        F.sum("delta").alias("delta")
    )
    node_days = Window.partitionBy("region_id", "node_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    held = daily.select("region_id", "node_id", "day", F.sum("delta").over(node_days).cast("long").alias("customers"))
    return held.where(F.col("customers") > 0)


def node_transitions(stays: DataFrame) -> DataFrame:
    """Moves between consecutive stays of a customer, counted per (from_node, to_node).

    Stays are taken once each (repeated rows dropped) in (start, end, node,
    region) order.  The walk is range partitioned, so a customer with a huge
    history is spread over several tasks instead of one window partition.
    """
    rows = stays.where(F.col("node_id").isNotNull()).distinct()
    order = [
        F.col("start_date").asc(),
        F.col("end_date").asc_nulls_last(),
        F.col("node_id").asc(),
        F.col("region_id").asc_nulls_last(),
    ]
    moves = next_value_counts(rows, "customer_id", order, "node_id")
    return moves.select(
        F.col("from_v").alias("from_node"), F.col("to_v").alias("to_node"), F.col("n").alias("moves")
    )


def region_summary(stays: DataFrame, regions: DataFrame) -> DataFrame:
    """Per named region: customers, stays, nodes in use and mean closed tenure.

    The stays are aggregated to one row per region before the join, so the
    join only ever sees region-sized inputs.  Repeated stays of a customer on a
    node are counted first, so the distinct counts copy fewer rows.
    """
    held = stays.where(F.col("region_id").isNotNull()).groupBy("region_id", "node_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = held.groupBy("region_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("n").alias("stays"),
        F.count_distinct("node_id").alias("nodes"),
    )
    tenure = node_tenure(stays).groupBy("region_id").agg(
        round_ratio(F.sum("days"), F.count("days"), 1).alias("avg_tenure_days")
    )
    out = regions.join(counts, "region_id", "left").join(tenure, "region_id", "left")
    return out.select(
        "region_id",
        "region_name",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("stays", F.lit(0)).alias("stays"),
        F.coalesce("nodes", F.lit(0)).alias("nodes"),
        "avg_tenure_days",
    )


def node_deposit_volume(stays: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deposits per (region, node), each placed on every stay covering its date.

    A sweep over days instead of a range join: each stay row adds +1 on its
    first day and -1 the day after its last (none for the open marker), so
    per (customer, region, node) the running sum of these steps is how many
    stay rows cover a day.  Each customer's deposits, reduced to one row per
    day, are copied onto that customer's (region, node) pairs and weighted by
    the coverage on their day.  Every shuffle and window then carries at most
    one row per customer, node and day, however many stays or deposits a
    customer has, and no deposit is paired with stays that do not cover it.
    """
    deposits = (
        ledger.where(
            (F.col("txn_type") == F.lit(DEPOSIT)) & F.col("txn_amount").isNotNull()
            & F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull()
        )
        .groupBy("customer_id", F.col("txn_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("amount"))
    )
    covering = stays.where(
        F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    )
    keys = ["customer_id", "region_id", "node_id"]
    steps = covering.select(
        *keys, F.explode(F.array(
            F.struct(F.col("start_date").alias("day"), F.lit(1).alias("step")),
            F.struct(F.when(F.col("end_date") != F.lit(OPEN_END), F.date_add("end_date", 1)).alias("day"),
                     F.lit(-1).alias("step")),
        )).alias("e"),
    ).select(*keys, "e.day", "e.step").where(F.col("day").isNotNull())
    nodes = covering.select(*keys).distinct()
    placed = deposits.join(nodes, "customer_id")
    timeline = (
        steps.select(*keys, "day", "step", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("amount"))
        .unionByName(placed.select(*keys, "day", F.lit(0).cast("long").alias("step"), "n", "amount"))
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"), F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    )
    days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighted = timeline.withColumn("cover", F.sum("step").over(days)).where(
        (F.col("cover") > 0) & (F.col("n") > 0)
    )
    return weighted.groupBy("region_id", "node_id").agg(
        F.sum(F.col("n") * F.col("cover")).cast("long").alias("deposits"),
        F.sum(F.col("amount") * F.col("cover")).cast("long").alias("deposit_amount"),
    )


def customer_profile(stays: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per customer: current allocation, closed days, activity, balance.

    All four parts are aggregated per customer_id first, so the outer joins
    run on one row per customer and side.
    """
    alloc = current_allocation(stays).select("customer_id", "region_id", "node_id")
    closed = node_tenure(stays).groupBy("customer_id").agg(F.sum("days").alias("closed_days"))
    activity = ledger.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("txn_type") == F.lit(DEPOSIT)).alias("deposits"),
        F.sum(signed_amount()).alias("balance"),
    )
    ids = stays.select("customer_id").union(ledger.select("customer_id")).distinct()
    out = (
        ids.join(alloc, "customer_id", "left")
        .join(closed, "customer_id", "left")
        .join(activity, "customer_id", "left")
    )
    return out.select(
        "customer_id",
        "region_id",
        "node_id",
        "closed_days",
        F.coalesce("entries", F.lit(0)).alias("entries"),
        F.coalesce("deposits", F.lit(0)).alias("deposits"),
        "balance",
    )


def region_monthly_balance(stays: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per current region and month: active customers and their total balances."""
    regions = current_allocation(stays).select("customer_id", "region_id")
    rows = closing_balance(ledger).join(regions, "customer_id")
    return rows.groupBy("region_id", "end_of_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("closing_balance").alias("total_closing_balance"),
        F.coalesce(
            F.sum(F.when(F.col("closing_balance") > 0, F.col("closing_balance"))), F.lit(0)
        ).alias("positive_balance"),
    )


# DuckDB oracle SQL.

_TENURE_SQL = """
SELECT customer_id, node_id, region_id,
       CAST(sum(end_date - start_date) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS stays
FROM node_stays WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
GROUP BY customer_id, node_id, region_id
"""

NODE_TENURE_SQL = _TENURE_SQL

UNIQUE_NODES_SQL = "SELECT CAST(count(DISTINCT node_id) AS BIGINT) AS unique_nodes FROM node_stays"

NODES_PER_REGION_SQL = """
SELECT region_id, CAST(count(node_id) AS BIGINT) AS node_counts FROM node_stays GROUP BY region_id
"""

CUSTOMERS_PER_REGION_SQL = """
SELECT region_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_counts
FROM node_stays GROUP BY region_id
"""

AVG_REALLOCATION_DAYS_SQL = f"""
WITH t AS ({_TENURE_SQL})
SELECT {ratio_sql('sum(days)', 'count(days)')} AS reallocated_days_avg FROM t
"""

REALLOCATION_PERCENTILES_SQL = f"""
WITH t AS ({_TENURE_SQL})
SELECT region_id,
       quantile_cont(days, 0.5) AS reallocated_days_mean,
       quantile_cont(days, 0.8) AS reallocated_days_80th,
       quantile_cont(days, 0.95) AS mean_reallocated_days_95th
FROM t GROUP BY region_id
"""

CURRENT_ALLOCATION_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
           ORDER BY start_date DESC, node_id ASC NULLS LAST, region_id ASC NULLS LAST) AS rn
  FROM node_stays WHERE end_date = DATE '9999-12-31')
SELECT customer_id, region_id, node_id, start_date AS since FROM o WHERE rn = 1
"""

NODE_UTILISATION_SQL = """
WITH v AS (SELECT * FROM node_stays WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
                                   AND end_date IS NOT NULL AND end_date >= start_date),
b AS (SELECT min(start_date) AS lo,
             greatest(max(start_date), max(CASE WHEN end_date <> DATE '9999-12-31' THEN end_date END)) AS hi
      FROM v),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT region_id, node_id, day, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM days JOIN v ON v.start_date <= days.day AND days.day <= v.end_date
GROUP BY region_id, node_id, day
"""

ALLOCATION_AS_OF_SQL = """
SELECT region_id, node_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM node_stays WHERE start_date <= DATE '2020-03-31' AND end_date >= DATE '2020-03-31'
GROUP BY region_id, node_id
"""

NODE_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM node_stays WHERE node_id IS NOT NULL),
m AS (
  SELECT node_id AS from_node,
         lead(node_id) OVER (PARTITION BY customer_id
              ORDER BY start_date, end_date NULLS LAST, node_id, region_id NULLS LAST) AS to_node
  FROM r)
SELECT from_node, to_node, CAST(count(*) AS BIGINT) AS moves
FROM m WHERE to_node IS NOT NULL GROUP BY 1, 2
"""

REGION_SUMMARY_SQL = f"""
WITH t AS ({_TENURE_SQL}),
c AS (
  SELECT region_id, count(DISTINCT customer_id) AS customers, count(*) AS stays,
         count(DISTINCT node_id) AS nodes
  FROM node_stays WHERE region_id IS NOT NULL GROUP BY 1),
a AS (SELECT region_id, {ratio_sql('sum(days)', 'count(days)', 1)} AS avg_tenure_days
      FROM t GROUP BY 1)
SELECT r.region_id, r.region_name,
       CAST(coalesce(c.customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(c.stays, 0) AS BIGINT) AS stays,
       CAST(coalesce(c.nodes, 0) AS BIGINT) AS nodes,
       a.avg_tenure_days
FROM bank_regions r LEFT JOIN c USING (region_id) LEFT JOIN a USING (region_id)
"""

NODE_DEPOSIT_VOLUME_SQL = """
SELECT s.region_id, s.node_id, CAST(count(*) AS BIGINT) AS deposits,
       CAST(sum(l.txn_amount) AS BIGINT) AS deposit_amount
FROM ledger_entries l JOIN node_stays s
  ON l.customer_id = s.customer_id AND s.start_date <= l.txn_date AND l.txn_date <= s.end_date
WHERE l.txn_type = 'deposit' AND l.txn_amount IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_PROFILE_SQL = f"""
WITH alloc AS ({CURRENT_ALLOCATION_SQL}),
t AS ({_TENURE_SQL}),
closed AS (SELECT customer_id, CAST(sum(days) AS BIGINT) AS closed_days FROM t GROUP BY 1),
act AS (
  SELECT customer_id, count(*) AS entries, count(*) FILTER (WHERE txn_type = 'deposit') AS deposits,
         sum(CASE WHEN txn_type IS NULL THEN 0 WHEN txn_type = 'deposit' THEN txn_amount
                  ELSE -txn_amount END) AS balance
  FROM ledger_entries GROUP BY 1),
ids AS (SELECT customer_id FROM node_stays UNION SELECT customer_id FROM ledger_entries)
SELECT ids.customer_id, alloc.region_id, alloc.node_id, closed.closed_days,
       CAST(coalesce(act.entries, 0) AS BIGINT) AS entries,
       CAST(coalesce(act.deposits, 0) AS BIGINT) AS deposits,
       CAST(act.balance AS BIGINT) AS balance
FROM ids LEFT JOIN alloc USING (customer_id) LEFT JOIN closed USING (customer_id)
LEFT JOIN act USING (customer_id)
"""

REGION_MONTHLY_BALANCE_SQL = f"""
WITH alloc AS ({CURRENT_ALLOCATION_SQL}),
cb AS ({CLOSING_BALANCE_SQL})
SELECT alloc.region_id, cb.end_of_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(cb.closing_balance) AS BIGINT) AS total_closing_balance,
       CAST(coalesce(sum(CASE WHEN cb.closing_balance > 0 THEN cb.closing_balance END), 0) AS BIGINT)
         AS positive_balance
FROM cb JOIN alloc USING (customer_id)
GROUP BY 1, 2
"""
