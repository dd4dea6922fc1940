"""Balances on two time axes: the month they belong to, and the days on which the bank knew them so.

Entries reach the store after their transaction date, some of them weeks later.
A late entry changes month-end balances that were already reported; these
versions tell what a report of any past day said.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.ledger import month_end, signed_amount, utc_date_of

FOREVER = "9999-12-31"


def balance_versions(ledger: DataFrame) -> DataFrame:
    """Every version of each month-end balance, with the first and last day on which it was known.

    An entry is known from the UTC day of its ``loaded_at`` on.  A month has
    versions from the day its first entry was known.  The last version has
    known_to 9999-12-31 and equals ``closing_balance``.

    A month's balance on a day is its latest one less everything that became
    known later.  So only entries that came after a month's first day are
    matched with it: those of the month itself, and late ones of months before.
    """
    nets = ledger.groupBy(
        "customer_id", month_end("txn_date").alias("month"), utc_date_of("loaded_at").alias("day")
    ).agg(F.sum(signed_amount()).alias("net"), F.count(signed_amount()).alias("amounts"))
    sums = [F.coalesce(F.sum("net"), F.lit(0)).alias("balance"), F.sum("amounts").alias("amounts")]
    customer = Window.partitionBy("customer_id")
    so_far = customer.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    later = customer.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    months = (
        nets.groupBy("customer_id", "month")
        .agg(F.min("day").alias("first_day"), *sums)
        .select(
            "customer_id",
            "month",
            "first_day",
            F.sum("balance").over(so_far).alias("balance"),
            F.sum("amounts").over(so_far).alias("amounts"),
            F.min("first_day").over(later).alias("next_first_day"),
        )
    )
    dated = nets.join(months.select("customer_id", "month", "first_day", "next_first_day"), ["customer_id", "month"])
    own = dated.where(F.col("day") > F.col("first_day")).select("customer_id", "month", "day", "net", "amounts")
    late = dated.where(F.col("day") > F.col("next_first_day")).alias("e")
    starts = months.select("customer_id", "month", "first_day").alias("m")
    after = (
        (F.col("e.customer_id") == F.col("m.customer_id"))
        & (F.col("m.month") > F.col("e.month"))
        & (F.col("m.first_day") < F.col("e.day"))
    )
    carried = late.join(starts, after).select("m.customer_id", "m.month", "e.day", "e.net", "e.amounts")
    first = months.select("customer_id", "month", F.col("first_day").alias("day"), F.lit(0).alias("net"), F.lit(0).alias("amounts"))
    days = own.union(carried).union(first).groupBy("customer_id", "month", "day").agg(*sums)

    month = Window.partitionBy("customer_id", "month").orderBy("day")
    unknown = month.rowsBetween(1, Window.unboundedFollowing)
    left = lambda name: F.col(f"m.{name}") - F.coalesce(F.sum(f"d.{name}").over(unknown), F.lit(0))
    known = (
        days.alias("d")
        .join(months.alias("m"), ["customer_id", "month"])
        .select("customer_id", "month", "day", F.when(left("amounts") > 0, left("balance")).alias("closing_balance"))
    )
    before = F.lag("closing_balance").over(month)
    is_new = (F.row_number().over(month) == 1) | ~F.col("closing_balance").eqNullSafe(before)
    changes = known.withColumn("is_new", is_new).where("is_new")
    return changes.select(
        "customer_id",
        F.col("month").alias("end_of_month"),
        "closing_balance",
        F.col("day").alias("known_from"),
        F.coalesce(F.date_sub(F.lead("day").over(month), 1), F.lit(FOREVER).cast("date")).alias("known_to"),
    )


def balances_as_known(versions: DataFrame, day: str) -> DataFrame:
    """The month-end balances that a report of ``day`` (yyyy-mm-dd) showed."""
    return versions.where(F.lit(day).cast("date").between(F.col("known_from"), F.col("known_to"))).select(
        "customer_id", "end_of_month", "closing_balance"
    )


# Every load day's balances in full, then runs of equal ones.
BALANCE_VERSIONS_SQL = """
WITH e AS (
  SELECT customer_id, last_day(txn_date) AS m, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN txn_type IS NULL THEN 0 WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END AS amount
  FROM ledger_entries),
d AS (SELECT DISTINCT customer_id, day FROM e),
known AS (
  SELECT d.customer_id, d.day, m, sum(sum(amount)) OVER (PARTITION BY d.customer_id, d.day ORDER BY m) AS balance
  FROM d JOIN e ON e.customer_id = d.customer_id AND e.day <= d.day GROUP BY 1, 2, 3),
runs AS (
  SELECT *, lag(balance) OVER w IS DISTINCT FROM balance OR row_number() OVER w = 1 AS is_new
  FROM known WINDOW w AS (PARTITION BY customer_id, m ORDER BY day))
SELECT customer_id, m AS end_of_month, CAST(balance AS BIGINT) AS closing_balance, day AS known_from,
       coalesce(CAST(lead(day) OVER (PARTITION BY customer_id, m ORDER BY day) - 1 AS DATE), DATE '9999-12-31') AS known_to
FROM runs WHERE is_new
"""
