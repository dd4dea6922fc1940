"""The bank's customers over time: growth of the active base, storage allowances, allocation conflicts.

Every window runs over one customer's distinct days or months, so its size is
bounded by the calendar however many entries a customer has.
"""

from __future__ import annotations

from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.ledger import month_start, signed_amount
from casebook.plans.ledger import running_balance

AVERAGE_DAYS = 30
# Ledger entries whose customers' daily balances one task works out.
TASK_ENTRIES = 100_000


def customer_base_growth(ledger: DataFrame) -> DataFrame:
    """New, retained, returning and lapsed customers of every month of the ledger.

    A customer is active in a month with an entry.  A lapse counts in the month
    after the last active one.  An empty ledger gives no rows.
    """
    order = Window.partitionBy("customer_id").orderBy("month")
    active = (
        ledger.select("customer_id", month_start("txn_date").alias("month"))
        .distinct()
        .withColumn("before", F.lag("month").over(order))
        .withColumn("after", F.lead("month").over(order))
    )
    following = F.add_months("month", 1)
    retained = F.coalesce(F.col("before") == F.add_months("month", -1), F.lit(False))
    kind = F.when(F.col("before").isNull(), "new").when(retained, "retained").otherwise("returning")
    lapse = F.when(F.col("after").isNull() | (F.col("after") > following), F.struct(following.alias("month"), F.lit("lapsed").alias("kind")))
    events = active.select(F.explode(F.array(F.struct("month", kind.alias("kind")), lapse)).alias("e")).where("e IS NOT NULL")
    counts = events.groupBy("e.month").agg(
        F.count_if(F.col("e.kind") != "lapsed").alias("active"),
        *(F.count_if(F.col("e.kind") == k).alias(k) for k in ("new", "retained", "returning", "lapsed")),
    )
    months = ledger.agg(month_start(F.min("txn_date")).alias("a"), month_start(F.max("txn_date")).alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.join(counts, "month", "left").select(
        F.col("month").alias("transaction_month"),
        *(F.coalesce(k, F.lit(0)).alias(f"{k}_customers") for k in ("active", "new", "retained", "returning", "lapsed")),
    )


def data_allocation(ledger: DataFrame, days: int = AVERAGE_DAYS) -> DataFrame:
    """Storage needed in each month if every customer gets one unit per unit of money in.

    The money in is the balance at the end of the previous month, the mean
    balance of the last ``days`` days, or the day's balance; below zero it
    grants nothing.  A month needs its busiest day's total.

    A customer's allowances only change on days with entries and in the ``days``
    days after them.  Those changes, summed by day, add up to the totals.  Means
    are held as whole multiples of 1 / lcm(1..days), so the sums are exact.
    """
    unit = lcm(*range(1, days + 1))
    entries = ledger.groupBy("customer_id", F.unix_date("txn_date").alias("day")).agg(F.sum(signed_amount()).alias("net"))
    # An entry brings up to 2 * days days, which Spark doesn't foresee when it sizes the tasks.
    entries = entries.repartition(ledger.count() // TASK_ENTRIES + 1, "customer_id")
    order = Window.partitionBy("customer_id").orderBy("day")
    spans = running_balance(entries, "day").withColumn("next", F.lead("day").over(order))
    # Days near an entry: those whose mean moves, and those that later means look back on.
    start, end = F.col("day"), F.coalesce(F.col("next") - 1, F.col("day") + days - 1)
    near = F.when(end - start < 2 * days, F.sequence(start, end)).otherwise(
        F.concat(F.sequence(start, start + days - 1), F.sequence(end - days + 2, end))
    )
    daily = spans.select("customer_id", F.explode(near).alias("day"), F.col("closing_balance").alias("balance"))
    recent = order.rangeBetween(1 - days, 0)
    scale = F.call_function("div", F.lit(unit), F.count("balance").over(recent)).cast("decimal(17,0)")
    mean = F.sum("balance").over(recent).cast("decimal(20,0)") * scale
    granted = daily.select(
        "customer_id", "day",
        F.greatest(F.coalesce("balance", F.lit(0)), F.lit(0)).alias("running"),
        F.greatest(F.coalesce(mean, F.lit(0)), F.lit(0)).alias("average"),
    )
    change = lambda c: F.col(c) - F.coalesce(F.lag(c).over(order), F.lit(0))
    changes = (
        granted.select("day", change("running").alias("running"), change("average").alias("average"))
        .groupBy("day")
        .agg(F.sum("running").alias("running"), F.sum("average").alias("average"))
    )
    calendar = ledger.agg(month_start(F.min("txn_date")).alias("a"), F.last_day(F.max("txn_date")).alias("b")).select(
        F.explode(F.sequence(F.unix_date("a"), F.unix_date("b"))).alias("day")
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = calendar.join(changes, "day", "left").select(
        "day",
        F.last_day(F.date_from_unix_date("day")).alias("end_of_month"),
        F.coalesce(F.sum("running").over(so_far), F.lit(0)).alias("running"),
        F.coalesce(F.sum("average").over(so_far), F.lit(0)).alias("average"),
    )
    months = totals.groupBy("end_of_month").agg(
        F.max("running").alias("running"), F.max("average").alias("average"), F.max_by("running", "day").alias("closing")
    )
    return months.select(
        "end_of_month",
        F.lag("closing", 1, 0).over(Window.orderBy("end_of_month")).cast("long").alias("previous_month_storage"),
        (F.col("average").cast("double") / F.lit(float(unit))).alias("average_storage"),
        F.col("running").cast("long").alias("running_storage"),
    )


def allocation_conflicts(stays: DataFrame) -> DataFrame:
    """Runs of days on which a customer has no stay (``gap``) or several (``overlap``).

    Only days between a customer's first and last stay count; repeated rows are
    one stay.  Starts and ends, summed by day, give the number of stays on
    every day without comparing stays with each other.
    """
    valid = stays.where(F.col("end_date") >= F.col("start_date")).distinct()
    turn = lambda day, step: F.struct(day.alias("day"), F.lit(step).alias("step"))
    turns = F.array(turn(F.unix_date("start_date"), 1), turn(F.unix_date("end_date") + 1, -1))
    steps = (
        valid.select("customer_id", F.explode(turns).alias("t"))
        .groupBy("customer_id", F.col("t.day").alias("day"))
        .agg(F.sum("t.step").alias("step"))
        .where("step <> 0")
    )
    order = Window.partitionBy("customer_id").orderBy("day")
    held = F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        steps.withColumn("held", held)
        .withColumn("issue", F.when(F.col("held") == 0, "gap").when(F.col("held") > 1, "overlap"))
        .withColumn("before", F.lag("issue").over(order))
        .where(~F.col("issue").eqNullSafe(F.col("before")))
        .withColumn("next", F.lead("day").over(order))
        .where("issue IS NOT NULL AND next IS NOT NULL")
        .select(
            "customer_id",
            "issue",
            F.date_from_unix_date("day").alias("first_day"),
            F.date_from_unix_date(F.col("next") - 1).alias("last_day"),
            (F.col("next") - F.col("day")).cast("long").alias("days"),
        )
    )
