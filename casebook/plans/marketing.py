"""Digital marketing: funnels and sessions in the users' events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.ledger import ntz_epoch_micros

FUNNEL = ("view", "click", "signup", "purchase")
FUNNEL_WITHIN = dt.timedelta(hours=24)
SESSION_GAP = dt.timedelta(minutes=30)
PURCHASE = "purchase"
OFFICE_TIME = "America/New_York"


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def funnel(events: DataFrame, steps: Sequence[str] = FUNNEL, within: dt.timedelta = FUNNEL_WITHIN) -> DataFrame:
    """Users that go through ``steps`` in this order, each strictly later than the one before, all ``within`` a time.

    Returns a row per step, also when nobody reaches it: step (from 1),
    event_type, users and percent_of_previous.  Other events may lie between;
    events without a user, time or type are ignored.

    Of all ways to reach an event, the one that started last has most time left,
    so each event only keeps that start.  A way never spans more than ``within``:
    events are looked at in blocks of twice that time, which overlap, so a user
    with very many events is spread over tasks.
    """
    span = _micros(within) + 1
    at = ntz_epoch_micros("ts")
    block = F.floor(F.col("at") / span)
    rows = (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .where(F.col("event_type").isin(*steps))
        .select("user_id", at.alias("at"), "event_type")
        .distinct()
        .select("*", F.explode(F.array(block - 1, block)).alias("block"))
    )
    before = Window.partitionBy("user_id", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    reached = F.lit(0)
    for number, step in enumerate(steps, 1):
        start = F.col("at") if number == 1 else F.max("start").over(before)
        in_time = (F.col("event_type") == step) & (F.col("at") - F.col("found") < span)
        rows = rows.withColumn("found", start).withColumn("start", F.when(in_time, F.col("found")))
        rows = rows.withColumn(f"step{number}", F.col("start").isNotNull())
        reached = F.when(F.col(f"step{number}"), number).otherwise(reached)
    users = rows.groupBy("user_id").agg(F.max(reached).alias("reached"))
    counts = users.agg(*(F.count_if(F.col("reached") >= number).alias(f"users{number}") for number in range(1, len(steps) + 1)))
    table = []
    for number, step in enumerate(steps, 1):
        now, previous = F.col(f"users{number}"), F.col(f"users{number - 1}") if number > 1 else F.lit(None).cast("long")
        share = F.when(previous > 0, 100 * now / previous)
        table.append(F.struct(F.lit(number).alias("step"), F.lit(step).alias("event_type"), now.alias("users"), share.alias("percent_of_previous")))
    return counts.select(F.inline(F.array(*table)))


def sessions(events: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Each user's events, cut where ``gap`` or more passes without one.

    Returns user_id, session_start and session_end (first and last event),
    events and purchases.  Events without a user or time are ignored.
    """
    # Spark joins windows that touch, so an event exactly ``gap`` later needs one microsecond less
    window = F.session_window("ts", f"{_micros(gap) - 1} microseconds")
    return (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("user_id", window)
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
        )
        .drop("session_window")
    )


def joined_sessions(parts: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Sessions of all events together, from the ``sessions`` of each part of them.

    A part's session is joined to those that start less than ``gap`` after its end.
    """
    start, end = ntz_epoch_micros("session_start"), ntz_epoch_micros("session_end")
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    earlier = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    is_new = F.coalesce(start - earlier >= _micros(gap), F.lit(True))
    numbered = parts.withColumn("is_new", is_new.cast("int")).withColumn("session", F.sum("is_new").over(order))
    return (
        numbered.groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("session")
    )


def daily_activity(events: DataFrame, time_zone: str = OFFICE_TIME) -> DataFrame:
    """Active users, new users, purchases and their value per calendar day in ``time_zone``.

    ``ts`` is read as UTC, whatever the session's time zone; events without it are
    left out.  Returns local_date, active_users, new_users (without an event on an
    earlier day), purchases and purchase_value.  Events are summed per user and
    day first, so a user's window holds a row per day.
    """
    local = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), F.col("ts")))
    bought = F.col("event_type") == PURCHASE
    per_user = events.where("ts IS NOT NULL").groupBy("user_id", local.alias("local_date")).agg(
        F.count_if(bought).alias("purchases"), F.sum(F.when(bought, F.col("value"))).alias("value")
    )
    is_new = F.col("local_date") == F.min("local_date").over(Window.partitionBy("user_id"))
    return (
        per_user.withColumn("is_new", is_new & F.col("user_id").isNotNull())
        .groupBy("local_date")
        .agg(
            F.count("user_id").alias("active_users"),
            F.count_if("is_new").alias("new_users"),
            F.sum("purchases").alias("purchases"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("purchase_value"),
        )
    )


DAILY_ACTIVITY_SQL = """
WITH e AS (SELECT *, CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS d FROM events WHERE ts IS NOT NULL),
f AS (SELECT user_id, min(d) AS first FROM e GROUP BY 1)
SELECT d AS local_date, count(DISTINCT e.user_id) AS active_users, count(DISTINCT f.user_id) AS new_users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_value
FROM e LEFT JOIN f ON f.user_id = e.user_id AND f.first = e.d GROUP BY 1
"""

# Every combination of a user's events, one join per step.
FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id AS u, ts AS t, event_type AS k FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT * FROM e WHERE k = 'view'), c AS (SELECT * FROM e WHERE k = 'click'),
s AS (SELECT * FROM e WHERE k = 'signup'), p AS (SELECT * FROM e WHERE k = 'purchase'),
n AS (
  SELECT 1 AS step, 'view' AS event_type, count(DISTINCT u) AS users FROM v UNION ALL
  SELECT 2, 'click', count(DISTINCT v.u) FROM v JOIN c ON c.u = v.u AND c.t > v.t AND c.t <= v.t + INTERVAL 24 HOUR UNION ALL
  SELECT 3, 'signup', count(DISTINCT v.u) FROM v JOIN c ON c.u = v.u AND c.t > v.t
    JOIN s ON s.u = v.u AND s.t > c.t AND s.t <= v.t + INTERVAL 24 HOUR UNION ALL
  SELECT 4, 'purchase', count(DISTINCT v.u) FROM v JOIN c ON c.u = v.u AND c.t > v.t
    JOIN s ON s.u = v.u AND s.t > c.t JOIN p ON p.u = v.u AND p.t > s.t AND p.t <= v.t + INTERVAL 24 HOUR)
SELECT step, event_type, users, 100.0 * users / nullif(lag(users) OVER (ORDER BY step), 0) AS percent_of_previous FROM n
"""

SESSIONS_SQL = """
WITH e AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 30 MINUTE AS goes_on
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM n GROUP BY user_id, session
"""
