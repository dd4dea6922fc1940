"""How long stays on a node last when some of them haven't ended yet.

A mean over closed stays is too short: long stays are the ones still open.  The
product-limit estimate counts an open stay among those at risk for as long as
it has been watched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)


def stay_survival(stays: DataFrame) -> DataFrame:
    """Per region and length at which stays ended: the share of stays that last longer.

    Returns region_id, days, at_risk (stays of that length or longer), ended
    (of exactly that length) and survival.  An open stay lasts until the last
    date that the table knows.  Rows without an end, or with one before the
    start, are left out.  Stays are counted by length before any window, whose
    size the calendar bounds.
    """
    valid = stays.where(F.col("end_date") >= F.col("start_date"))
    is_open = F.col("end_date") == F.lit(OPEN_END)
    known = F.greatest(
        F.when(F.col("start_date") != F.lit(OPEN_END), F.col("start_date")), F.when(~is_open, F.col("end_date"))
    )
    today = valid.agg(F.max(known)).scalar()
    length = F.datediff(F.when(is_open, today).otherwise(F.col("end_date")), "start_date").cast("long")
    lengths = valid.groupBy("region_id", length.alias("days")).agg(
        F.count("*").alias("stays"), F.count_if(~is_open).alias("ended")
    )
    region = Window.partitionBy("region_id")
    at_risk = F.sum("stays").over(region.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0))
    ended = lengths.withColumn("at_risk", at_risk).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        region.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    )
    return ended.select("region_id", "days", "at_risk", "ended", survival.alias("survival"))


STAY_SURVIVAL_SQL = """
WITH s AS (SELECT * FROM node_stays WHERE end_date >= start_date),
t AS (SELECT max(d) AS today FROM (SELECT start_date AS d FROM s UNION ALL SELECT end_date FROM s) WHERE d < DATE '9999-12-31'),
l AS (SELECT region_id, end_date = DATE '9999-12-31' AS open,
             CASE WHEN end_date = DATE '9999-12-31' THEN today ELSE end_date END - start_date AS days FROM s, t),
e AS (SELECT region_id, days, count(*) AS ended FROM l WHERE NOT open GROUP BY 1, 2),
r AS (SELECT e.region_id, e.days, e.ended, count(*) AS at_risk
      FROM e JOIN l ON l.region_id IS NOT DISTINCT FROM e.region_id AND l.days >= e.days GROUP BY 1, 2, 3)
SELECT region_id, CAST(days AS BIGINT) AS days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY region_id ORDER BY days) AS survival
FROM r
"""
