"""Late arrivals: entries and lines that reached the store long after they happened.

Delays are computed in UTC microseconds from the stored instants, so the
session time zone plays no part.  Late and on-time rows are written in one
pass, split by an ``arrival`` partition column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casebook.functions.ledger import ntz_epoch_micros
from casebook.sources import schemas
from casebook.sources.sinks import read_part, write_split

ARRIVAL = "arrival"
LATE, ON_TIME = "late", "on_time"
# Default allowances: ledger entries may arrive up to 72 hours after the start
# of their transaction day (UTC); basket lines up to 1 hour after the basket starts.
LEDGER_MAX_DELAY = dt.timedelta(hours=72)
BASKET_MAX_DELAY = dt.timedelta(hours=1)
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def _micros(delta: dt.timedelta) -> int:
    return int(delta.total_seconds() * 1_000_000)


def ledger_delays(ledger: DataFrame, max_delay: dt.timedelta = LEDGER_MAX_DELAY) -> DataFrame:
    """Ledger rows with ``late_hours`` and ``arrival`` (late when the delay exceeds ``max_delay``)."""
    delay = F.unix_micros("loaded_at") - F.unix_date("txn_date").cast("long") * F.lit(86_400_000_000)
    return ledger.withColumn("_delay", delay).select(
        *schemas.LEDGER_ENTRIES.fieldNames(),
        F.floor(F.col("_delay") / F.lit(_MICROS_PER_HOUR)).cast("long").alias("late_hours"),
        F.when(F.col("_delay") > F.lit(_micros(max_delay)), LATE).otherwise(ON_TIME).alias(ARRIVAL),
    )


def basket_delays(lines: DataFrame, max_delay: dt.timedelta = BASKET_MAX_DELAY) -> DataFrame:
    """Basket lines with ``delay_minutes`` and ``arrival``; a line without start time is on time."""
    delay = F.unix_micros("loaded_at") - ntz_epoch_micros("start_txn_time")
    return lines.withColumn("_delay", delay).select(
        *schemas.BASKET_LINES.fieldNames(),
        F.floor(F.col("_delay") / F.lit(_MICROS_PER_MINUTE)).cast("long").alias("delay_minutes"),
        F.when(F.col("_delay") > F.lit(_micros(max_delay)), LATE).otherwise(ON_TIME).alias(ARRIVAL),
    )


def _with(schema: StructType, name: str) -> StructType:
    return StructType(list(schema.fields) + [StructField(name, LongType(), True)])


def split_late_entries(ledger: DataFrame, path: str, max_delay: dt.timedelta = LEDGER_MAX_DELAY) -> DataFrame:
    """Store late and on-time ledger entries apart; return the late ones."""
    write_split(ledger_delays(ledger, max_delay), path, ARRIVAL)
    return read_part(ledger.sparkSession, path, ARRIVAL, LATE, _with(schemas.LEDGER_ENTRIES, "late_hours"))


def split_late_baskets(lines: DataFrame, path: str, max_delay: dt.timedelta = BASKET_MAX_DELAY) -> DataFrame:
    """Store late and on-time basket lines apart; return the late ones."""
    write_split(basket_delays(lines, max_delay), path, ARRIVAL)
    return read_part(lines.sparkSession, path, ARRIVAL, LATE, _with(schemas.BASKET_LINES, "delay_minutes"))


LEDGER_LATE_ENTRIES_SQL = """
SELECT customer_id, txn_date, txn_type, txn_amount, loaded_at,
       CAST(floor((epoch_us(loaded_at) - CAST(epoch(CAST(txn_date AS TIMESTAMP)) AS BIGINT) * 1000000)
                  / 3600000000) AS BIGINT) AS late_hours
FROM ledger_entries
WHERE epoch_us(loaded_at) - CAST(epoch(CAST(txn_date AS TIMESTAMP)) AS BIGINT) * 1000000 > 72 * 3600000000
"""

RETAIL_LATE_BASKETS_SQL = """
SELECT txn_id, prod_id, qty, price, discount, member, start_txn_time, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(start_txn_time)) / 60000000) AS BIGINT) AS delay_minutes
FROM basket_lines
WHERE start_txn_time IS NOT NULL AND epoch_us(loaded_at) - epoch_us(start_txn_time) > 3600000000
"""
