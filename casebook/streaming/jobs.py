"""Streaming jobs over the ledger, the basket lines and the events.

Each job reads its extract as a file stream, keeps its progress (offsets and
operator state) in a checkpoint folder, and writes micro-batches through a
``ChangelogSink``.  ``run`` processes everything available and stops
(``availableNow``), so a scheduled run and a restart after a failure are the
same operation; the final result is then read from the sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from casebook.functions.ledger import ntz_epoch_micros
from casebook.functions.retail import revenue
from casebook.plans.ledger import monthly_net, running_balance
from casebook.plans.marketing import joined_sessions, sessions
from casebook.sources.schemas import BASKET_LINES
from casebook.streaming.sinks import ChangelogSink, NewRowsSink, appended, latest

# Lateness allowance of the hourly revenue stream: a line counts only when it
# is loaded at most this long after its hour window ends.
HOURLY_ALLOWANCE = dt.timedelta(days=4)


def run(query_builder, checkpoint: str, sink: ChangelogSink, output_mode: str = "update") -> None:
    """Run a streaming DataFrame to completion of the available input."""
    query = (
        query_builder.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Ledger: running totals per transaction type.

TYPE_TOTALS_SCHEMA = StructType(
    [
        StructField("transaction_type", StringType(), True),
        StructField("transaction_counts", LongType(), True),
        StructField("transaction_amounts", LongType(), True),
    ]
)


def type_totals_stream(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(F.col("txn_type").alias("transaction_type")).agg(
        F.count("txn_type").alias("transaction_counts"),
        F.sum("txn_amount").alias("transaction_amounts"),
    )


def type_totals(spark: SparkSession, ledger: DataFrame, base: str) -> DataFrame:
    run(type_totals_stream(ledger), f"{base}/checkpoint", ChangelogSink(f"{base}/changes"))
    return latest(spark, f"{base}/changes", TYPE_TOTALS_SCHEMA, ["transaction_type"])


# Ledger: month-end closing balances, revised by late entries.

NETS_SCHEMA = StructType(
    [
        StructField("customer_id", LongType(), True),
        StructField("end_of_month", DateType(), True),
        StructField("net", LongType(), True),
    ]
)


def closing_balance(spark: SparkSession, ledger: DataFrame, base: str) -> DataFrame:
    """Month-end balances of all entries read so far.

    Every micro-batch stores its sums per customer and month; the balances are
    added up from those of all batches, so a late entry revises its month and
    the later ones, and the stream keeps no state.
    """
    run(ledger, f"{base}/checkpoint", ChangelogSink(f"{base}/changes", monthly_net), "append")
    nets = appended(spark, f"{base}/changes", NETS_SCHEMA).groupBy("customer_id", "end_of_month").agg(F.sum("net").alias("net"))
    return running_balance(nets, "end_of_month").select("customer_id", "end_of_month", "closing_balance")


# Basket lines: running totals per product id.

PRODUCT_TOTALS_SCHEMA = StructType(
    [
        StructField("prod_id", StringType(), True),
        StructField("lines", LongType(), True),
        StructField("total_qty", LongType(), True),
        StructField("revenue", LongType(), True),
    ]
)


def product_totals_stream(lines: DataFrame) -> DataFrame:
    return lines.groupBy("prod_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("total_qty"), F.sum(revenue()).alias("revenue")
    )


def product_totals(spark: SparkSession, lines: DataFrame, base: str) -> DataFrame:
    run(product_totals_stream(lines), f"{base}/checkpoint", ChangelogSink(f"{base}/changes"))
    return latest(spark, f"{base}/changes", PRODUCT_TOTALS_SCHEMA, ["prod_id"])


# Basket lines: deduplicated pass-through.

def dedup_lines(spark: SparkSession, lines: DataFrame, base: str) -> DataFrame:
    """Every distinct line read so far, once, however far apart its repeats arrive."""
    run(lines, f"{base}/checkpoint", NewRowsSink(f"{base}/changes", BASKET_LINES, "loaded_at"), "append")
    return appended(spark, f"{base}/changes", BASKET_LINES)


# Basket lines: hourly revenue with a lateness allowance.

HOURLY_PARTS_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType(), True),
        StructField("txn_id", StringType(), True),
        StructField("lines", LongType(), True),
        StructField("revenue", LongType(), True),
    ]
)


def hourly_parts(lines: DataFrame, allowance: dt.timedelta = HOURLY_ALLOWANCE) -> DataFrame:
    """Per (hour window, txn_id): counted lines and revenue.

    A line counts when ``loaded_at <= window end + allowance``, both read as
    UTC.  The test looks at the line alone, so batching doesn't matter.
    """
    start = F.date_trunc("hour", F.col("start_txn_time"))
    end_micros = ntz_epoch_micros(start) + F.lit(3_600_000_000)
    allowed = F.unix_micros("loaded_at") <= end_micros + F.lit(int(allowance.total_seconds() * 1_000_000))
    counted = lines.where(F.col("start_txn_time").isNotNull() & allowed)
    return counted.groupBy(start.alias("window_start"), "txn_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(revenue()).alias("revenue")
    )


def hourly_totals(parts: DataFrame) -> DataFrame:
    totals = parts.groupBy("window_start").agg(
        F.count("txn_id").alias("transactions"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))


def hourly_revenue(spark: SparkSession, lines: DataFrame, base: str) -> DataFrame:
    """Revenue per hour of all lines read so far, added up from the sums that each micro-batch stores."""
    run(lines, f"{base}/checkpoint", ChangelogSink(f"{base}/changes", hourly_parts), "append")
    parts = appended(spark, f"{base}/changes", HOURLY_PARTS_SCHEMA).groupBy("window_start", "txn_id").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    return hourly_totals(parts).select("window_start", "window_end", "transactions", "lines", "revenue")


# DuckDB oracle SQL for the final tables (the batch equivalents).

HOURLY_REVENUE_SQL = """
WITH l AS (
  SELECT date_trunc('hour', start_txn_time) AS window_start, txn_id, qty * price AS r, loaded_at
  FROM basket_lines WHERE start_txn_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(count(DISTINCT txn_id) AS BIGINT) AS transactions, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(r) AS BIGINT) AS revenue
FROM l
WHERE epoch_us(loaded_at) <= epoch_us(window_start) + 3600000000 + 4 * 86400000000
GROUP BY window_start
"""

PRODUCT_TOTALS_SQL = """
SELECT prod_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(qty * price) AS BIGINT) AS revenue
FROM basket_lines GROUP BY prod_id
"""


# Events: sessions.

SESSIONS_SCHEMA = StructType(
    [
        StructField("user_id", LongType(), True),
        StructField("session_start", TimestampNTZType(), True),
        StructField("session_end", TimestampNTZType(), True),
        StructField("events", LongType(), True),
        StructField("purchases", LongType(), True),
    ]
)


def event_sessions(spark: SparkSession, events: DataFrame, base: str) -> DataFrame:
    """Sessions of all events read so far, in whatever order they came.

    Every micro-batch stores the sessions of its own events.  Joined, they are
    those of all events: a late one can lengthen a session or connect two, and
    the stream keeps no state that could expire.
    """
    run(events, f"{base}/checkpoint", ChangelogSink(f"{base}/changes", sessions), "append")
    return joined_sessions(appended(spark, f"{base}/changes", SESSIONS_SCHEMA))
