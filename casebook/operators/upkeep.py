"""Summaries kept current while deliveries of rows arrive, or arrive again corrected.

A delivery brings all rows of one load day.  Two plain Parquet tables are kept:

* ``facts``, one folder per load day: the delivery's rows, added up as far as
  the summary allows;
* ``summary``, one folder per part (a sales day, a bucket of customers): what
  follows from all facts of that part.

A delivery rewrites its own facts and the parts in which they differ from
those of the load day's last delivery.  The names of these parts are stored
first (``unfinished``) and cleared last, so a run that stopped midway is
finished by the next one.  One run at a time may deliver into a summary.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casebook.functions.ledger import month_end, signed_amount, utc_date_of
from casebook.functions.retail import revenue
from casebook.plans.ledger import running_balance
from casebook.plans.transactions import daily_totals
from casebook.sources.sinks import read_or_empty, replace_parts, stored, write_table

#: Folders that customers are dealt to by hash.
CUSTOMER_BUCKETS = 64


class KeptSummary:
    """A stored summary of deliveries.

    ``facts`` turns delivered rows into rows with a string column ``part``;
    ``summary`` turns all facts of some parts into result rows, again with ``part``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        facts: Callable[[DataFrame], DataFrame],
        summary: Callable[[DataFrame], DataFrame],
        loaded_at: str = "loaded_at",
    ):
        self.spark, self.path = spark, path.rstrip("/")
        self._facts, self._summary, self._loaded_at = facts, summary, loaded_at

    def deliver(self, rows: DataFrame) -> list[str]:
        """Take the load days that ``rows`` holds completely; returns the parts that were rewritten.

        Each of these days replaces its earlier delivery.  Delivering the same
        rows again changes nothing.
        """
        day = utc_date_of(self._loaded_at).cast("string")
        facts = stored(self._facts(rows.withColumn("load_day", day)), "facts")
        days = facts.select("load_day").distinct()
        earlier = self._read("facts", facts.schema).join(days, "load_day", "left_semi").select(facts.columns)
        changed = stored(self._differences(facts, earlier), "changes")
        names = StructType([StructField("part", StringType())])
        todo = self._read("unfinished", names).union(changed.select("part")).distinct()
        parts = sorted(row["part"] for row in todo.collect())
        if not parts:
            return parts
        write_table(self.spark.createDataFrame([(part,) for part in parts], names), f"{self.path}/unfinished")
        replace_parts(facts.join(changed.select("load_day").distinct(), "load_day", "left_semi"), f"{self.path}/facts", "load_day")
        touched = self._read("facts", facts.schema).where(F.col("part").isin(parts))
        result = self._summary(touched)
        # a part that lost all its facts keeps a row that stands for nothing, which replaces the old ones
        every = self.spark.createDataFrame([(part,) for part in parts], names).join(
            result.withColumn("live", F.lit(True)), "part", "left"
        )
        replace_parts(every, f"{self.path}/summary", "part")
        write_table(self.spark.createDataFrame([], names), f"{self.path}/unfinished")
        return parts

    def read(self) -> DataFrame:
        """The summary after the last delivery."""
        return self.spark.read.parquet(f"{self.path}/summary").where("live").drop("live", "part")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/{name}", schema)

    @staticmethod
    def _differences(facts: DataFrame, earlier: DataFrame) -> DataFrame:
        """The load days and parts whose facts are not the same as before."""
        digest = F.sum(F.xxhash64(*facts.columns).cast("decimal(38,0)"))
        digests = [
            table.groupBy("load_day", "part").agg(digest.alias("digest"), F.count("*").alias("rows"))
            for table in (facts, earlier)
        ]
        both = digests[0].union(digests[1]).groupBy("load_day", "part", "digest", "rows").count()
        return both.where("count = 1").select("load_day", "part").distinct()


def month_end_balances(spark: SparkSession, path: str) -> KeptSummary:
    """Every customer's month-end balances, kept current with the daily ledger loads.

    A late entry revises its month and the customer's later ones.
    """

    def facts(entries: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("string")
        return entries.groupBy(
            "load_day", bucket.alias("part"), "customer_id", month_end("txn_date").alias("end_of_month")
        ).agg(F.sum(signed_amount()).alias("net"))

    def summary(nets: DataFrame) -> DataFrame:
        monthly = nets.groupBy("part", "customer_id", "end_of_month").agg(F.sum("net").alias("net"))
        return running_balance(monthly, "end_of_month").select("part", "customer_id", "end_of_month", "closing_balance")

    return KeptSummary(spark, path, facts, summary)


def kept_daily_sales(spark: SparkSession, path: str) -> KeptSummary:
    """Trading per shop-local calendar day, kept current with the daily loads of basket lines."""

    def facts(lines: DataFrame) -> DataFrame:
        date = F.to_date("start_txn_time")
        return lines.groupBy(
            "load_day", F.coalesce(date.cast("string"), F.lit("none")).alias("part"), date.alias("sales_date"), "txn_id"
        ).agg(
            F.bool_or("member").alias("member"),
            F.count("*").alias("lines"),
            F.sum("qty").alias("total_qty"),
            F.sum(revenue()).alias("revenue"),
        )

    def summary(baskets: DataFrame) -> DataFrame:
        whole = baskets.groupBy("part", "sales_date", "txn_id").agg(
            F.bool_or("member").alias("member"), *(F.sum(c).alias(c) for c in ("lines", "total_qty", "revenue"))
        )
        return daily_totals(whole, "part", "sales_date")

    return KeptSummary(spark, path, facts, summary)
