"""Merges of new stays into a stored stay history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.sources.schemas import NODE_STAYS
from casebook.sources.sinks import is_complete, read_or_empty, replace_parts, write_table

# End date that marks the current, open stay.
OPEN_END = dt.date(9999, 12, 31)
# Columns that identify a stay row.
STAY_KEY = ["customer_id", "start_date", "node_id", "region_id"]
#: Folders that customers are dealt to by hash.
BUCKETS = 64


def merge_stays(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge new stays into a stay history.

    Batch rows already in the history (same customer, start, node and region,
    nulls matching nulls) are not inserted again, so merging a batch twice
    changes nothing.  Per customer in (start, new-after-old, node, region, end) order, each inserted
    stay closes the open stay before it: an open row (end 9999-12-31)
    followed by a new row ends the day before that new row starts.  Exact
    repeats of a new row do not close one another.

    Only the customers' distinct new start days drive the closing: an open
    history stay ends before the first new start on or after its own start,
    and an open new stay before a new stay later on its own start day, or
    else before the next new start day.  The per-customer windows run over
    start days (bounded by the calendar) and the open history stays, never
    over all of a customer's rows.
    """
    cols = NODE_STAYS.fieldNames()
    seen = history.select(*[F.col(c).alias(f"_h_{c}") for c in STAY_KEY])
    # null key parts match too, so a batch with a null node merges once
    same_key = [F.col(c).eqNullSafe(F.col(f"_h_{c}")) for c in STAY_KEY]
    new = batch.select(*cols).join(seen, same_key, "left_anti")
    is_open = F.coalesce(F.col("end_date") == F.lit(OPEN_END), F.lit(False))
    rank_key = F.struct("node_id", "region_id", "end_date")
    starts = new.groupBy("customer_id", "start_date").agg(F.max(rank_key).alias("_last"))
    by_start = Window.partitionBy("customer_id").orderBy(F.col("start_date").asc_nulls_first())
    starts = starts.withColumn("_next", F.lead("start_date").over(by_start))

    def closed(df: DataFrame, next_new) -> DataFrame:
        end = F.when(is_open & next_new.isNotNull(), F.date_sub(next_new, 1)).otherwise(F.col("end_date"))
        return df.select("customer_id", "region_id", "node_id", "start_date", end.alias("end_date"))

    # open new stays: a later new stay on the same start day, else the next start day
    keyed = starts.select(
        F.col("customer_id").alias("_c"), F.col("start_date").alias("_s"), "_last", "_next"
    )
    new_open = new.where(is_open).join(
        keyed, F.col("customer_id").eqNullSafe(F.col("_c")) & F.col("start_date").eqNullSafe(F.col("_s"))
    )
    new_next = F.when(rank_key < F.col("_last"), F.col("start_date")).otherwise(F.col("_next"))
    moved_new = closed(new_open, new_next)

    # open history stays: the first new start on or after their own start
    lookups = history.where(is_open).select(*cols, F.lit(0).alias("_is_start")).unionByName(
        starts.select("customer_id", "start_date", F.lit(1).alias("_is_start")), allowMissingColumns=True
    )
    later = (
        Window.partitionBy("customer_id")
        .orderBy(F.col("start_date").desc_nulls_last(), F.col("_is_start").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_after = F.min(F.when(F.col("_is_start") == 1, F.col("start_date"))).over(later)
    looked = lookups.withColumn("_first", first_after).where(F.col("_is_start") == 0)
    moved_history = closed(looked, F.col("_first"))

    settled = history.where(~is_open).select(*cols).unionByName(new.where(~is_open).select(*cols))
    return settled.unionByName(moved_history).unionByName(moved_new)


class StayHistory:
    """The stored allocation history: plain Parquet, one folder per bucket of customers.

    A merge rewrites only the buckets of the batch's customers.  Their new
    content is written beside the table (``merged``) before any of it changes;
    if the run stops while buckets are replaced, the next one does that again.
    One run at a time may merge into a history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._replace_buckets()

    def read(self) -> DataFrame:
        return self._buckets().select(*NODE_STAYS.fieldNames())

    def start(self, stays: DataFrame) -> DataFrame:
        """Replace the whole history by ``stays``."""
        gone = self._buckets().select("bucket").distinct()
        return self._put(stays.select("*", _bucket()).unionByName(gone, allowMissingColumns=True))

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge new stays (see ``merge_stays``); returns the history after it."""
        buckets = [row["bucket"] for row in batch.select(_bucket()).distinct().collect()]
        touched = self._buckets().where(F.col("bucket").isin(buckets)).select(*NODE_STAYS.fieldNames())
        return self._put(merge_stays(touched, batch).select("*", _bucket()))

    def _buckets(self) -> DataFrame:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in NODE_STAYS) + ", bucket int"
        return read_or_empty(self.spark, f"{self.path}/history", schema).where("customer_id IS NOT NULL")

    def _put(self, rows: DataFrame) -> DataFrame:
        write_table(rows, f"{self.path}/merged")
        self._replace_buckets()
        return self.read()

    def _replace_buckets(self) -> None:
        merged = f"{self.path}/merged"
        if is_complete(self.spark, merged):
            rows = self.spark.read.parquet(merged)
            if rows.take(1):
                replace_parts(rows, f"{self.path}/history", "bucket")
                write_table(rows.limit(0), merged)


def _bucket():
    return F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
