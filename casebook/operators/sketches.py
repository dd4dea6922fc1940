"""Stored distinct counts that any range of days can be answered from.

A sketch estimates how many different values it has seen, and two sketches
merge into that of both sets of values.  One is kept per day, so a range needs
the sketches of its days and never the rows they were made from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources.sinks import read_or_empty, replace_parts, stored

#: Base-two logarithm of a sketch's buckets: a standard error of about 0.6 %, in 32 KB a day at most.
PRECISION = 15


class DailyDistinct:
    """Sketches of the values seen on each day, stored in one folder per day."""

    SCHEMA = "sketch binary, day date"

    def __init__(self, spark: SparkSession, path: str, precision: int = PRECISION):
        self.spark = spark
        self.path = path.rstrip("/")
        self.precision = precision

    def read(self) -> DataFrame:
        """The stored sketches: ``day`` and ``sketch``; no rows before the first ``add``."""
        return read_or_empty(self.spark, self.path, self.SCHEMA)

    def add(self, rows: DataFrame, day: str, value: str) -> None:
        """Add the values of ``rows`` to the sketches of their days; other days' files stay as they are.

        A value that a day has seen before changes nothing, so rows may be
        added again, for instance after a stop midway.  Rows without a day or
        value are ignored.
        """
        seen = (
            rows.where(F.col(day).isNotNull())
            .groupBy(F.col(day).alias("day"))
            .agg(F.hll_sketch_agg(value, F.lit(self.precision)).alias("sketch"))
        )
        seen = stored(seen, "sketches")
        both = seen.unionByName(self.read().join(seen.select("day"), "day", "left_semi"))
        merged = stored(both.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch")), "sketches")
        replace_parts(merged, self.path, "day")

    def trailing(self, spans: Sequence[int]) -> DataFrame:
        """Per calendar day from the first stored one to the last: distinct values of the last n days, for each n.

        Returns ``day`` and ``last_<n>`` as doubles, 0 where no day of the range has values.
        """
        sketches = self.read()
        reach = F.sequence("day", F.date_add("day", max(spans) - 1))
        ahead = sketches.select(F.col("day").alias("seen"), "sketch", F.explode(reach).alias("day"))
        age = F.datediff("day", "seen")
        merged = ahead.groupBy("day").agg(
            *(F.hll_union_agg(F.when(age < n, F.col("sketch"))).alias(f"last_{n}") for n in spans)
        )
        calendar = sketches.agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
            F.explode(F.sequence("a", "b")).alias("day")
        )
        estimate = lambda n: F.coalesce(F.hll_sketch_estimate(f"last_{n}"), F.lit(0)).cast("double").alias(f"last_{n}")
        return calendar.join(merged, "day", "left").select("day", *map(estimate, spans))
