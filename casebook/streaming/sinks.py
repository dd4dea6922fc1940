"""Exactly-once stream output without a transactional table format.

``ChangelogSink`` is a ``foreachBatch`` writer: micro-batch N is written to
``<path>/batch_id=N`` with overwrite, so a batch replayed after a failure
replaces its own folder and nothing else.  Together with the stream's
checkpoint (offsets and state), a stop and restart anywhere neither loses
nor doubles a row.  Readers take, per key, the row of the highest batch id
(``latest``), or all rows (``appended``) for insert-only streams.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


class ChangelogSink:
    """``foreachBatch`` target writing each micro-batch, as ``prepare`` makes it, to its own folder."""

    def __init__(self, path: str, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch):
        self.path = path.rstrip("/")
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.prepare(batch).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")


class NewRowsSink(ChangelogSink):
    """Passes on the distinct rows of a micro-batch that no earlier one had.

    Equal rows have equal values of ``time_col``, so only stored rows within the
    batch's span of it are compared.
    """

    def __init__(self, path: str, schema: StructType, time_col: str):
        super().__init__(path)
        self.schema = schema
        self.time_col = time_col

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min(self.time_col), F.max(self.time_col)).first()
        earlier = _read(batch.sparkSession, self.path, self.schema).where(
            (F.col(BATCH) < batch_id) & (F.col(self.time_col).between(first, last) | F.col(self.time_col).isNull())
        )
        columns = self.schema.fieldNames()
        super().__call__(batch.select(*columns).subtract(earlier.select(*columns)), batch_id)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType(), True)])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row written by an insert-only stream."""
    return _read(spark, path, schema).select(*schema.fieldNames())


def latest(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the values written by the latest micro-batch (keys may be null)."""
    rows = _read(spark, path, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
