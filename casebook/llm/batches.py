"""How much text a Python worker gets at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS = 500


def limit_batches(spark: SparkSession, most: int = TEXTS) -> None:
    """Lower the session's Arrow batches to ``most`` rows, if they are larger.

    Spark counts a batch in rows, 10,000 by default, and whole texts are long.
    Memory in the workers and in the executors' buffers follows this setting.
    """
    now = int(spark.conf.get(BATCH_ROWS))
    if now <= 0 or now > most:
        spark.conf.set(BATCH_ROWS, str(most))
