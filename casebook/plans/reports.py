"""Case-study reports: run a set of analyses and save each as a CSV file.

The analyses are independent Spark jobs, so they are submitted from a small
thread pool and run concurrently on the cluster; each writes its own CSV
folder (header line, commas quoted) and is counted while it is written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from casebook.sources.sinks import write_csv

REPORT_SCHEMA = StructType(
    [StructField("analysis", StringType(), False), StructField("row_count", LongType(), False)]
)
# Analyses submitted at the same time.
CONCURRENT_JOBS = 4


def save_analyses(
    spark: SparkSession,
    analyses: Mapping[str, Callable[[], DataFrame]],
    folder: str,
    concurrency: int = CONCURRENT_JOBS,
) -> DataFrame:
    """Write each analysis to ``folder/<name>`` as CSV; return (analysis, row_count)."""

    def run(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
        name, build = item
        written = Observation()
        result = build().observe(written, F.count(F.lit(1)).alias("rows"))
        write_csv(result, f"{folder.rstrip('/')}/{name}")
        return name, written.get["rows"]

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        rows = list(pool.map(run, analyses.items()))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
