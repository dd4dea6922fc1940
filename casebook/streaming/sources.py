"""Stream sources over extract folders.

A table is either a folder of Parquet files (new files arrive over time) or,
as in a one-off extract, a single ``<table>.parquet`` file; a single file is
streamed from its parent folder with a file-name filter, since a file source
watches folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.sources.schemas import SCHEMAS
from casebook.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read extract ``name`` below ``root`` as a stream, in file arrival order."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)
