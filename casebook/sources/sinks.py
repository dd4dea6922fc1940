"""Sinks: stored Parquet tables and CSV exports.

Writes use Spark's ``overwrite`` save mode on the job's own output folder, so
a rerun replaces what the previous run wrote there.  Outputs that split one
input into several parts (valid and quarantined rows, late and on-time
entries) are written in a single pass, partitioned by a status column, and
each part is read back from its partition folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from casebook.session import output_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# CSV dialect: header line, comma separator, values quoted when they hold a
# comma, quote or line break, with inner quotes doubled; null is an empty
# unquoted field, an empty string a quoted one; blanks are kept as stored.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # the parser returns this for an unquoted empty field, which then reads as
    # null, while a quoted empty field reads as an empty string
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def replace_parts(df: DataFrame, path: str, part: str) -> None:
    """Write ``df`` into the table at ``path``, replacing only the ``part`` folders that it has rows for."""
    writer = df.repartition(part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(part).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``; no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes an execution's shuffle files as soon as it ends, not when memory runs low."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage: later steps start from files that outlive any
    executor, and Spark knows their real size when it plans a join.  What the
    write shuffled is removed at once.  Every call takes a fresh folder.
    """
    path = output_path(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table_at(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_split(df: DataFrame, path: str, status_col: str) -> None:
    """Write ``df`` once, partitioned by ``status_col``; a rerun replaces every part."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(status_col)
        .parquet(path)
    )


def read_part(spark: SparkSession, path: str, status_col: str, value: str | list[str], schema: StructType) -> DataFrame:
    """One status part of a split output, or several of them, with ``schema``; empty when the part has no rows."""
    full = spark.read.schema(StructType(list(schema.fields) + [_status_field(status_col)])).parquet(path)
    return full.where(full[status_col].isin(value)).select(*schema.fieldNames())


def _status_field(name: str) -> StructField:
    return StructField(name, StringType(), True)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header line in folder ``path``, replacing an earlier export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def export_csv(df: DataFrame, path: str, verify: bool = True) -> DataFrame:
    """Write ``df`` as CSV and return it read back with the same schema.

    With ``verify``, the read-back rows are compared with the input as
    multisets (``exceptAll`` both ways) and a difference raises.
    """
    write_csv(df, path)
    back = read_csv(df.sparkSession, path, df.schema)
    if verify:
        missing = df.exceptAll(back).limit(1).count()
        extra = back.exceptAll(df).limit(1).count()
        if missing or extra:
            raise ValueError(f"CSV round trip changed rows at {path}")
    return back


# The product catalogue export reads back as the catalogue itself.
EXPORT_PRODUCT_CATALOG_SQL = "SELECT * FROM product_catalog"
