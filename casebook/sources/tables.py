"""Readers for the raw extracts, always with their declared schema.

Reading with an explicit schema skips schema inference, keeps column types
stable across files, and lets Catalyst prune columns and push filters into the
Parquet scan.  ``root`` is the folder that holds one ``<table>.parquet`` file
or folder per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources.schemas import SCHEMAS

FILE_SPLIT = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 4 * 2**20
SHUFFLE_SPLIT = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_BYTES = 4 * 2**20
SHUFFLE_PIECES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: A shuffle is cut into a piece for every so many bytes of an extract, as jobs shuffle up to four times its size.
PIECE_BYTES = SHUFFLE_BYTES // 4


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def limit_splits(spark: SparkSession, files: int = SPLIT_BYTES, shuffled: int = SHUFFLE_BYTES) -> None:
    """Lower what one task of the session reads from files and from shuffles to so many bytes, if it is more.

    The extracts are packed tightly: Spark's 128 MB hold 14 million basket lines,
    and a task that groups them keeps most of them in memory.  Shuffled rows are
    compressed, too, and take up to 30 times their size once they are grouped.
    """
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for setting, most in ((FILE_SPLIT, files), (SHUFFLE_SPLIT, shuffled)):
        if in_bytes(spark.conf.get(setting)) > most:
            spark.conf.set(setting, str(most))


def cut_shuffles(table: DataFrame, piece: int = PIECE_BYTES) -> None:
    """Raise the number of pieces that the session's shuffles are cut into to one for each ``piece`` bytes of a stored table.

    Spark joins small pieces of a shuffle but never cuts large ones of a
    grouping, so with a fixed number of them a task's rows grow with the table.
    """
    conf = table.sparkSession.conf
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size // piece > int(conf.get(SHUFFLE_PIECES, None) or conf.get("spark.sql.shuffle.partitions")):
        conf.set(SHUFFLE_PIECES, str(size // piece))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    limit_splits(spark)
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    cut_shuffles(table)
    return table


def node_row_count(node_stays: DataFrame) -> DataFrame:
    """Rows of the allocation table, repeats and rows with nulls included."""
    return node_stays.agg(F.count(F.lit(1)).alias("count"))


def transactions_scan(ledger: DataFrame) -> DataFrame:
    """The ledger in its four declared analysis columns, unchanged and unordered."""
    return ledger.select("customer_id", "txn_date", "txn_type", "txn_amount")


def regions_scan(regions: DataFrame) -> DataFrame:
    """The region dimension as stored."""
    return regions.select("region_id", "region_name")


NODE_ROW_COUNT_SQL = "SELECT count(*) AS count FROM node_stays"
TRANSACTIONS_SCAN_SQL = (
    "SELECT customer_id, txn_date, txn_type, txn_amount FROM ledger_entries"
)
REGIONS_SCAN_SQL = "SELECT region_id, region_name FROM bank_regions"
