"""Column tests: each returns the offending rows, so an empty result is a pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row, with their row count.

    A partial aggregate per value, so a value repeated across a third of the
    table collapses map-side before the shuffle.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(F.col("n_records") > 1).select(
        F.col(column).cast("string").alias("unique_field"), "n_records"
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, all columns unchanged (an empty string is not null)."""
    return df.where(F.col(column).isNull())


def dedup_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; nulls compare equal, text compares exactly."""
    return df.distinct()


# DuckDB oracle SQL for the tests as applied by the column-test jobs.

CHECK_UNIQUE_PRODUCT_ID_SQL = """
SELECT CAST(product_id AS VARCHAR) AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
"""

CHECK_NOT_NULL_TXN_ID_SQL = "SELECT * FROM basket_lines WHERE txn_id IS NULL"

LEDGER_DEDUP_SQL = "SELECT DISTINCT * FROM ledger_entries"

BASKET_LINES_DEDUP_SQL = "SELECT DISTINCT * FROM basket_lines"
