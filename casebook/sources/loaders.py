"""Validated loads of the raw extracts.

Each load reads an extract with its declared schema, evaluates named row
checks, and writes valid rows and quarantined rows (with the failed checks as
``reason``) in one pass, partitioned by ``load_status``.  A check that
evaluates to null counts as failed.  Valid plus quarantined rows always equal
the input rows; values are never changed and repeats are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casebook.sources import schemas
from casebook.sources.sinks import read_part, replace_parts, stored, write_split, write_table

STATUS = "load_status"
VALID, QUARANTINED, REPAIRED = "valid", "quarantined", "repaired"
# Transaction types accepted by the ledger load, compared exactly.
LEDGER_TYPES = ("deposit", "purchase", "withdrawal")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_reasons(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reason`` (failed check names joined by '; ', null when all pass) and ``load_status``.

    A check that a null makes undecided passes: ``not_null`` reports the null.
    """
    failed = F.array_compact(
        F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in checks])
    )
    reason = F.when(F.size(failed) > 0, F.array_join(failed, "; "))
    return df.withColumn("reason", reason).withColumn(
        STATUS, F.when(F.col("reason").isNull(), VALID).otherwise(QUARANTINED)
    )


def not_null(*cols: str) -> list[tuple[str, Column]]:
    return [(f"{c} is null", F.col(c).isNotNull()) for c in cols]


def load(df: DataFrame, checks: Sequence[tuple[str, Column]], path: str, schema: StructType) -> DataFrame:
    """Validate ``df``, store both parts below ``path`` and return the loaded (valid) table."""
    write_split(with_reasons(df.select(*schema.fieldNames()), checks), path, STATUS)
    return loaded(df.sparkSession, path, schema)


def loaded(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The loaded table at ``path``: its valid rows and those repaired since."""
    return read_part(spark, path, STATUS, [VALID, REPAIRED], schema)


def quarantined(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    with_reason = StructType(list(schema.fields) + [StructField("reason", StringType(), True)])
    return read_part(spark, path, STATUS, QUARANTINED, with_reason)


def load_node_stays(stays: DataFrame, regions: DataFrame, path: str) -> DataFrame:
    """Stays with all five columns, end >= start and a region found in the region table."""
    known = regions.where(F.col("region_id").isNotNull()).select(
        F.col("region_id").alias("_rid"), F.lit(True).alias("_known_region")
    ).distinct()
    tagged = stays.join(known, stays["region_id"] == F.col("_rid"), "left").withColumn(
        "_known_region", F.coalesce("_known_region", F.lit(False))
    )
    checks = not_null("customer_id", "region_id", "node_id", "start_date", "end_date") + [
        ("end_date before start_date", F.col("end_date") >= F.col("start_date")),
        ("unknown region_id", F.col("_known_region") | F.col("region_id").isNull()),
    ]
    schema = schemas.NODE_STAYS
    write_split(with_reasons(tagged, checks).select(*schema.fieldNames(), "reason", STATUS), path, STATUS)
    return loaded(stays.sparkSession, path, schema)


def _ledger_checks() -> list[tuple[str, Column]]:
    return not_null("customer_id", "txn_date", "txn_type", "txn_amount") + [
        ("unknown txn_type", F.col("txn_type").isin(*LEDGER_TYPES)),
        ("negative txn_amount", F.col("txn_amount") >= 0),
    ]


def load_ledger_entries(ledger: DataFrame, path: str) -> DataFrame:
    """Entries with known type (exact spelling) and a non-negative amount."""
    return load(ledger, _ledger_checks(), path, schemas.LEDGER_ENTRIES)


def repair_ledger_entries(spark: SparkSession, path: str) -> DataFrame:
    """Bring entries back from quarantine whose type is only misspelt in case or surrounding white space.

    Returns every entry repaired since the load at ``path``, with its type as it
    was in ``original_type``.  The others stay in quarantine with their reason.

    Repaired entries are written before they leave the quarantine.  A run that
    stops in between leaves them in both, and the next one writes the same
    entries in the same place; a run that finds nothing to repair changes nothing.
    """
    schema = schemas.LEDGER_ENTRIES
    trimmed = F.regexp_replace("original_type", r"(?U)^\s+|\s+\z", "")
    held = quarantined(spark, path, schema).withColumnsRenamed({"txn_type": "original_type", "reason": "held_for"})
    checked = with_reasons(held.withColumn("txn_type", F.translate(trimmed, CAPITALS, SMALL)), _ledger_checks())
    checked = stored(checked, "repairs")
    repaired = checked.where(F.col(STATUS) == VALID).select(*schema.fieldNames(), "original_type", F.lit(REPAIRED).alias(STATUS))
    kept = checked.where(F.col(STATUS) == QUARANTINED).select(
        *(F.col("original_type").alias(c) if c == "txn_type" else c for c in schema.fieldNames()),
        F.col("held_for").alias("reason"),
        STATUS,
    )
    replace_parts(repaired, path, STATUS)
    if kept.isEmpty():  # replacing parts would leave the old rows, which are all repaired
        write_table(kept.drop(STATUS), f"{path}/{STATUS}={QUARANTINED}")
    else:
        replace_parts(kept, path, STATUS)
    return read_part(spark, path, STATUS, REPAIRED, StructType([*schema.fields, StructField("original_type", StringType(), True)]))


def load_basket_lines(lines: DataFrame, path: str) -> DataFrame:
    """Lines with every analysis column filled, qty >= 1, price >= 0 and 0 <= discount <= 100."""
    checks = not_null("txn_id", "prod_id", "qty", "price", "discount", "member", "start_txn_time") + [
        ("qty below 1", F.col("qty") >= 1),
        ("negative price", F.col("price") >= 0),
        ("discount outside 0-100", F.col("discount").between(0, 100)),
    ]
    return load(lines, checks, path, schemas.BASKET_LINES)


def load_product_catalog(catalog: DataFrame, path: str) -> DataFrame:
    """Products with id, name and a non-negative price whose id occurs once in the input."""
    counted = catalog.withColumn("_id_rows", F.count(F.lit(1)).over(Window.partitionBy("product_id")))
    checks = not_null("product_id", "product_name", "price") + [
        ("negative price", F.col("price") >= 0),
        ("repeated product_id", (F.col("_id_rows") == 1) | F.col("product_id").isNull()),
    ]
    schema = schemas.PRODUCT_CATALOG
    write_split(with_reasons(counted, checks).select(*schema.fieldNames(), "reason", STATUS), path, STATUS)
    return loaded(catalog.sparkSession, path, schema)


# DuckDB oracle SQL: the loaded (valid) rows of each extract.

LOAD_NODE_STAYS_SQL = """
SELECT customer_id, region_id, node_id, start_date, end_date FROM node_stays
WHERE customer_id IS NOT NULL AND region_id IS NOT NULL AND node_id IS NOT NULL
  AND start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
  AND region_id IN (SELECT region_id FROM bank_regions WHERE region_id IS NOT NULL)
"""

LOAD_LEDGER_ENTRIES_SQL = """
SELECT customer_id, txn_date, txn_type, txn_amount, loaded_at FROM ledger_entries
WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL
  AND txn_type IN ('deposit', 'purchase', 'withdrawal') AND txn_amount >= 0
"""

# White space is spelt out as characters: tabs and line ends, no-break spaces and the like.
LEDGER_REPAIR_SQL = r"""
WITH t AS (
  SELECT *, lower(regexp_replace(txn_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS fixed FROM ledger_entries)
SELECT customer_id, txn_date, fixed AS txn_type, txn_amount, loaded_at, txn_type AS original_type FROM t
WHERE fixed IN ('deposit', 'purchase', 'withdrawal') AND fixed <> txn_type
  AND customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount >= 0
"""

LOAD_PRODUCT_CATALOG_SQL = """
SELECT product_id, price, product_name, category_id, segment_id, style_id,
       category_name, segment_name, style_name
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM product_catalog)
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL AND price >= 0 AND n = 1
"""

LOAD_BASKET_LINES_SQL = """
SELECT txn_id, prod_id, qty, price, discount, member, start_txn_time, loaded_at FROM basket_lines
WHERE txn_id IS NOT NULL AND prod_id IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL
  AND discount IS NOT NULL AND member IS NOT NULL AND start_txn_time IS NOT NULL
  AND qty >= 1 AND price >= 0 AND discount BETWEEN 0 AND 100
"""
