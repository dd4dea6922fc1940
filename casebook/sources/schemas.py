"""Declared schemas of the raw extracts.

Every column is nullable: nothing in the extracts is enforced, and the loads
decide which rows are valid.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BANK_REGIONS = _schema(("region_id", LongType()), ("region_name", StringType()))

NODE_STAYS = _schema(
    ("customer_id", LongType()),
    ("region_id", LongType()),
    ("node_id", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

LEDGER_ENTRIES = _schema(
    ("customer_id", LongType()),
    ("txn_date", DateType()),
    ("txn_type", StringType()),
    ("txn_amount", LongType()),
    ("loaded_at", TimestampType()),
)

PRODUCT_CATALOG = _schema(
    ("product_id", StringType()),
    ("price", LongType()),
    ("product_name", StringType()),
    ("category_id", LongType()),
    ("segment_id", LongType()),
    ("style_id", LongType()),
    ("category_name", StringType()),
    ("segment_name", StringType()),
    ("style_name", StringType()),
)

PRODUCT_TREE = _schema(
    ("id", LongType()),
    ("parent_id", LongType()),
    ("level_text", StringType()),
    ("level_name", StringType()),
)

STYLE_PRICES = _schema(("id", LongType()), ("product_id", StringType()), ("price", LongType()))

BASKET_LINES = _schema(
    ("txn_id", StringType()),
    ("prod_id", StringType()),
    ("qty", LongType()),
    ("price", LongType()),
    ("discount", LongType()),
    ("member", BooleanType()),
    ("start_txn_time", TimestampNTZType()),
    ("loaded_at", TimestampType()),
)

EVENTS = _schema(
    ("event_id", LongType()),
    ("ts", TimestampNTZType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("value", DoubleType()),
    ("props", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "bank_regions": BANK_REGIONS,
    "node_stays": NODE_STAYS,
    "ledger_entries": LEDGER_ENTRIES,
    "product_catalog": PRODUCT_CATALOG,
    "product_tree": PRODUCT_TREE,
    "style_prices": STYLE_PRICES,
    "basket_lines": BASKET_LINES,
    "events": EVENTS,
}
