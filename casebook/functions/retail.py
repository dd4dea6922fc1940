"""Retail line expressions: revenue and discount amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def revenue() -> Column:
    """Line revenue before discount, at the price charged on the line."""
    return F.col("qty") * F.col("price")


def discount_cents() -> Column:
    """discount% * qty * price, i.e. 100 times the line's discount amount (exact)."""
    return F.col("discount") * F.col("qty") * F.col("price")


def truncated_discount() -> Column:
    """The line's discount amount truncated to whole units (integer division by 100)."""
    return F.call_function("div", discount_cents(), F.lit(100))
