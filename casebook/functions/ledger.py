"""Ledger expressions: signed amounts and calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one transaction type that adds to a balance; compared exactly, so
# variants such as 'Deposit' or ' deposit' count as other types.
DEPOSIT = "deposit"


def is_deposit(txn_type: str = "txn_type") -> Column:
    return F.coalesce(F.col(txn_type) == F.lit(DEPOSIT), F.lit(False))


def signed_amount(txn_type: str = "txn_type", txn_amount: str = "txn_amount") -> Column:
    """+amount for a deposit, -amount for any other type, 0 for a null type.

    A null amount with a known type stays null, so it adds nothing to a sum.
    """
    t, a = F.col(txn_type), F.col(txn_amount)
    return (
        F.when(t.isNull(), F.lit(0).cast("long"))
        .when(t == F.lit(DEPOSIT), a)
        .otherwise(-a)
    )


def month_end(date_col: str | Column) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.last_day(c)


def month_start(date_col: str | Column) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, "month")


def utc_day_start_seconds(date_col: str | Column) -> Column:
    """Seconds since the epoch at midnight UTC starting the given date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(c).cast("long") * F.lit(86400)


def utc_date_of(ts_col: str | Column) -> Column:
    """Calendar date, in UTC, of a timestamp instant; independent of session time zone."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def ntz_epoch_micros(ts_col: str | Column) -> Column:
    """Microseconds since the epoch of a wall-clock timestamp read as UTC.

    Built from the calendar fields, so the session time zone plays no part.
    """
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    day = F.unix_date(F.to_date(c)).cast("long")
    secs = F.hour(c).cast("long") * 3600 + F.minute(c).cast("long") * 60
    frac = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return day * F.lit(86_400_000_000) + secs * F.lit(1_000_000) + frac
