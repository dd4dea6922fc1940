"""Profiles of whole tables: missing, distinct, smallest, largest and most common values per column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType, StringType, StructField, TimestampNTZType, TimestampType

# One field per kind of value, so that each is compared by the order of its own type.
KINDS = {"number": "long", "flag": "boolean", "day": "date", "moment": "timestamp_ntz", "text": "string"}
_TYPES = {IntegralType: "number", BooleanType: "flag", DateType: "day", TimestampNTZType: "moment", TimestampType: "moment", StringType: "text"}


def _value(field: StructField) -> Column:
    """A column's value in the field of its kind, all other fields null; an instant becomes its time in UTC."""
    kind = next((kind for type_, kind in _TYPES.items() if isinstance(field.dataType, type_)), None)
    if kind is None:
        raise TypeError(f"no profile for {field.name} of type {field.dataType.simpleString()}")
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, TimestampType):
        value = F.timestamp_add("MICROSECOND", F.unix_micros(value), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.struct(*((value if name == kind else F.lit(None)).cast(type_).alias(name) for name, type_ in KINDS.items()))


def _as_text(value: str) -> Column:
    return F.coalesce(*(F.col(value).getField(kind).cast("string") for kind in KINDS))


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``, also if it has no rows.

    Returns table_name, column_name, row_count, null_count, distinct_count,
    min_value, max_value, most_common (the smallest of equals) and
    most_common_count; the last four are null for a column without values.
    Values are given as text.

    The table is read once.  Equal values of a column are counted together
    before the shuffle, so a very common one is no burden for any task.
    """
    fields = table.schema.fields
    columns = table.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    cells = F.explode(F.array(*(F.struct(F.lit(f.name).alias("column_name"), _value(f).alias("value")) for f in fields)))
    counts = table.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("n"))
    has_value = F.greatest(*(F.col("value").getField(kind).isNotNull() for kind in KINDS))
    found = counts.withColumn("known", F.when(has_value, F.col("value"))).groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~has_value, F.col("n"))).alias("nulls"),
        F.count("known").alias("distinct"),
        F.min("known").alias("least"),
        F.max("known").alias("most"),
        F.min(F.when(has_value, F.struct((-F.col("n")).alias("order"), "value"))).alias("common"),
    )
    zero = F.lit(0).cast("long")
    return columns.join(found, "column_name", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.coalesce("rows", zero).alias("row_count"),
        F.coalesce("nulls", zero).alias("null_count"),
        F.coalesce("distinct", zero).alias("distinct_count"),
        _as_text("least").alias("min_value"),
        _as_text("most").alias("max_value"),
        _as_text("common.value").alias("most_common"),
        (-F.col("common.order")).alias("most_common_count"),
    )


def profile_sql(table: str, columns: list[str]) -> str:
    """The same for DuckDB, a query per column; its session has to run in UTC."""

    def text(value: str) -> str:  # without the offset that DuckDB writes after an instant
        return f"regexp_replace(CAST({value} AS VARCHAR), '^(\\d{{4}}-\\d\\d-\\d\\d \\d\\d:.*)[+]00$', '\\1')"

    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
        f"count(DISTINCT {c}) AS distinct_count, {text(f'min({c})')} AS min_value, {text(f'max({c})')} AS max_value, "
        f"(SELECT {text(c)} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS most_common, "
        f"(SELECT count(*) FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS most_common_count FROM {table}"
        for c in columns
    )
