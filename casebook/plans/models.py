"""Derived models: staging views, a stored union table and a filtered view.

Views are SQL temporary views over the extract's files, so they are resolved
again at every query and see files appended since they were created.  In a
test run the staging views are capped at ``TEST_RUN_ROWS`` rows; analyses
always read the raw tables, never a capped view.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from casebook.operators.checks import check_not_null, check_unique
from casebook.sources.schemas import SCHEMAS
from casebook.sources.sinks import read_table_at, write_table
from casebook.sources.tables import table_path

# Row cap of staging views in a test run.
TEST_RUN_ROWS = 100


def staging_view(
    spark: SparkSession, root: str, table: str, view: str, is_test_run: bool = True
) -> DataFrame:
    """Publish extract ``table`` unchanged as temporary view ``view``; capped in a test run."""
    cols = ", ".join(
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in SCHEMAS[table].fields
    )
    path = table_path(root, table).replace("`", "``")
    limit = f" LIMIT {TEST_RUN_ROWS}" if is_test_run else ""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` AS SELECT {cols} FROM parquet.`{path}`{limit}")
    return spark.table(view)


def stg_sales(spark: SparkSession, root: str, is_test_run: bool = True) -> DataFrame:
    return staging_view(spark, root, "basket_lines", "stg_sales", is_test_run)


def stg_product_details(spark: SparkSession, root: str, is_test_run: bool = True) -> DataFrame:
    return staging_view(spark, root, "product_catalog", "stg_product_details", is_test_run)


UNION_SCHEMA = StructType([StructField("id", IntegerType(), True)])


def union_model(frames: Sequence[DataFrame], path: str) -> DataFrame:
    """Store the ``UNION ALL`` of same-schema frames as a table (nulls kept) and read it back."""
    first, *rest = frames
    union = first
    for frame in rest:
        union = union.unionByName(frame)
    write_table(union, path)
    return read_table_at(first.sparkSession, path, union.schema)


def starter_frames(spark: SparkSession) -> list[DataFrame]:
    """The starter model's two literal rows: id 1 and a null id."""
    one = spark.range(1).select(F.lit(1).cast("int").alias("id"))
    null = spark.range(1).select(F.lit(None).cast("int").alias("id"))
    return [one, null]


def filtered_view(spark: SparkSession, model: DataFrame, view: str, condition: str) -> DataFrame:
    """Temporary view ``view`` over ``model`` keeping rows where ``condition`` holds."""
    model.where(condition).createOrReplaceTempView(view)
    return spark.table(view)


@dataclass
class ModelResult:
    model: str
    kind: str
    row_count: int | None
    frame: DataFrame | None = None
    error: str | None = None


def build_models(spark: SparkSession, root: str, union_path: str, is_test_run: bool = True) -> list[ModelResult]:
    """Build the models in dependency order; a failure stops only the models that read it."""
    results: dict[str, ModelResult] = {}

    def step(name: str, kind: str, needs: Sequence[str], build: Callable[[], DataFrame]) -> None:
        if any(results[n].frame is None for n in needs):
            results[name] = ModelResult(name, kind, None, None, "upstream failed")
            return
        try:
            df = build()
            results[name] = ModelResult(name, kind, df.count(), df)
        except Exception as exc:  # a failed model is reported, and stops only its dependents
            results[name] = ModelResult(name, kind, None, None, str(exc)[:200])

    step("stg_sales", "view", [], lambda: stg_sales(spark, root, is_test_run))
    step("stg_product_details", "view", [], lambda: stg_product_details(spark, root, is_test_run))
    step("model_union_table", "table", [], lambda: union_model(starter_frames(spark), union_path))
    step(
        "model_filtered_view", "view", ["model_union_table"],
        lambda: filtered_view(spark, results["model_union_table"].frame, "model_filtered_view", "id = 1"),
    )
    return list(results.values())


# Column tests declared on the stored models: (model, column, test).
MODEL_TESTS = (
    ("model_union_table", "id", "unique"),
    ("model_union_table", "id", "not_null"),
    ("model_filtered_view", "id", "unique"),
    ("model_filtered_view", "id", "not_null"),
)


def test_models(models: Sequence[ModelResult]) -> list[tuple[str, str, str, int | None]]:
    """Run the column tests; returns (model, column, test, failing rows), None when the model is missing."""
    frames = {m.model: m.frame for m in models}
    out = []
    for model, column, test in MODEL_TESTS:
        frame = frames.get(model)
        if frame is None:
            out.append((model, column, test, None))
            continue
        check = check_unique if test == "unique" else check_not_null
        out.append((model, column, test, check(frame, column).count()))
    return out


# Tests declared on all models, the staging views included.
ALL_MODEL_TESTS = (*MODEL_TESTS, ("stg_product_details", "product_id", "unique"), ("stg_sales", "txn_id", "not_null"))


def store_model_tests(models: Sequence[ModelResult], folder: str) -> list[tuple[str, str, str, int | None, str]]:
    """Run every declared test and store its failing rows below ``folder``.

    Returns (model, column, test, failures, status); a model that was not
    built has null failures and status ``fail``.
    """
    frames = {m.model: m.frame for m in models}
    out = []
    for model, column, test in ALL_MODEL_TESTS:
        failures = None
        if (frame := frames.get(model)) is not None:
            failing = (check_unique if test == "unique" else check_not_null)(frame, column)
            path = f"{folder}/{model}-{column}-{test}"
            write_table(failing, path)
            failures = read_table_at(frame.sparkSession, path, failing.schema).count()
        out.append((model, column, test, failures, "pass" if failures == 0 else "fail"))
    return out


MODEL_TEST_RUN_SQL = """
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT * FROM (VALUES
    ('model_union_table', 'id', 'unique', CAST(0 AS BIGINT)), ('model_union_table', 'id', 'not_null', 1),
    ('model_filtered_view', 'id', 'unique', 0), ('model_filtered_view', 'id', 'not_null', 0))
    AS t(model, column_name, test, failures)
  UNION ALL
  SELECT 'stg_product_details', 'product_id', 'unique', count(*) FROM (
    SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'stg_sales', 'txn_id', 'not_null', count(*) FROM basket_lines WHERE txn_id IS NULL)
"""
STG_PRODUCT_DETAILS_SQL = "SELECT * FROM product_catalog"
MODEL_BUILD_RUN_SQL = """
SELECT * FROM (VALUES
  ('stg_sales', 'view', CAST(least(100, (SELECT count(*) FROM basket_lines)) AS BIGINT)),
  ('stg_product_details', 'view', CAST(least(100, (SELECT count(*) FROM product_catalog)) AS BIGINT)),
  ('model_union_table', 'table', CAST(2 AS BIGINT)),
  ('model_filtered_view', 'view', CAST(1 AS BIGINT))) AS t(model, kind, row_count)
"""
