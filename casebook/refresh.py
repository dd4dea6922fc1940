"""Full refresh: loads, models, column tests and both reports, in dependency order.

Each step records its completion (rows written) under the run's state folder
after its outputs are stored.  Running again with the same ``run_id`` skips
recorded steps and redoes the unfinished ones, replacing their outputs; a
new ``run_id`` redoes everything.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

log = logging.getLogger(__name__)
SUCCEEDED, FAILED, SKIPPED = "succeeded", "failed", "skipped"
RUN_SCHEMA = StructType(
    [
        StructField("step", StringType(), False),
        StructField("status", StringType(), False),
        StructField("rows_written", LongType(), True),
    ]
)


class StepFailed(Exception):
    """A step that ran to the end but whose outcome is a failure (e.g. a failing column test)."""


@dataclass
class Step:
    name: str
    run: Callable[[], int]
    needs: Sequence[str] = field(default_factory=tuple)


def _recorded(spark: SparkSession, state: str) -> dict[str, int]:
    try:
        rows = spark.read.schema("step string, rows_written long").json(state).collect()
    except AnalysisException:
        return {}
    return {r["step"]: r["rows_written"] for r in rows}


def _record(spark: SparkSession, state: str, step: str, rows: int) -> None:
    frame = spark.createDataFrame([(step, rows)], "step string, rows_written long")
    frame.coalesce(1).write.mode("overwrite").json(f"{state}/step={step}")


def run_steps(spark: SparkSession, steps: Sequence[Step], state: str) -> DataFrame:
    """Run ``steps`` in order; a step whose inputs did not succeed is skipped."""
    done = _recorded(spark, state)
    status: dict[str, str] = {}
    out: list[tuple[str, str, int | None]] = []
    for step in steps:
        if any(status.get(n) != SUCCEEDED for n in step.needs):
            status[step.name] = SKIPPED
            out.append((step.name, SKIPPED, None))
            continue
        if step.name in done:
            status[step.name] = SUCCEEDED
            out.append((step.name, SUCCEEDED, done[step.name]))
            continue
        try:
            rows = int(step.run())
        except Exception:  # a failed step is reported; its dependents are skipped
            log.exception("step %s failed", step.name)
            status[step.name] = FAILED
            out.append((step.name, FAILED, None))
            continue
        _record(spark, state, step.name, rows)
        status[step.name] = SUCCEEDED
        out.append((step.name, SUCCEEDED, rows))
    return spark.createDataFrame(out, RUN_SCHEMA)


def new_run_id() -> str:
    return uuid.uuid4().hex


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
