"""A refresh run keeps its order, skips what lacks its inputs and finishes after a stop."""

from __future__ import annotations

from casebook.refresh import Step, run_steps
from tests.conftest import rows


def test_a_rerun_redoes_only_unfinished_steps(spark, scratch):
    ran = []
    broken = True

    def step(name, count):
        def run():
            ran.append(name)
            if name == "model" and broken:
                raise ValueError("made to fail")
            return count

        return run

    steps = [
        Step("load", step("load", 5)),
        Step("model", step("model", 3), ("load",)),
        Step("test", step("test", 0), ("model",)),
        Step("report", step("report", 7)),
    ]
    first = rows(run_steps(spark, steps, f"{scratch}/state"))
    assert first == [("load", "succeeded", 5), ("model", "failed", None), ("test", "skipped", None), ("report", "succeeded", 7)]
    assert ran == ["load", "model", "report"]
    broken = False
    second = rows(run_steps(spark, steps, f"{scratch}/state"))
    assert second == [("load", "succeeded", 5), ("model", "succeeded", 3), ("test", "succeeded", 0), ("report", "succeeded", 7)]
    assert ran[3:] == ["model", "test"]
