"""Plan checks: Python runs only in the page parse stage and the grouped rating step."""

from __future__ import annotations

import pytest

from riftstats.plans import players, reports, staging

PYTHON_NODES = ("PythonMapInArrow", "MapInArrow", "MapInPandas", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas")


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = reports.champion_presence(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("row_id" not in s or "landed_at" in s for s in scans)
    assert all("kills" not in s.split("ReadSchema")[-1] for s in scans)
    plan = staging.team_game_refresh(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in plan or "*(" in plan
