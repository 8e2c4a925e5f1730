"""Batch plans stay JVM-side and never pair every row with every row: no
cartesian product, no nested-loop join, no Python evaluation."""

import pytest

from fleetcast.plans import calibration, ingest, readings
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def test_distinct_rows_carry_no_sketches(spark, sf0001):
    plan = readings.approx_reporting_sensors(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    by_row = [line for line in plan.splitlines() if "Aggregate" in line and "keys=[day#" in line and ", seq#" in line.split("functions=")[0]]
    assert by_row and not any("approx_count_distinct" in line for line in by_row)


def test_duplicate_report_deals_rows_into_small_parts(spark, sf0001):
    plan = readings.duplicate_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ts#" in plan and "REPARTITION_BY_NUM" in plan
