"""The physical plans the jobs promise: no Python in hot paths, no nested loops, top-k without a full sort."""

from __future__ import annotations

import os

import pytest

from geodensity.plans import cell_reports, ingest_reports, zone_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [
    zone_reports.hot_zone_analysis, zone_reports.zone_point_pairs, cell_reports.gi_star_scores,
    cell_reports.hot_cell_analysis_with_scores, cell_reports.hot_cells_by_month,
    ingest_reports.trip_ingest, ingest_reports.dedupe_rides,
])
def test_no_python_and_no_nested_loop(spark, data_root, job):
    plan = _plan(job(spark, _tables(data_root)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_containment_is_an_equi_join(spark, data_root):
    plan = _plan(zone_reports.hot_zone_analysis(spark, _tables(data_root)))
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_top_k_does_not_sort_everything(spark, data_root):
    plan = _plan(cell_reports.hot_cell_analysis_with_scores(spark, _tables(data_root)))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_the_needed_columns(spark, data_root):
    df = cell_reports.cell_counts(spark, _tables(data_root))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("vendor" not in line and "fare" not in line for line in scan)


def test_decoding_runs_once_per_row(spark, data_root):
    plan = _plan(cell_reports.gi_star_scores(spark, _tables(data_root)))
    scan_side = [line for line in plan.splitlines() if "Filter" in line]
    assert all(line.count("regexp_extract") <= 2 for line in scan_side)


def test_per_month_ranking_limits_before_the_shuffle(spark, data_root):
    df = cell_reports.hot_cells_by_month(spark, _tables(data_root))
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()
