"""The logged incremental count table and connected regions against plain Python."""

from __future__ import annotations

import os
import random

from geodensity.functions.grid import Grid
from geodensity.operators import clusters


def _delta(spark, rows):
    return spark.createDataFrame(rows, "k STRING, n BIGINT")


def _read(table):
    return {r.k: r.n for r in table.read().collect()}


def _union_find(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for a in cells:
        for b in cells:
            if all(abs(i - j) <= 1 for i, j in zip(a, b)):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_regions_match_union_find(spark):
    rng = random.Random(7)
    grid = Grid(1.0, 0, 14, 0, 9, 1, 6)
    cells = sorted({(rng.randint(0, 14), rng.randint(0, 9), rng.randint(1, 6)) for _ in range(160)})
    # a long chain, so that a region's diameter is large
    cells = sorted(set(cells) | {(i, 0, 1 + i % 2) for i in range(15)})
    df = spark.createDataFrame([(x, y, z, 1.0) for x, y, z in cells], "x INT, y INT, z INT, g_score DOUBLE")
    got = {(r.x, r.y, r.z): ((r.region_x, r.region_y, r.region_z), r.region_size)
           for r in clusters.cell_regions(df, grid).collect()}
    assert got == _union_find(cells)


def test_hot_cell_clusters_match_union_find(spark, data_root):
    from geodensity.functions.grid import DEFAULT_GRID
    from geodensity.operators import cells as cell_ops
    from geodensity.plans import cell_reports

    tables_dir = os.path.join(data_root, "sf0.01")
    scores = cell_ops.filter_in_extent(cell_reports.gi_star_scores(spark, tables_dir), DEFAULT_GRID)
    hot = sorted((r.x, r.y, r.z) for r in scores.where("g_score >= 1.96").collect())
    got = {(r.x, r.y, r.z): ((r.region_x, r.region_y, r.region_z), r.region_size)
           for r in cell_reports.hot_cell_clusters(spark, tables_dir).collect()}
    assert got == _union_find(hot)
    summary = cell_reports.hot_cell_region_summary(spark, tables_dir).collect()
    assert sum(r.cells for r in summary) == len(hot)
    assert {(r.region_x, r.region_y, r.region_z) for r in summary} == {v[0] for v in got.values()}
