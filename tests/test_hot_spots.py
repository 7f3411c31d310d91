"""Density clusters, significance, trends and zone pairs against plain Python and odd cases."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from geodensity.operators.density import density_clusters
from geodensity.operators.significance import discoveries, running_total, two_sided_p
from geodensity.operators.trends import trends
from geodensity.plans import cell_sql, hot_spot_reports
from geodensity.plans.sql_common import POINTS


def clusters(rows, radius, least):
    """Density clusters by comparing all pairs."""
    near = {p: [q for q in rows if math.sqrt((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2) <= radius] for p in rows}
    core = {p for p in rows if sum(rows[q] for q in near[p]) >= least}
    label = {}
    for start in sorted(core):
        todo = [start] if start not in label else []
        while todo:
            p = todo.pop()
            if p not in label:
                label[p] = start
                todo += [q for q in near[p] if q in core]
    out = {(*p, rows[p], True, *label[p]) for p in core}
    return out | {(*p, rows[p], False, *min(label[q] for q in near[p] if q in core))
                  for p in rows if p not in core and any(q in core for q in near[p])}


def test_clusters_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    rows = Counter()
    for _ in range(250):  # chains, dense spots, single locations
        rows[round(rng.uniform(0, 30), 3), round(rng.uniform(-3, 3), 3)] += rng.randrange(1, 4)
    for x, y in ((5, 0), (6.3, 0.2), (20, -2)):
        for _ in range(120):
            rows[round(rng.gauss(x, 0.4), 4), round(rng.gauss(y, 0.4), 4)] += 1
    rows[12.0, 10.0] = 500  # a stand with many rows, and one location at its edge
    rows[12.0, 10.9] = 1
    # two dense spots whose nearest locations are just near, or just too far apart
    for top, gap in ((50, 0.999), (60, 1.001)):
        rows.update({(top + i / 1000, 0.0): 3 for i in range(20)} | {(top + 0.019 + gap + i / 1000, 0.0): 3 for i in range(20)})
    rows[1e12, 5.0] = 30
    df = spark.createDataFrame([(*p, n) for p, n in rows.items()], "lon double, lat double, rows long")
    assert set(map(tuple, density_clusters(df, 1.0, 12).collect())) == clusters(rows, 1.0, 12)


def test_pickup_clusters_equal_those_of_all_pairs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    _, found = duckdb_rows(folder, f"SELECT lon + 0, lat + 0, count(*) FROM ({POINTS}) GROUP BY ALL")
    want = clusters({(x, y): n for x, y, n in found}, 0.0005005, 20)
    assert set(map(tuple, hot_spot_reports.pickup_density_clusters(spark, folder).collect())) == want


def test_no_locations_make_no_clusters(spark):
    assert density_clusters(spark.createDataFrame([], "lon double, lat double, rows long"), 1.0, 2).collect() == []


def test_probabilities_keep_their_precision(spark):
    sizes = [0.0, 1e-9, 0.3, 1.0, 1.9, 1.97, 1.99, 2.5, 5.0, 12.0, 30.0, 37.0]
    df = spark.createDataFrame([(s * sign,) for s in sizes for sign in (1, -1)], "z double").select("z", two_sided_p(F.col("z")))
    for z, p in df.collect():
        assert math.isclose(p, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-11), z


def test_running_total_over_many_ranges(spark):
    rows = [(i * 7 % 1009, i % 5) for i in range(1009)]
    found = running_total(spark.createDataFrame(rows, "k long, v long").repartition(6), "k", "v", "upto")
    total, want = 0, []
    for k, v in sorted(rows):
        total += v
        want.append((k, v, total))
    assert sorted(map(tuple, found.collect())) == want


def significant(scores, rate):
    p = sorted(math.erfc(abs(g) / math.sqrt(2)) for g in scores)
    passing = [v for k, v in enumerate(p, 1) if v <= rate * k / len(p)]
    return {g for g in scores if passing and math.erfc(abs(g) / math.sqrt(2)) <= passing[-1]}


@pytest.mark.parametrize("strong", [0, 1, 40])
def test_discoveries_equal_the_ranked_procedure(spark, strong):
    rng = random.Random(strong)
    scores = [rng.gauss(0, 0.7) for _ in range(600)] + [3.1, -3.1, 3.1] * (strong > 0) + [rng.gauss(6, 2) for _ in range(strong)]
    df = spark.createDataFrame([(g,) for g in scores], "g_score double")
    found = [r[0] for r in discoveries(df, len(scores), 0.05).collect()]
    assert sorted(found) == sorted(g for g in scores if g in significant(scores, 0.05))


def test_significant_cells_of_the_stored_trips(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    _, rows = duckdb_rows(folder, cell_sql.GI_STAR_FULL_GRID_SQL)
    wanted = significant([r[4] for r in rows], 0.05)
    found = hot_spot_reports.significant_cells(spark, folder).collect()
    assert {r[:3] for r in found} == {tuple(r[:3]) for r in rows if r[4] in wanted}
    assert {r.kind for r in found} <= {"hot", "cold"} and all((r.kind == "hot") == (r.g_score > 0) for r in found)


def test_trends_equal_all_pairs_of_days(spark):
    rng, n_days = random.Random(1), 30
    series = {0: {4: 1}, 1: dict.fromkeys(range(n_days), 3), 2: {d: d + 1 for d in range(n_days)}, 3: {0: 5, 29: 5}}
    series |= {k: {d: rng.randrange(1, 5) for d in range(n_days) if rng.random() < k / 20} | {k: 1} for k in range(4, 20)}
    df = spark.createDataFrame([(k, d, c) for k, own in series.items() for d, c in own.items()], "k long, day int, count long")
    found = {r.k: r for r in trends(df, ["k"], n_days).collect()}
    assert found.keys() == series.keys()
    for k, own in series.items():
        c = [own.get(d, 0) for d in range(n_days)]
        s = sum((c[u] > c[t]) - (c[u] < c[t]) for u in range(n_days) for t in range(u))
        v = (n_days * (n_days - 1) * (2 * n_days + 5) - sum(g * (g - 1) * (2 * g + 5) for g in Counter(c).values())) / 18
        z = (s - (s > 0) + (s < 0)) / math.sqrt(v) if v else 0.0
        assert (found[k].total, found[k].s) == (sum(c), s) and math.isclose(found[k].z_score, z, abs_tol=1e-12)
    assert found[2].trend == "rising" and found[1].trend == "steady"
