"""Permutation test, bursts and hot-spot patterns against plain Python."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest

from compare import duckdb_rows
from geodensity.functions.grid import Grid
from geodensity.operators.dense_grid import burst_score, bursts, permutation_test
from geodensity.plans import hot_spot_reports
from geodensity.plans.cell_sql import CELLS

SMALL = Grid(min_x=-2, max_x=3, min_y=10, max_y=14, min_z=1, max_z=6)
COUNTS = "x int, y int, z int, count long"


def cells_of(grid):
    return list(product(*(range(getattr(grid, f"min_{a}"), getattr(grid, f"max_{a}") + 1) for a in "xyz")))


def around(counts, cell):
    return sum(counts.get(tuple(a + b for a, b in zip(cell, d)), 0) for d in product((-1, 0, 1), repeat=3))


def test_p_values_are_near_an_independent_simulation(spark):
    rng = random.Random(4)
    cells = cells_of(SMALL)
    counts = {c: rng.choice((0, 0, 1, 2, 9)) for c in cells}
    rows = [(*c, n) for c, n in counts.items() if n] + [(50, 50, 1, 1000)]  # outside the grid
    found = {tuple(r[:3]): r for r in permutation_test(spark.createDataFrame(rows, COUNTS), SMALL, 999, 3).collect()}
    again = permutation_test(spark.createDataFrame(rows[::-1], COUNTS).repartition(5), SMALL, 999, 3).collect()
    assert {tuple(r[:3]): r for r in again} == found and found.keys() == counts.keys()
    real, reached, n = {c: around(counts, c) for c in cells}, Counter(), 400
    for _ in range(n):
        values = list(counts.values())
        rng.shuffle(values)
        dealt = dict(zip(cells, values))
        reached.update(c for c in cells if around(dealt, c) >= real[c])
    for c in cells:
        assert (found[c]["count"], found[c].neighbor_sum) == (counts[c], real[c])
        q = reached[c] / n
        assert abs(found[c].p_value - q) <= 0.02 + 6 * math.sqrt(max(q * (1 - q), 0.01) * (1 / n + 1 / 999))


def test_equal_counts_are_never_unusual(spark):
    for n in (0, 3):
        rows = [(*c, n) for c in cells_of(SMALL) if n]
        assert {r.p_value for r in permutation_test(spark.createDataFrame(rows, COUNTS), SMALL, 20).collect()} == {1.0}


def greedy(counts, grid, largest, k):
    """Bursts by scoring every box from its own cells."""
    total, place, day = sum(counts.values()), Counter(), Counter()
    for (x, y, z), n in counts.items():
        place[x, y] += n
        day[z] += n
    boxes = []
    for start in cells_of(grid):
        for size in product(*(range(1, m + 1) for m in largest)):
            end = tuple(a + s - 1 for a, s in zip(start, size))
            if all(b <= m for b, m in zip(end, (grid.max_x, grid.max_y, grid.max_z))):
                inside = set(product(*(range(a, b + 1) for a, b in zip(start, end))))
                c = sum(counts.get(i, 0) for i in inside)
                e = sum(place[i] for i in {i[:2] for i in inside}) * sum(day[i] for i in {i[2] for i in inside}) / max(total, 1)
                if burst_score(c, e, total) > 0:
                    boxes.append((-burst_score(c, e, total), len(inside), start, end, c, inside))
    out, used = [], set()
    for score, _, start, end, c, inside in sorted(boxes, key=lambda b: b[:4]):
        if len(out) < k and not inside & used:
            used |= inside
            out.append((start, end, c, -score))
    return out


@pytest.mark.parametrize("planted", [False, True])
def test_bursts_equal_scoring_every_box(spark, planted):
    rng = random.Random(planted)
    counts = {c: rng.choice((0, 1, 1, 2)) for c in cells_of(SMALL)}
    if planted:
        counts |= {c: 9 for c in product((0, 1), (11, 12), (3, 4))}
    for times in (1, 2):
        df = spark.createDataFrame([(*c, n * times) for c, n in counts.items() if n], COUNTS)
        found = bursts(df, SMALL, (2, 3, 2), 4).collect()
        want = greedy({c: n * times for c, n in counts.items()}, SMALL, (2, 3, 2), 4)
        assert [((r.x_from, r.y_from, r.z_from), (r.x_to, r.y_to, r.z_to), r["count"], r.score) for r in found] == want
    assert not planted or want[0][:2] == ((0, 11, 3), (1, 12, 4))


def test_no_events_make_no_bursts(spark):
    assert bursts(spark.createDataFrame([], COUNTS), SMALL, (2, 2, 2), 3).collect() == []


def test_patterns_of_the_stored_trips(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    _, rows = duckdb_rows(folder, f"SELECT x, y, CAST(ts AS DATE) FROM ({CELLS})")
    first, n_days = date(2009, 1, 1), 90
    counts = Counter((x, y, (d - first).days) for x, y, d in rows if first <= d < first + timedelta(n_days))
    lows, highs, n = (-7450, 4050, 0), (-7370, 4090, n_days - 1), 81 * 41 * n_days
    mean = sum(counts.values()) / n
    deviation = math.sqrt(sum(c * c for c in counts.values()) / n - mean * mean)
    sums = Counter()
    for cell, c in counts.items():
        if all(a <= v <= b for a, v, b in zip(lows, cell, highs)):
            for d in product((-1, 0, 1), repeat=3):
                sums[tuple(v + i for v, i in zip(cell, d))] += c
    hot = defaultdict(set)
    for cell, total in sums.items():
        if all(a <= v <= b for a, v, b in zip(lows, cell, highs)):
            w = math.prod(min(v + 1, b) - max(v - 1, a) + 1 for a, v, b in zip(lows, cell, highs))
            if (total - mean * w) / (deviation * math.sqrt((n * w - w * w) / (n - 1))) >= 1.96:
                hot[cell[:2]].add(cell[2])
    trend = {(r.x, r.y): r.trend for r in hot_spot_reports.place_trends(spark, folder).collect()}

    def pattern(place, days):
        if len(days) >= 81:
            return "historical" if 89 not in days else {"rising": "intensifying", "falling": "diminishing"}.get(trend.get(place), "persistent")
        if 89 in days:
            return "new" if len(days) == 90 - min(days) else "sporadic"
        return "past"

    want = {(*p, len(days), trend.get(p, "steady"), pattern(p, days)) for p, days in hot.items()}
    assert set(map(tuple, hot_spot_reports.emerging_hot_spots(spark, folder).collect())) == want
