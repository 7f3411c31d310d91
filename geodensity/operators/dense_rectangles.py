"""Points and rectangles where most points lie in many rectangles.

The pairs of a containment join grow with the points times the rectangles.  Here none are built.
Every rectangle lies in a few square bins at least as wide as itself, and each bin's points and
rectangles meet in a group.  Within a group sorted coordinates answer all rectangles, or all
points, at once, in time that grows with the rows and not with their pairs.  A bin with very many
rows is dealt into several groups of bounded size, and the results of all groups are put together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geodensity.functions.lineage import stored
from geodensity.operators.containment import LEVEL_COLS, explode_points, explode_zones, zone_levels

BOUNDS = ["min_lon", "min_lat", "max_lon", "max_lat"]
BINS = {"bin_size": 0.04, "max_bins_per_axis": 3, "level_step": 3}
MOST_ROWS = 1_000_000
"""A group has about so many points and so many rectangles at most."""
MOST_KEYS = 8
"""A group has points of about so many keys at most, as it may return every rectangle for each of them."""
FEW = 32
"""So few rectangles are held against points one by one."""

Meet = Callable[[pa.Table, pa.Table], pa.Table]


def weight_inside(x: np.ndarray, y: np.ndarray, weight: np.ndarray, bounds: Sequence[np.ndarray],
                  edges: bool = True) -> np.ndarray:
    """The summed ``weight`` of the points in each rectangle; without ``edges``, of those off its boundary.

    The points are sorted by ``x``, which makes a rectangle's columns a range, and are then parted by one
    binary digit of their rank in ``y`` after another (a wavelet matrix).
    """
    x0, y0, x1, y1 = bounds
    low, high = ("left", "right") if edges else ("right", "left")
    by_x, by_y = np.argsort(x, kind="stable"), np.argsort(y, kind="stable")
    first, last = np.searchsorted(x[by_x], x0, low), np.searchsorted(x[by_x], x1, high)
    below, upto = np.searchsorted(y[by_y], y0, low), np.searchsorted(y[by_y], y1, high)
    total = np.zeros(len(x0), np.int64)
    some = np.flatnonzero((first < last) & (below < upto))
    # the weight up to the upper edge, less that below the lower one
    lifted = some[below[some] > 0]
    start, end = (np.concatenate([at[some], at[lifted]]) for at in (first, last))
    limit, found = np.concatenate([upto[some], below[lifted]]), np.zeros(len(some) + len(lifted), np.int64)
    rank = np.empty(len(x), np.int64)
    rank[by_y] = np.arange(len(x))
    rank, weight = rank[by_x], weight[by_x]
    for digit in reversed(range(len(x).bit_length())):
        zero = rank >> digit & 1 == 0
        zeros = np.concatenate([[0], np.cumsum(zero)])
        sums = np.concatenate([[0], np.cumsum(np.where(zero, weight, 0))])
        one = limit >> digit & 1 == 1
        found += np.where(one, sums[end] - sums[start], 0)
        start, end = (np.where(one, zeros[-1] + at - zeros[at], zeros[at]) for at in (start, end))
        rank, weight = (np.concatenate([v[zero], v[~zero]]) for v in (rank, weight))
    total[some] = found[:len(some)]
    total[lifted] -= found[len(some):]
    return total


def covered(x: np.ndarray, y: np.ndarray, bounds: Sequence[np.ndarray]) -> np.ndarray:
    """Whether each point lies in any of the rectangles.

    A rectangle adds one to all places right of and above its lower left corner, and its other corners take it back.
    """
    x0, y0, x1, y1 = bounds
    past_x, past_y = np.nextafter(x1, np.inf), np.nextafter(y1, np.inf)
    signs = np.repeat(np.array([1, -1, -1, 1]), len(x0))
    nowhere = np.full(len(x), -np.inf)
    return weight_inside(np.concatenate([x0, past_x, x0, past_x]), np.concatenate([y0, y0, past_y, past_y]), signs,
                         (nowhere, nowhere, x, y)) > 0


def first_around(x: np.ndarray, y: np.ndarray, bounds: Sequence[np.ndarray]) -> np.ndarray:
    """The number of the first rectangle around each point, or -1.  Halves of the list are searched in turn."""
    found = np.full(len(x), -1)
    todo = [(np.arange(len(x)), 0, len(bounds[0]))]
    while todo:
        rows, start, end = todo.pop()
        if end - start <= FEW:
            for i in range(start, end):
                x0, y0, x1, y1 = (b[i] for b in bounds)
                inside = (x[rows] >= x0) & (x[rows] <= x1) & (y[rows] >= y0) & (y[rows] <= y1)
                found[rows[inside]] = i
                rows = rows[~inside]
        elif len(rows):
            middle = (start + end) // 2
            early = covered(x[rows], y[rows], [b[start:middle] for b in bounds])
            todo += [(rows[early], start, middle), (rows[~early], middle, end)]
    return found


def _numbers(table: pa.Table, names: Sequence[str]) -> list[np.ndarray]:
    return [table.column(c).to_numpy() for c in names]


def in_groups(points: DataFrame, zones: DataFrame, meet: Meet, schema: StructType, keys: Sequence[str] = ()) -> DataFrame:
    """What ``meet`` returns for each group of points and rectangles that may contain them.

    Every point meets every rectangle around it in exactly one group.  A full bin's points are dealt by their
    ``keys``, so that results for each of the keys' values come from one group, or from few if it has very many points.
    """
    points, zones = stored(points), stored(zones)
    sides = [explode_points(points, list(zone_levels(zones, **BINS)) or [0], BINS["bin_size"]), explode_zones(zones, **BINS)]
    full = F.ceil(F.count(F.lit(1)) / MOST_ROWS)
    sizes = [full, full]
    if keys:
        sides[0] = sides[0].withColumn("_key", F.xxhash64(*keys))
        sizes[0] = F.greatest(full, F.ceil(F.approx_count_distinct("_key") / MOST_KEYS))
    # few bins are that full
    shares = [F.broadcast(side.groupBy(*LEVEL_COLS).agg(size.cast("int").alias(f"_of{i}")).where(f"_of{i} > 1"))
              for i, (side, size) in enumerate(zip(sides, sizes))]
    if keys:
        frequent = sides[0].groupBy(*LEVEL_COLS, "_key").agg(full.cast("int").alias("_of_key")).where("_of_key > 1")
        sides[0] = sides[0].join(F.broadcast(frequent), [*LEVEL_COLS, "_key"], "left")
    dealt = []
    for i, (side, rows) in enumerate(zip(sides, (points, zones))):
        for share in shares:
            side = side.join(share, LEVEL_COLS, "left")
        own, other = F.coalesce(f"_of{i}", F.lit(1)), F.coalesce(f"_of{1 - i}", F.lit(1))
        part = F.pmod(F.xxhash64(*rows.columns), own)
        if keys and i == 0:
            within = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_of_key", F.lit(1)))
            part = F.pmod(F.pmod("_key", own) + within, own)
        dealt.append(side.withColumns({
            f"_part{i}": part.cast("int"),
            f"_part{1 - i}": F.explode(F.sequence(F.lit(0), other - 1))}).drop("_of0", "_of1", "_key", "_of_key")
            .groupBy(*LEVEL_COLS, "_part0", "_part1"))
    return dealt[0].cogroup(dealt[1]).applyInArrow(meet, schema)


def count_inside(locations: DataFrame, rectangles: DataFrame, keys: Sequence[str] = (), edges: bool = False) -> DataFrame:
    """``rectangles`` without their bounds, with ``keys`` of the locations and the summed ``weight`` inside as ``inside``.

    ``locations`` has ``lon, lat, weight`` and ``keys``.  A rectangle has one row or more for each of the keys'
    values inside it, to be summed.  With ``edges``, ``on_edge`` has the weight exactly on its boundary.
    """
    kept = [c for c in rectangles.columns if c not in BOUNDS]

    def meet(points: pa.Table, zones: pa.Table) -> pa.Table:
        x, y, weight = _numbers(points, ["lon", "lat", "weight"])
        bounds = _numbers(zones, BOUNDS)
        code = np.zeros(len(x), np.int64)
        for key in keys:
            values = points.column(key).combine_chunks().dictionary_encode("encode")
            code = np.unique(code * len(values.dictionary) + values.indices.to_numpy(), return_inverse=True)[1]
        order = np.argsort(code, kind="stable")
        parts = []
        for rows in np.split(order, np.flatnonzero(np.diff(code[order])) + 1):
            inside = weight_inside(x[rows], y[rows], weight[rows], bounds)
            hit = np.flatnonzero(inside)
            part = zones.select(kept).take(pa.array(hit))
            for key in keys:
                part = part.append_column(key, points.column(key).take(pa.array(np.repeat(rows[:1], len(hit)))))
            part = part.append_column("inside", pa.array(inside[hit]))
            if edges:
                off = weight_inside(x[rows], y[rows], weight[rows], bounds, edges=False)
                part = part.append_column("on_edge", pa.array((inside - off)[hit]))
            parts.append(part)
        return pa.concat_tables(parts)

    schema = StructType([*rectangles.select(*kept).schema, *(locations.schema[key] for key in keys)]).add("inside", "long")
    return in_groups(locations, rectangles, meet, schema.add("on_edge", "long") if edges else schema, keys)


def smallest_around(locations: DataFrame, rectangles: DataFrame) -> DataFrame:
    """``lon, lat, area, rectangle``: the smallest rectangle around each location in each of its groups.

    Of equally large ones the first by text is taken.  Locations in no rectangle are left out.
    """
    def meet(points: pa.Table, zones: pa.Table) -> pa.Table:
        x0, y0, x1, y1 = _numbers(zones, BOUNDS)
        zones = zones.select(["rectangle"]).append_column("area", pa.array((x1 - x0) * (y1 - y0)))
        order = pc.sort_indices(zones, sort_keys=[("area", "ascending"), ("rectangle", "ascending")]).to_numpy()
        found = first_around(*_numbers(points, ["lon", "lat"]), [b[order] for b in (x0, y0, x1, y1)])
        hit = np.flatnonzero(found >= 0)
        around = zones.take(pa.array(order[found[hit]]))
        return points.select(["lon", "lat"]).take(pa.array(hit)).append_column(
            "area", around.column("area")).append_column("rectangle", around.column("rectangle"))

    return in_groups(locations.select("lon", "lat"), rectangles.select("rectangle", *BOUNDS), meet,
                     "lon double, lat double, area double, rectangle string")


def locations_covered(locations: DataFrame, rectangles: DataFrame) -> DataFrame:
    """The locations in at least one rectangle, once for each of their groups with one."""
    columns = locations.columns

    def meet(points: pa.Table, zones: pa.Table) -> pa.Table:
        return points.select(columns).filter(pa.array(covered(*_numbers(points, ["lon", "lat"]), _numbers(zones, BOUNDS))))

    return in_groups(locations, rectangles.select(*BOUNDS).distinct(), meet, locations.schema)
