"""Space-time grids and the expressions that place events in them.

A cell is ``(x, y, z)``: ``x = floor(lon / step)`` and ``y = floor(lat / step)``
computed as double division (so -73.985 is -7399 and 40.51 is 4050, where
decimal arithmetic would give 4051), and ``z`` the day of the month or the day
of the year of the event's wall-clock time.  A grid's extent is an inclusive box
of cell indices; it fixes ``n``, the number of cells the Gi* statistic averages
over.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from geodensity.functions.parse import int_index


@dataclass(frozen=True)
class Grid:
    """An inclusive box of cell indices with a cell size and a time unit."""

    step: float = 0.01
    min_x: int = -7450
    max_x: int = -7370
    min_y: int = 4050
    max_y: int = 4090
    min_z: int = 1
    max_z: int = 31
    day_unit: str = "month"

    def __post_init__(self):
        if self.day_unit not in ("month", "year"):
            raise ValueError(f"day_unit must be 'month' or 'year', not {self.day_unit!r}")
        if not (self.step > 0):
            raise ValueError("step must be positive")
        if self.min_x > self.max_x or self.min_y > self.max_y or self.min_z > self.max_z:
            raise ValueError("grid bounds are inverted")

    @property
    def n_cells(self) -> int:
        return (
            (self.max_x - self.min_x + 1)
            * (self.max_y - self.min_y + 1)
            * (self.max_z - self.min_z + 1)
        )

    def cols(self) -> "GridCols":
        """The grid as literal columns."""
        return GridCols(
            step=F.lit(float(self.step)),
            min_x=F.lit(self.min_x), max_x=F.lit(self.max_x),
            min_y=F.lit(self.min_y), max_y=F.lit(self.max_y),
            min_z=F.lit(self.min_z), max_z=F.lit(self.max_z),
            n=F.lit(self.n_cells).cast("bigint"),
        )


DEFAULT_GRID = Grid()
DAY_OF_YEAR_GRID = Grid(max_z=366, day_unit="year")


@dataclass(frozen=True)
class GridCols:
    """A grid whose parameters are columns, so one plan can score many grids.

    For a single grid they are literals; for a table of grids they are columns
    carried with every row.
    """

    step: Column
    min_x: Column
    max_x: Column
    min_y: Column
    max_y: Column
    min_z: Column
    max_z: Column
    n: Column

    @classmethod
    def named(cls, prefix: str = "g_") -> "GridCols":
        return cls(*(F.col(prefix + f) for f in GRID_FIELDS))


GRID_FIELDS = ("step", "min_x", "max_x", "min_y", "max_y", "min_z", "max_z", "n")


def cell_index(coord: Column, step: Column, what: str) -> Column:
    """``floor(coord / step)`` in double arithmetic, as INT."""
    return int_index(F.floor(coord.cast("double") / step.cast("double")), what)


def day_bucket(ts: Column, day_unit: str | Column) -> Column:
    """Day of month (1..31) or day of year (1..366) of a TIMESTAMP_NTZ."""
    if isinstance(day_unit, str):
        if day_unit == "month":
            return F.dayofmonth(ts)
        if day_unit == "year":
            return F.dayofyear(ts)
        raise ValueError(f"unknown day unit {day_unit!r}")
    return F.when(day_unit == "month", F.dayofmonth(ts)).otherwise(F.dayofyear(ts))


def in_extent(x: Column, y: Column, z: Column, g: GridCols) -> Column:
    """Whether a cell lies inside the grid's inclusive bounds."""
    return (
        x.between(g.min_x, g.max_x)
        & y.between(g.min_y, g.max_y)
        & z.between(g.min_z, g.max_z)
    )


def _axis_width(v: Column, lo: Column, hi: Column) -> Column:
    """Cells of [v-1, v+1] that fall inside [lo, hi]; 0 when none do."""
    v = v.cast("bigint")
    return F.greatest(
        F.lit(0).cast("bigint"),
        F.least(v + 1, hi.cast("bigint")) - F.greatest(v - 1, lo.cast("bigint")) + 1,
    )


def neighbourhood_weight(x: Column, y: Column, z: Column, g: GridCols) -> Column:
    """``W``: grid cells within 1 of ``(x, y, z)`` on every axis, itself included.

    Depends on position only: 27 inside, 18 on a face, 12 on an edge, 8 at a
    corner, fewer or 0 outside the extent.
    """
    return (
        _axis_width(x, g.min_x, g.max_x)
        * _axis_width(y, g.min_y, g.max_y)
        * _axis_width(z, g.min_z, g.max_z)
    )
