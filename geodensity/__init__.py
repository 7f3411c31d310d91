"""Where and when located events concentrate, as Spark DataFrame jobs.

Counts points inside rectangular zones with a binned containment join, bins
events into a longitude x latitude x day grid and scores the cells with the
Getis-Ord Gi* statistic.  Every step is a lazy DataFrame transformation built
from Spark's built-in functions.
"""

from geodensity.functions.grid import DEFAULT_GRID, DAY_OF_YEAR_GRID, Grid

__all__ = ["Grid", "DEFAULT_GRID", "DAY_OF_YEAR_GRID"]
