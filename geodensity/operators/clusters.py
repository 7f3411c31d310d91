"""Connected regions of cells that touch in space and time.

Regions are the connected components of the graph whose nodes are cells and
whose edges join cells at most 1 apart on every axis.  They are found with the
alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): each round is a group-by and a
join over the edge list, the edge list shrinks to one star per component, and
the number of rounds grows with the logarithm of the component size, not its
diameter.  The edge list is stored every round, so a lost executor costs
one round.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodensity.functions.grid import Grid
from geodensity.functions.lineage import cut, stored

CELL = ["x", "y", "z"]


def _downward(edges: DataFrame) -> DataFrame:
    """Undirected edges ``(a, b)`` as distinct pairs with ``a > b``, without loops."""
    return edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = around.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return around.where(F.col("v") > F.col("u")).join(least, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a").where(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b"))).distinct()


def _digest(links: DataFrame) -> tuple:
    """A fingerprint of the set of links, the same in whatever order they are read."""
    h = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h % F.lit(2**31))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """``id, label`` of every node with an edge: the smallest node of its component.

    ``edges`` has BIGINT columns ``a, b`` (undirected, any order, repeats and
    loops allowed; a node with loops only is left out).  Rounds go on until the
    links no longer change.
    """
    links = stored(_downward(edges))
    before, now = None, _digest(links)
    while now != before:
        links = stored(_small_star(_large_star(links)))
        before, now = now, _digest(links)
    # every component is now a star around its smallest node
    return links.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The smallest node of each node's connected component.

    ``nodes`` has a BIGINT column ``id``; ``edges`` has ``a, b`` (undirected,
    any order, repeats and loops allowed).  Returns ``id, label``.
    """
    return nodes.join(component_labels(edges), "id", "left").select(
        "id", F.coalesce(F.col("label"), F.col("id")).alias("label"))


def _cell_id(x: Column, y: Column, z: Column, grid: Grid) -> Column:
    """A BIGINT for a cell inside the grid, ordered like ``(x, y, z)``."""
    ny = grid.max_y - grid.min_y + 1
    nz = grid.max_z - grid.min_z + 1
    return ((x.cast("bigint") - grid.min_x) * ny + (y - grid.min_y)) * nz + (z - grid.min_z)


def _cell_of(i: Column, grid: Grid) -> tuple[Column, Column, Column]:
    ny = grid.max_y - grid.min_y + 1
    nz = grid.max_z - grid.min_z + 1
    x = (F.floor(i / F.lit(ny * nz)) + grid.min_x).cast("int")
    y = (F.floor((i % F.lit(ny * nz)) / F.lit(nz)) + grid.min_y).cast("int")
    z = (i % F.lit(nz) + grid.min_z).cast("int")
    return x, y, z


def cell_regions(cells: DataFrame, grid: Grid) -> DataFrame:
    """Touching cells grouped into regions.

    ``cells`` holds distinct cells inside ``grid`` (``x, y, z`` and any other
    columns).  Adds ``region_x, region_y, region_z`` (the region's smallest cell
    by x, then y, then z) and ``region_size``.  Edges come from the 26 offsets
    around each cell and an equi-join on the neighbour's coordinates.
    """
    cells = cut(cells)
    offsets = F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx, dy, dz in product((-1, 0, 1), repeat=3) if (dx, dy, dz) != (0, 0, 0)
    ])
    node = cells.select(_cell_id(F.col("x"), F.col("y"), F.col("z"), grid).alias("id"), *CELL)
    cand = node.select(F.col("id").alias("a"), F.explode(offsets).alias("o"), *CELL).select(
        "a",
        (F.col("x") + F.col("o.dx")).alias("x"),
        (F.col("y") + F.col("o.dy")).alias("y"),
        (F.col("z") + F.col("o.dz")).alias("z"),
    )
    edges = cand.join(node.withColumnRenamed("id", "b"), CELL, "inner").select("a", "b")
    labels = components(node.select("id"), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("region_size"))
    rx, ry, rz = _cell_of(F.col("label"), grid)
    lab = labels.join(sizes, "label").select(
        "id", rx.alias("region_x"), ry.alias("region_y"), rz.alias("region_z"), "region_size")
    with_id = cells.withColumn("id", _cell_id(F.col("x"), F.col("y"), F.col("z"), grid))
    return with_id.join(lab, "id").drop("id")
