"""Near-duplicate embeddings by exact, tiled cosine comparison.

**Leading dimensions first.** The vectors are scaled to length 1 and rotated onto
their principal components, which changes no cosine but gathers their length in the
first coordinates.  A product over the leading coordinates can grow by at most the
product of the two suffix lengths, so most pairs are ruled out after a part of the
coordinates.  The others go on, and their cosine is computed from all coordinates.

**Tiles.** The vectors are dealt into blocks of bounded size, and each pair of blocks
is a task of its own.  It returns every vector's number of links in the tile and the
links of a spanning forest, never the pairs, of which a dense group has very many.

The work is quadratic in the number of vectors, as that of any exact comparison
without a bound on their spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.functions.lineage import stored
from geodensity.operators.clusters import component_labels
from geodensity.sources.tables import read_table

BLOCK_ROWS = 8192
STRIP_ROWS = 512
STAGES = (0.375, 0.625)
"""Shares of the coordinates after which pairs are ruled out."""
SLACK = 1e-9


def _unit_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, rows)`` of the usable vectors, scaled to length 1 and filled up with zeros to ``width``."""
    positions, rows = [], np.zeros((len(column), width))
    for i, value in enumerate(column):
        if value.is_valid and len(value) and value.values.null_count == 0:
            row = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            top = np.abs(row).max()
            if np.isfinite(top) and top > 0:
                rows[len(positions), :len(row)] = row / top
                positions.append(i)
    rows = rows[:len(positions)]
    return np.array(positions, np.int64), rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The principal axes of all usable vectors as columns, the widest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            _, rows = _unit_rows(batch.column(0), width)
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["at", "value"])

    sums = vectors.select("embedding").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value"))
    moments = np.zeros(width * width)
    for at, value in sums.collect():  # width * width numbers, however many vectors there are
        moments[at] = value
    return np.linalg.eigh(moments.reshape(width, width))[1][:, ::-1]


def compare(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(i, j)`` with cosine ``left[i] @ right[j] >= least``, strip by strip."""
    width = left.shape[1]
    cuts = [max(1, round(share * width)) for share in STAGES]
    ends = [(np.sqrt((left[:, c:]**2).sum(1)), np.sqrt((right[:, c:]**2).sum(1))) for c in cuts]
    for start in range(0, len(left), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        part = left[strip, :cuts[0]] @ right[:, :cuts[0]].T
        i, j = np.nonzero(part + np.outer(ends[0][0][strip], ends[0][1]) >= least - SLACK)
        if len(i) > part.size // 16:  # a dense strip: whole products are faster than single ones
            i, j = np.nonzero(left[strip] @ right.T >= least - SLACK)
        i += start
        found = []
        for at in range(0, len(i), 100_000):
            a, b = i[at:at + 100_000], j[at:at + 100_000]
            near = np.einsum("ij,ij->i", left[a, :cuts[1]], right[b, :cuts[1]]) + ends[1][0][a] * ends[1][1][b] >= least - SLACK
            a, b = a[near], b[near]
            linked = np.einsum("ij,ij->i", left[a], right[b]) >= least
            found.append((a[linked], b[linked]))
        if found:
            yield tuple(map(np.concatenate, zip(*found, strict=True)))


def spanning(i: np.ndarray, j: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links ``(i, j)`` that join two groups yet apart; updates ``group``."""
    links = []
    while len(i):
        apart = group[i] != group[j]
        i, j = i[apart], j[apart]
        if len(i):
            links.append((int(i[0]), int(j[0])))
            group[group == group[j[0]]] = group[i[0]]
    return links


def similar_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id`` of every vector.

    Vectors are linked when their cosine, in double precision, is at least ``least``;
    ``component_id`` is the smallest ``vec_id`` that links lead to.  ``vectors`` needs a
    unique BIGINT ``vec_id`` and ``embedding``, an array of numbers; other columns are
    ignored.  A vector that is null, empty or zero, or holds a null or a non-finite
    number, is linked with nothing.  A shorter vector counts as filled up with zeros.
    """
    vectors = vectors.select("vec_id", "embedding")
    rows, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not rows or width is None or width < 1:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    axes = vectors.sparkSession.sparkContext.broadcast(_principal_axes(vectors, width))

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, units = _unit_rows(batch.column(1), width)
            turned = pa.array([r.tobytes() for r in units @ axes.value], pa.binary())
            yield pa.record_batch([batch.column(0).take(pa.array(at)), turned], names=["vec_id", "unit"])

    blocks = -(-rows // BLOCK_ROWS)
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    tiles = vectors.mapInArrow(rotate, "vec_id long, unit binary").select(
        "vec_id", "unit", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")).select(
        "vec_id", "unit", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, own = table.column("vec_id").to_numpy(), table.column("own").to_numpy()
        units = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(-1, width)
        same = table.column("x")[0] == table.column("y")[0]
        first = np.flatnonzero(own == table.column("x")[0].as_py())
        second = first if same else np.flatnonzero(own == table.column("y")[0].as_py())
        counts, group, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for i, j in compare(units[first], units[second], least):
            i, j = first[i], second[j]
            if same:
                i, j = i[i < j], j[i < j]
            counts += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
            links += spanning(i, j, group)
        some = np.flatnonzero(counts)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": np.append(ids[some], ids[pairs[:, 0]]), "b": np.append(ids[some], ids[pairs[:, 1]]),
                         "n": np.append(counts[some], np.zeros(len(pairs), np.int64))})

    # rows with a = b carry a vector's links in one tile, the others are links themselves
    found = stored(tiles.groupBy("x", "y").applyInArrow(tile, "a long, b long, n long"))
    counts = found.where("a = b").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = component_labels(found.where("a != b").select("a", "b")).withColumnRenamed("id", "vec_id")
    return vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("label", "vec_id").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored vector's links and near-duplicate group, of which the smallest id is kept."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
