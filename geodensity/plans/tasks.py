"""Running a list of hot-zone and hot-cell tasks from one submission.

A task is ``("hotzoneanalysis", [point_source, zone_source])`` or
``("hotcellanalysis", [trip_source])``, or ``"hotcellscores"`` with the same source to
write the scores too; names match ignoring case.  Task ``i``
(0-based) writes headerless comma CSV to ``output_prefix + str(i)``,
overwriting it.  Tasks run in order and share nothing; an unknown name or a
wrong number of sources stops the run at that task, after the earlier tasks'
folders are written.

A source is either a stored Parquet table (a path ending in ``.parquet``) or a
folder of delivered text files (``;``-delimited trip files, tab-delimited zone
files).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from geodensity.functions.grid import DEFAULT_GRID
from geodensity.functions.lineage import checkpoint_dir
from geodensity.operators import cells as cell_ops
from geodensity.operators import ingest
from geodensity.operators import zones as zone_ops
from geodensity.sources import delivered, tables
from geodensity.sources.sinks import write_csv

TASK_ARITY = {"hotzoneanalysis": 2, "hotcellanalysis": 1, "hotcellscores": 1}
RESULT_SCHEMA = "task_index INT, task STRING, output_path STRING, row_count BIGINT"


class TaskError(ValueError):
    """A task with an unknown name or the wrong number of sources."""


def _read_trips(spark: SparkSession, source: str) -> DataFrame:
    if source.rstrip("/").endswith(".parquet"):
        return tables.spread(spark.read.parquet(source))
    return delivered.read_trip_files(spark, source, numbered=False)


def _read_zones(spark: SparkSession, source: str) -> DataFrame:
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(source)
    return delivered.read_zone_files(spark, source)


def hot_zone_task(spark: SparkSession, point_source: str, zone_source: str) -> DataFrame:
    """Pickups per rectangle text, sorted by the text."""
    points = ingest.valid_points(_read_trips(spark, point_source)).select("lon", "lat")
    zones = ingest.upright_zones(_read_zones(spark, zone_source))
    return zone_ops.hot_zones(points, zones)


def hot_cell_task(spark: SparkSession, trip_source: str, k: int = 50, with_score: bool = False) -> DataFrame:
    """The ``k`` cells with the highest Gi*, in rank order: ``x, y, z``, and ``g_score`` if asked for."""
    points = ingest.valid_points(_read_trips(spark, trip_source), need_time=True)
    return cell_ops.hot_cells(points, DEFAULT_GRID, k, with_score)


def run_tasks(spark: SparkSession, output_prefix: str,
              tasks: list[tuple[str, list[str]]]) -> DataFrame:
    """Run ``tasks`` in order; one row per completed task.

    ``row_count`` is read back from the written folder, so it counts what was
    written, not what was planned.
    """
    done = []
    for i, (name, sources) in enumerate(tasks):
        task = name.lower()
        if task not in TASK_ARITY:
            raise TaskError(f"task {i}: unknown task {name!r}")
        if len(sources) != TASK_ARITY[task]:
            raise TaskError(f"task {i}: {task} takes {TASK_ARITY[task]} sources, got {len(sources)}")
        if task == "hotzoneanalysis":
            result = hot_zone_task(spark, *sources)
        else:
            result = hot_cell_task(spark, *sources, with_score=task == "hotcellscores")
        out = f"{output_prefix}{i}"
        write_csv(result, out)
        written = spark.read.csv(out).count()
        done.append((i, task, out, written))
    return spark.createDataFrame(done, RESULT_SCHEMA)


def task_batch_run(spark: SparkSession, tables_dir: str, output_prefix: str | None = None) -> DataFrame:
    """The hot-zone task and then the hot-cell task over the stored tables.

    Outputs go to ``output_prefix`` + task index; by default to a fresh folder
    under the session's checkpoint folder.
    """
    if output_prefix is None:
        output_prefix = f"{checkpoint_dir(spark).rstrip('/')}/tasks-{uuid.uuid4().hex}/output"
    trips = os.path.join(tables_dir, "trips.parquet")
    zones = os.path.join(tables_dir, "zones.parquet")
    return run_tasks(spark, output_prefix, [
        ("hotzoneanalysis", [trips, zones]),
        ("hotcellanalysis", [trips]),
    ])
