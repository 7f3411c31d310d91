"""Delivered-file readers, the CSV writer and the task runner.

The trip and zone lines written here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from geodensity.plans import tasks
from geodensity.sources import delivered
from geodensity.sources.sinks import write_csv

TRIP_LINES = [
    "CMT;2009-01-24 16:18:23;2009-01-24 16:30:00;1;2.5;(-73.985,40.758);(-73.99,40.75);Cash;8.1;0;8.1",
    "VTS;2009-01-25 01:00:00;;2;1;(1,1);;CREDIT;5;1;6",
    "DDS;2009-01-26 02:00:00;2009-01-26 02:10:00;1;1;(-73.985,40.758);(1,2);Cash;5;0;5",
]
ZONE_LINES = ["-74.0,40.7,-73.9,40.8", "0,0,2,2\tstand", "0,0,2,2"]


def _write_lines(spark, lines, folder):
    spark.createDataFrame([(ln,) for ln in lines], "value STRING").coalesce(1).write.text(folder)


def test_trip_files_keep_fields_file_and_line(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "trips")
    _write_lines(spark, TRIP_LINES, folder)
    rows = delivered.read_trip_files(spark, folder).orderBy("src_line").collect()
    assert [r.src_line for r in rows] == [1, 2, 3]
    assert len({r.src_file for r in rows}) == 1 and rows[0].src_file.startswith("part-")
    assert rows[0].vendor == "CMT" and rows[0].pickup_point == "(-73.985,40.758)" and rows[0].total == "8.1"
    assert rows[1].dropoff_time is None and rows[1].payment == "CREDIT"
    assert rows[0].received_at is not None


def test_zone_files_keep_the_text_before_the_tab(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "zones")
    _write_lines(spark, ZONE_LINES, folder)
    rows = delivered.read_zone_files(spark, folder).orderBy("line_no").collect()
    assert [r.zone_line for r in rows] == ZONE_LINES
    assert [r.line_no for r in rows] == [1, 2, 3]


def test_hot_zone_task_from_files_writes_sorted_quoted_csv(spark, tmp_dir):
    trips_dir, zones_dir = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "z")
    _write_lines(spark, TRIP_LINES, trips_dir)
    _write_lines(spark, ZONE_LINES, zones_dir)
    prefix = os.path.join(tmp_dir, "out")
    done = tasks.run_tasks(spark, prefix, [("HotZoneAnalysis", [trips_dir, zones_dir]),
                                           ("hotcellanalysis", [trips_dir])]).collect()
    assert [(r.task_index, r.task, r.row_count) for r in done] == [
        (0, "hotzoneanalysis", 2), (1, "hotcellanalysis", 3)]
    parts = sorted(f for f in os.listdir(prefix + "0") if f.startswith("part-"))
    text = "".join(open(os.path.join(prefix + "0", f)).read() for f in parts)
    assert text.splitlines() == ['"-74.0,40.7,-73.9,40.8",2', '"0,0,2,2",2']


def test_unknown_task_fails_after_earlier_outputs(spark, tmp_dir):
    trips_dir = os.path.join(tmp_dir, "t")
    _write_lines(spark, TRIP_LINES, trips_dir)
    prefix = os.path.join(tmp_dir, "out")
    with pytest.raises(tasks.TaskError, match="unknown task"):
        tasks.run_tasks(spark, prefix, [("hotcellanalysis", [trips_dir]), ("coldcells", [trips_dir])])
    assert os.path.isdir(prefix + "0") and not os.path.exists(prefix + "1")
    with pytest.raises(tasks.TaskError, match="takes 2 sources"):
        tasks.run_tasks(spark, prefix, [("hotzoneanalysis", [trips_dir])])


def test_csv_sink_keeps_sort_order_across_parts(spark, tmp_dir):
    df = spark.range(0, 1000, numPartitions=7).selectExpr("cast(id as string) AS k", "id").orderBy("k")
    out = os.path.join(tmp_dir, "sorted")
    write_csv(df, out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    keys = [line.split(",")[0] for f in parts for line in open(os.path.join(out, f)).read().splitlines()]
    assert keys == sorted(str(i) for i in range(1000))


def test_a_file_read_by_several_tasks_keeps_its_line_numbers(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "large files")
    for sub, count in (("a", 5000), ("b", 700)):
        os.makedirs(os.path.join(folder, sub))
        with open(os.path.join(folder, sub, "trips.csv"), "w") as f:
            f.writelines(f"line {i}\n" for i in range(1, count + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(os.path.join(folder, "a")).rdd.getNumPartitions() > 5
        rows = delivered.read_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert all(r.line == f"line {r.src_line}" for r in rows)
    assert {f: sum(r.src_file == f for r in rows) for f in {r.src_file for r in rows}} == {
        "a/trips.csv": 5000, "b/trips.csv": 700}


def test_scored_cells_are_written_in_rank_order(spark, tmp_dir):
    trips_dir, prefix = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "out")
    _write_lines(spark, TRIP_LINES, trips_dir)
    tasks.run_tasks(spark, prefix, [("hotcellscores", [trips_dir])])
    rows = [tuple(r) for r in spark.read.schema("x INT, y INT, z INT, g DOUBLE").csv(prefix + "0").collect()]
    assert len(rows) == 3 and rows == sorted(rows, key=lambda r: (-r[3], *r[:3]))
