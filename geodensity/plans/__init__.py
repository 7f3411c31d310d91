"""End-to-end jobs over a folder of trips, zones and grids tables.

Each public function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""
