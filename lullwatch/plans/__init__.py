"""Predefined jobs that run on a directory of input tables.

Every job takes a Spark session and an input directory, and returns a DataFrame in which columns ending in
``_us`` are epoch microseconds. Jobs that write output also take ``out_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""
