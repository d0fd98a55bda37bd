"""End-to-end jobs and reports.

Functions that take ``(spark, data_dir)`` are entry points that query the input tables in that directory. Any
output is written to a new directory under ``spark.checkpoint.dir``. Each is defined alongside the function
that implements it, which takes DataFrames or ``Books`` and, if it writes, an output directory.
"""
