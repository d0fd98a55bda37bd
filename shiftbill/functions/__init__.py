"""Builders for scalar and aggregate Spark SQL expressions.

Each function takes column names or SQL expressions and returns a SQL string for use in ``selectExpr``,
``where``, ``expr`` or ``spark.sql``. The expressions use only built-in functions, so they support codegen.
"""
