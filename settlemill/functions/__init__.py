"""Scalar transformations for the feed, written as Spark SQL expressions.

Each function takes a SQL string (a column name or any expression) and returns a SQL string for use in
``selectExpr``, ``where`` or ``spark.sql``. Strings are used instead of ``Column`` objects because a record layout
expands to about a thousand expression nodes: building them one JVM call at a time takes most of a
second per table. None of these functions run Python on the executors.
"""
