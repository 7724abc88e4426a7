"""Builders for row-level and aggregate SQL expressions, all evaluated in the JVM.

Each takes Spark SQL expressions, usually column names, and returns one, so they can be nested and
passed to ``selectExpr``, ``where`` or ``expr``. Building the larger plans from Column objects
instead would take thousands of JVM calls, and several seconds, before any data is read.
"""
