"""Builders for row-level Spark SQL expressions.

Each function takes SQL expression strings (usually column names) and returns one. The result works
in ``selectExpr``, ``where``, ``expr`` and ``spark.sql``, runs in generated JVM code, and is sent to
the JVM in a single call regardless of how many operators it contains.
"""
