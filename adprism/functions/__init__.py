"""Scalar and aggregate expression helpers, built entirely on Spark's built-in functions.

Each helper takes and returns Spark SQL expression strings. They are composable, work in `selectExpr`,
`where` and streaming queries, and need only one JVM call per column, even in wide projections.
"""
