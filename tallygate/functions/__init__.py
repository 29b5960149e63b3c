"""Scalar rules implemented as Spark SQL expression strings.

Every function takes SQL expressions (usually column names) and returns a SQL expression for use in
`selectExpr`, `where` or `spark.sql`. All of them compile to built-in functions and run in the JVM.
"""
