"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings (usually column names) and returns one for use in
`selectExpr`, `where` or `F.expr`. Only built-in functions are used. SQL strings also work inside
higher-order function lambdas, and even a long expression is sent to the JVM in a single call.
"""
