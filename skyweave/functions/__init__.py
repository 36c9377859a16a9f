"""Column expressions. Each takes column names and compiles to built-in Spark functions; there are no UDFs.

Larger expressions are written in SQL, which is parsed in a single JVM call; the Column API needs one per operator.
"""
