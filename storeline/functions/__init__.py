"""Column expressions that run in the JVM and are independent of the session time zone.

Arguments typed ``str`` are column names or SQL expressions.
"""
