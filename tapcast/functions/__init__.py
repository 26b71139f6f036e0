"""Column expressions: each function maps columns to a column and runs in the JVM."""
