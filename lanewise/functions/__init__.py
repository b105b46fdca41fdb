"""Column expressions: each builds a column that runs in the JVM."""
