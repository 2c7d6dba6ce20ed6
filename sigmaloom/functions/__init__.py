"""Column expressions and helpers for adding them. All use built-in Spark functions and run in the JVM."""
