"""Column expressions that use built-in Spark functions and run in the JVM."""
