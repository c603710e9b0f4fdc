"""Column expressions. All are native Spark functions, so they run inside the JVM."""
