"""Column expressions built only from native Spark functions, so no data leaves the JVM."""
