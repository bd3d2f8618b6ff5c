"""Column expressions composed from built-in Spark functions, which run inside the JVM."""
