"""Column expressions built entirely from Spark SQL functions, so they run inside the JVM."""
