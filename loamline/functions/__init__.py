"""Column expressions for numbers, timestamps, statistics and names. All run inside the JVM."""
