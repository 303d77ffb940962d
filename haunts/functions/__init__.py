"""Column expressions for coordinates, timestamps and scores. All of them run inside the JVM."""
