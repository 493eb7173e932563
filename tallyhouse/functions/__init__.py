"""Column functions that are not built into Spark. All of them run inside the JVM."""
