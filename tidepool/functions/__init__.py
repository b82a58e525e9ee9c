"""Column-expression builders, evaluated inside the JVM (no Python UDFs)."""
