"""Column expressions for parsing dirty text and JSON. All run natively in the JVM."""
