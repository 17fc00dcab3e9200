"""Column expressions for parsing report cells. All run in the JVM and return null for invalid input."""
