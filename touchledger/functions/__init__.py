"""Column expressions for cleaning and parsing text, timestamps, identifiers and JSON. All run natively in the JVM."""
