"""Column expressions for text, URIs, records, timestamps and numbers. All run natively in the JVM."""
