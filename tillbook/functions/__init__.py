"""Column expressions for text, input parsing, money and dates. All run inside the JVM."""
