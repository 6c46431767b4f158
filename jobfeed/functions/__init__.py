"""Column expressions: pure ``Column -> Column`` functions that stay in the JVM."""
