"""Column expressions: pure ``Column -> Column`` functions, all JVM-side built-ins."""
