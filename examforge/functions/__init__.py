"""Column expressions; each runs inside the JVM under whole-stage code generation."""
