"""Column expressions shared by every job (all built-in, JVM-side)."""
