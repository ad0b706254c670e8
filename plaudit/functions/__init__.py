"""Column expressions: pure functions from columns to columns that run inside the JVM."""
