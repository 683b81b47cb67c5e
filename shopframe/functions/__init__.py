"""Column expressions used across the jobs (all JVM-side built-ins)."""
