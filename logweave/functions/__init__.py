"""Column expressions shared by the parsers and the jobs (all JVM-side)."""
