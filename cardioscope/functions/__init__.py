"""Column expressions over survey records (all JVM-side, codegen-friendly)."""
