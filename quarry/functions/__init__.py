"""Column expressions built from Spark SQL built-ins: exact money, guarded arithmetic, Java string semantics."""
