"""Column expressions shared by the operators; all are built-in, codegen-friendly Spark SQL."""
