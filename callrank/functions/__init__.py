"""Row-level expressions, built as Spark SQL strings so that they benefit from code generation."""
