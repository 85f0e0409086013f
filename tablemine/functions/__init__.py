"""Column-expression builders that stay inside Spark's generated code."""
