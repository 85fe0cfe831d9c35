"""Column expressions: every function returns a ``Column`` built from
built-in Spark SQL functions, so it runs inside whole-stage code generation."""
