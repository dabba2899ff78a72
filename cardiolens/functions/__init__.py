"""Column -> Column expressions. All are built from Spark's own functions so
they run inside whole-stage code generation; none is a Python UDF."""
