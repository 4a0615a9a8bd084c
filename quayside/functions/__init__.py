"""Column expressions built from native Spark functions, independent of ANSI mode and time zone."""
