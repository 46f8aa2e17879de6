"""Column expressions that use only Spark built-in functions, so rows never leave the JVM."""
