"""Column expressions. All are composed of Spark built-ins, so rows never leave the JVM."""
