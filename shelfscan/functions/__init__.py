"""Column expressions for business rules. All are built from Spark functions and run in the JVM."""
