"""Column expressions shared by all jobs. Each takes column names or SQL expressions and runs natively in the JVM."""
