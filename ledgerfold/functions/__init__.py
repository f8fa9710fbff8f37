"""Column expressions for money, text, time and audit columns. All of them run inside the JVM."""
