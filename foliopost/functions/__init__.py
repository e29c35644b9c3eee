"""Column expressions for cells, dates, amounts and message text. All of them run inside the JVM."""
