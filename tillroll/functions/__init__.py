"""Column expressions for dates, money and text. All of them run inside the JVM."""
