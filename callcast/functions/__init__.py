"""Column expressions for timestamps, time zones and flags. All of them run natively in the JVM."""
