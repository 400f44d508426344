"""Column expressions for the registry's values. All of them run inside the JVM."""
