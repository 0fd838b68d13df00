"""Column expressions. They run on the JVM and do not depend on the session time zone."""
