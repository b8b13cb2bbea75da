"""Column expressions. Everything here runs inside the JVM, without Python UDFs."""
