"""Column expressions. All use built-in Spark functions, except the XML parsers."""
