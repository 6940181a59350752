"""A retail star-schema warehouse on PySpark: sources, dimensions, loads and reports."""
