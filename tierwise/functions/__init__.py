"""Row-level expressions. Every function returns a Column composed of built-in Spark functions."""
