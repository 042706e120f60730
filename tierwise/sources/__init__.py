"""I/O for input tables, workbook folders, published tables and shared storage."""
