"""Column expressions for money, barcodes, dates and CSV text, using only built-in Spark functions."""
