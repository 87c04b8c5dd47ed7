"""Query plan utilities that make Spark jobs resilient to data skew and executor loss."""
