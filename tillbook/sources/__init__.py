"""Readers for the retail network's Parquet tables and raw CSV deliveries."""
