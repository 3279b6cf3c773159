"""Data quality checks for source tables, lookup tables and pipeline outputs."""
