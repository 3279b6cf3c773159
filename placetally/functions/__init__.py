"""Column expressions for text, dates, sex codes and addresses, using only Spark built-ins."""
