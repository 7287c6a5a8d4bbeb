"""Column expressions for text cleaning, parsing, ages, codes and IDs. All use native Spark functions."""
