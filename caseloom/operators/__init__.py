"""Generic table operators with no patient-specific logic. Each takes DataFrames and returns a DataFrame."""
