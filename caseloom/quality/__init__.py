"""Data quality checks and profiling for the exports, stages and registry."""
