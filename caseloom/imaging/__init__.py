"""Owner resolution and data quality checks for pathology slide listings."""
