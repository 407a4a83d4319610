"""Post-load data quality checks for both star schemas."""
