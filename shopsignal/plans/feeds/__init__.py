"""Feed ingestion into typed tables, data cleaning and data quality checks."""
