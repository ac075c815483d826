"""Sales data warehouse: star schema, load jobs, data quality checks and analytics."""
