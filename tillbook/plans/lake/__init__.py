"""A layered data lake for order events: raw JSON lines, curated Parquet and serving marts."""
