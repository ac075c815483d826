"""ETL pipeline that cleans customer, order and product files and loads them into three audited warehouse tables."""
