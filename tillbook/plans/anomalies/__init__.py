"""Detection and explanation of anomalies in daily sales, support and marketing metrics."""
