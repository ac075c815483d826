"""Sales dashboard: order-level revenue, profit and margin, with breakdowns and rankings."""
