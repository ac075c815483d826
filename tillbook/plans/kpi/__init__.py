"""Monthly management KPIs: revenue growth, customer acquisition and churn, top products, NPS and summary cards."""
