"""Cohort analysis: customer retention and revenue by signup month or first-order month."""
