"""The web shop's conversion funnel, from visit to purchase."""
