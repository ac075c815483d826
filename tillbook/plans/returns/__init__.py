"""Order returns analysis: return rates by category, channel, delivery speed, month and region."""
