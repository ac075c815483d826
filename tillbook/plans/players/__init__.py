"""Football player valuation: market value statistics, a regression model, and predicted vs. actual values."""
