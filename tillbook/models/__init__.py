"""Models trained on sales data: recommendations, forecasts, propensities and segments."""
