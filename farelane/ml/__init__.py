"""Features, models and error metrics for trip cost prediction."""
