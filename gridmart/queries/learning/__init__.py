"""Machine learning models trained on the loaded historical data."""
