"""Machine learning models trained on complaint data."""
