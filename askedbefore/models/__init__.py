"""Feature engineering and model training."""
