"""Feature engineering, encoding and resampling for model training."""
