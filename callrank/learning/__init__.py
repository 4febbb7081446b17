"""Model training, comparison and selection."""
