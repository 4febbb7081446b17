"""Training: model fitting, comparison and selection for deployment."""
