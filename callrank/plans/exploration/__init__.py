"""Exploratory analysis: training data distributions and associations with conversion."""
