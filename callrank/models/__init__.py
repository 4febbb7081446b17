"""Fitted models as value objects that score and explain leads using column expressions."""
