"""Explainability: which features the deployed model relies on."""
