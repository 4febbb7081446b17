"""Evaluation: ranking quality and business value of logged scores and stored models."""
