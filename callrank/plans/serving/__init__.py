"""Serving: validating and scoring uploaded files and individual requests."""
