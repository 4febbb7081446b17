"""Reporting: a summary of key metrics from all pipeline stages."""
