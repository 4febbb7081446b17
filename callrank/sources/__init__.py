"""Read inputs and write results for downstream jobs."""
