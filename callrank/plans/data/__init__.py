"""Data quality: validation, profiling, and overlap between training and hold-out rows."""
