"""Structured Streaming jobs for scoring and monitoring over file sources.

Each job takes a session and the input directory, processes all available data, and returns its
cumulative result. Rerunning a job with the same `workspace` resumes from its checkpoint.
"""
