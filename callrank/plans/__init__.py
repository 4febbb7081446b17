"""Batch jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that also write files take a `workspace` output directory; see `sources.workspace`. A `.sql`
file next to a job is its DuckDB reference query, and the tests check that the results match.
"""
