"""Command-line entry point: `python -m callrank.llm JOB DATA_DIR OUTPUT`."""

import argparse
from collections.abc import Sequence

from callrank.llm import queries
from callrank.session import build_session

_JOBS = (
    queries.class_model_scores,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.personal_data_spans,
    queries.token_round_trip,
    queries.packed_documents,
    queries.tree_neighbours,
    queries.exact_top_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and write its result as Parquet."""
    jobs = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m callrank.llm",
        description="Run one job on a corpus of training data.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:24}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of corpus tables"
    )
    parser.add_argument("output", metavar="OUTPUT", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't give one"
    )
    args = parser.parse_args(argv)
    result_df = jobs[args.job](build_session(args.master), args.data_dir)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
