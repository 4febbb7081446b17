"""Command-line entry point: `python -m callrank JOB DATA_DIR`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from callrank.config import Economics
from callrank.jobs import find_jobs
from callrank.plans.training.stage import Effort
from callrank.session import build_session


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name:30}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="callrank",
        description="Run one lead-scoring job.",
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument("--workspace", help="the folder for what the job writes")
    parser.add_argument("--stage", help="the one stage that run_all_stages is to run")
    parser.add_argument("--cost", type=float, help="the cost of a call")
    parser.add_argument("--value", type=float, help="the value of a conversion")
    parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="any other parameter of the job, as JSON or plain text",
    )
    parser.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't give one"
    )
    return parser


def _job_options(args: argparse.Namespace) -> dict:
    provided = {name: value for name, value in vars(args).items() if value is not None}
    options = dict(args.set) | {
        n: provided[n] for n in ("workspace", "stage") if n in provided
    }
    if economics_args := {
        name: provided[name] for name in ("cost", "value") if name in provided
    }:
        options["economics"] = Economics(**economics_args)
    if "effort" in options:
        options["effort"] = Effort(**options["effort"])
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show its result or write it as Parquet."""
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = _job_options(args)
    try:
        inspect.signature(job).bind_partial(**options)
    except TypeError as error:
        parser.error(f"{args.job} {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("callrank").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=False)


if __name__ == "__main__":
    main()
