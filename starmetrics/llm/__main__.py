"""CLI entry point for the corpus jobs: ``python -m starmetrics.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from starmetrics.jobs import is_job
from starmetrics.llm import jobs
from starmetrics.session import build_session
from starmetrics.sources.warehouse import COMPRESSION

JOBS = dict(inspect.getmembers(jobs, is_job))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m starmetrics.llm",
        epilog="\n".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder to write the result to, as Parquet",
    )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(args.job), args.data)
    result.write.parquet(args.output, compression=COMPRESSION)


if __name__ == "__main__":
    main()
