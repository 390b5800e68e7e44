"""Run a predefined corpus job on a folder of Parquet tables, and write its result as Parquet."""

import argparse

from starmart.llm.queries import JOBS
from starmart.session import get_session


def main() -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m starmart.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("folder", help="folder of <table>.parquet inputs")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args()
    JOBS[args.job](get_session(args.master), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
