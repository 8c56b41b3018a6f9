"""Run a single corpus operator: ``python -m stridewatch.llm REPORT --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from stridewatch.llm.queries import REPORTS
from stridewatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stridewatch.llm")
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="a folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result as Parquet"
        )
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    spark = build_session(f"stridewatch {options.report.__name__}")
    options.report(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
