"""Command-line interface: ``python -m chaintally.llm <query> --input <corpus folder> [--output <location>]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chaintally.catalog import get_module_queries
from chaintally.llm import queries
from chaintally.session import build_session
from chaintally.storage.tables import store


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    available_queries = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="chaintally.llm", description="Run one operator on a corpus."
    )
    parser.add_argument("query", choices=available_queries)
    parser.add_argument(
        "--input", required=True, metavar="LOCATION", help="a folder of corpus tables"
    )
    parser.add_argument(
        "--output",
        metavar="LOCATION",
        help="store all rows here; by default show the first",
    )
    args = parser.parse_args(argv)
    result = available_queries[args.query](spark or build_session(), args.input)
    if args.output:
        store(result, args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
