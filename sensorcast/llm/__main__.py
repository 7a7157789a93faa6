"""Run a corpus query on a folder that holds each table as NAME.parquet, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from sensorcast.llm.queries import QUERIES
from sensorcast.runtime import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m sensorcast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument("folder", help="folder of the tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_or_create_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
