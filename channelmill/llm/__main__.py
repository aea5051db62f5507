"""Run a corpus query on a directory of tables and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from channelmill.llm import queries
from channelmill.registry import discover_queries
from channelmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="channelmill.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries("llm").items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--out", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
