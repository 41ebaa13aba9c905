"""Run a query on a corpus directory: ``python -m tillhouse.llm QUERY SOURCE_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.jobs import summary
from tillhouse.llm import queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and "source_dir" in inspect.signature(query).parameters
        ):
            subparser = subparsers.add_parser(name, help=summary(query))
            subparser.set_defaults(query=query)
            subparser.add_argument("source_dir", help="the folder of the corpus tables")
            subparser.add_argument(
                "--master",
                help="the Spark master, unless the cluster's configuration names it",
            )
            subparser.add_argument(
                "--output",
                help="a new folder for the result as Parquet, instead of printing it",
            )
    args = parser.parse_args(argv)
    result_df = args.query(build_session(args.master), args.source_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
