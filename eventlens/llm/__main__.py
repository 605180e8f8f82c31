"""``python -m eventlens.llm QUERY DATA_DIR OUTPUT``: run a corpus query and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from eventlens.llm import queries
from eventlens.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("eventlens.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            doc = inspect.getdoc(query)
            subparser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            subparser.add_argument(
                "data_dir", help="folder with one NAME.parquet per table"
            )
            subparser.add_argument(
                "output", help="new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
