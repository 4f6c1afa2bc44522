"""CLI for the corpus queries: ``python -m seekerlens.llm <query> --data <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from seekerlens.llm import queries
from seekerlens.session import get_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="seekerlens.llm",
        epilog="\n".join(
            f"{name:22}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="query", help="listed below")
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="store the result in a new folder"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)

    result = QUERIES[args.name](get_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
