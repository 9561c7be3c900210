"""Run one of the ready-made corpus queries and write its result."""

import argparse
from collections.abc import Sequence

from spinney.llm.queries import QUERIES
from spinney.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="spinney.llm", description=__doc__)
    parser.add_argument(
        "query", choices=queries, metavar="query", help="one of %(choices)s"
    )
    parser.add_argument("folder", help="a folder of corpus tables")
    parser.add_argument("output_path", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"spinney {args.query}")
    queries[args.query](spark, args.folder).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
