"""Run one of the corpus queries and write its result: python -m clickflow.llm QUERY DATA_DIR OUTPUT."""

import argparse
import inspect

from clickflow.llm import queries
from clickflow.session import build_session

_FUNCTIONS = inspect.getmembers(queries, inspect.isfunction)
QUERIES = {
    name: function
    for name, function in _FUNCTIONS
    if function.__module__ == queries.__name__
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m clickflow.llm", description=queries.__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--master", help="without it, the cluster is the one given to spark-submit"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.query, args.master)
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
