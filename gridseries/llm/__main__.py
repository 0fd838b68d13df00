"""`python -m gridseries.llm QUERY --data DATA`: run one corpus operator on a data folder."""

import argparse
import inspect

from gridseries import build_session
from gridseries.llm import queries

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: list[str] | None = None) -> None:
    """Write a query's result as Parquet, or print its first rows."""
    parser = argparse.ArgumentParser(prog="gridseries.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", help="new folder to write the whole result to")
    args = parser.parse_args(argv)
    result = QUERIES[args.query](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
