"""Run a training-data query on a table directory, publish the result and print its path."""

import argparse
import inspect
from collections.abc import Sequence

from corpusmill.core.runtime import get_session
from corpusmill.llm import queries
from corpusmill.sources.versions import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    query_names = [
        name
        for name, function in functions
        if name[0] != "_" and "sf_dir" in function.__annotations__
    ]
    parser = argparse.ArgumentParser(prog="corpusmill.llm", description=__doc__)
    parser.add_argument("--name", required=True, choices=query_names)
    parser.add_argument("--tables", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = get_session(f"corpusmill {args.name}")
    with publish(spark, args.output) as version_dir:
        getattr(queries, args.name)(spark, args.tables).write.parquet(version_dir)
    print(version_dir)


if __name__ == "__main__":
    main()
