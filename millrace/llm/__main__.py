"""Run a corpus operator on a data folder, and show its result or write it as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millrace.cli import queries_in
from millrace.llm import queries
from millrace.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one operator, in the active session if there is one."""
    parser = argparse.ArgumentParser("millrace.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="OPERATOR")
    for name, query in queries_in(queries).items():
        command = commands.add_parser(name.replace("_", "-"), help=query.__doc__)
        command.set_defaults(query=query)
        command.add_argument(
            "data_dir", help="folder with documents, labels or embeddings.parquet"
        )
        command.add_argument("--output", help="a folder that does not exist yet")
    args = parser.parse_args(arguments)
    result = args.query(
        SparkSession.getActiveSession() or build_session(), args.data_dir
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
