"""Run a named corpus query: ``python -m railtide.llm NAME DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from railtide.llm import queries
from railtide.session import build_session
from railtide.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write the result as Parquet, overwriting any existing output."""
    parser = argparse.ArgumentParser(
        prog="railtide.llm", description="Analyse a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.add_argument("data_dir")
            subparser.add_argument("output")
            subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    write_table(arguments.query(build_session(), arguments.data_dir), arguments.output)


if __name__ == "__main__":
    main()
