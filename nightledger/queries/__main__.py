"""Run one query over an export: ``python -m nightledger.queries --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from nightledger.queries.index import all_queries
from nightledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    result_df = query(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nightledger.queries", description="Run a query over exported tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in all_queries().items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="a folder of <table>.parquet files")
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; without it, the first rows are shown",
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            param_type = type(parameter.default)
            converter = (
                param_type.fromisoformat if issubclass(param_type, date) else param_type
            )
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="by default %(default)s",
            )
    return parser


if __name__ == "__main__":
    main()
