"""Run one of the corpus queries on a folder of input tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pagetide.llm import queries
from pagetide.plans.catalog import discover_queries
from pagetide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries_by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(
        "pagetide.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="NAME")
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the rows")
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
