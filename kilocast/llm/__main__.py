"""Run a corpus plan on an input directory and write the result to a new Parquet table."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from kilocast.llm import plans
from kilocast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan specified on the command line."""
    parser = ArgumentParser(prog="python -m kilocast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in plans.ALL:
        command = subparsers.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        command.add_argument(
            "--input", required=True, help="folder with the Parquet tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
