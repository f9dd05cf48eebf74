"""Run one job and write its result: ``python -m closingbell JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect

from closingbell.plans import bars, calendar, cleaning, feeds, instruments, nightly, portfolio, research, storage, summaries
from closingbell.session import build_session

MODULES = (calendar, bars, cleaning, feeds, instruments, nightly, portfolio, research, storage, summaries)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m closingbell", description=__doc__)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]; default: the environment's")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    registry[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
