"""Bring a store up to date with new vendor files: ``python -m closingbell.night STORE INCOMING``.

``INCOMING`` holds a folder per feed (idx, nse, bse, mf, fund_schemes,
nse_listing, bse_scrip, bse_listing, watchlist, icici, upstox) with the files
as they came.  The first run needs ``--bars`` and ``--instruments``, the tables
that the store starts from.
"""

from __future__ import annotations

import argparse
import datetime as dt

from closingbell.plans import nightly
from closingbell.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m closingbell.night", description=__doc__)
    parser.add_argument("store", help="folder of the kept tables")
    parser.add_argument("incoming", help="folder with the received files, one folder per feed")
    parser.add_argument("--date", type=dt.date.fromisoformat, default=dt.date.today(), help="last day whose files are taken in; default: today")
    parser.add_argument("--derivatives", required=True, help="table with the codes that have listed derivatives")
    parser.add_argument("--bars", help="bars to start a new store from")
    parser.add_argument("--instruments", help="instruments to start a new store from")
    parser.add_argument("--encoding", default="utf-8", help="encoding of the files")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]; default: the environment's")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.bars and args.instruments:
        nightly.start_store(spark.read.parquet(args.bars), spark.read.parquet(args.instruments), args.store)
    nightly.run_folder(spark, args.store, args.incoming, args.date, spark.read.parquet(args.derivatives), args.encoding)


if __name__ == "__main__":
    main()
