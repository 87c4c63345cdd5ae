"""Run one report or job from the command line.

    python -m ledgerlink REPORT DATA_DIR [--out PATH] [--format parquet|csv|json]
    python -m ledgerlink --list

Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from ledgerlink.plans import catalog


def main(argv: list[str] | None = None) -> int:
    reports = catalog()
    parser = argparse.ArgumentParser(prog="ledgerlink", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report or job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with the input tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the available reports")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(reports.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.report not in reports or not args.data_dir:
        parser.error("give a report name from --list and a data folder")
    from ledgerlink.session import build_session

    spark = build_session()
    df = reports[args.report](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
