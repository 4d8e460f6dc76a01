"""Command line: run one ready-made query and show or store its result.

    python -m storepulse QUERY DATA_DIR [--day D] [--keyword K] [--out PATH]
    spark-submit --py-files storepulse.zip storepulse/__main__.py QUERY DATA_DIR ...
    python -m storepulse --list

With ``--out`` the result is written as Parquet (overwriting PATH);
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse

from storepulse.plans.catalog import QUERIES, run
from storepulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storepulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet table per feed")
    parser.add_argument("--day", help="local date, yyyy-MM-dd")
    parser.add_argument("--keyword", help="search keyword")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(QUERIES)))
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    params = {k: v for k, v in (("day", args.day), ("keyword", args.keyword)) if v is not None}
    spark = build_session()
    df = run(spark, args.query, args.data_dir, **params)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
