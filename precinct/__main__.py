"""Command line: run the whole jobs on a folder of landed tables.

    python -m precinct clean   --data DIR --out DIR [--csv DIR] [--allow-failures]
    python -m precinct census  --data DIR --out DIR
    python -m precinct reports --data DIR --out DIR
    python -m precinct export  --data DIR --out DIR [--first 2020] [--last YEAR]

``--master`` picks the Spark master when the session is not already
configured by ``spark-submit``.
"""

from __future__ import annotations

import argparse
import json
import sys

from precinct.plans import cleaning, pipelines
from precinct.session import build_session
from precinct.sources import feeds_csv
from precinct.sources.tables import read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="precinct")
    parser.add_argument("command", choices=["clean", "census", "reports", "export"])
    parser.add_argument("--data", required=True, help="folder of landed Parquet tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--csv", default=None, help="clean the landed CSV files of this folder "
                        "instead of the feed tables")
    parser.add_argument("--master", default=None)
    parser.add_argument("--allow-failures", action="store_true",
                        help="go on when the raw gate fails or labels are unmapped")
    parser.add_argument("--first", type=int, default=pipelines.FIRST_EXPORT_YEAR)
    parser.add_argument("--last", type=int, default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.command == "clean" and args.csv:
        result = pipelines.run_cleaning_from_files(
            spark, feeds_csv.list_files(spark, args.csv, "*.csv"), read_table(spark, args.data, "offence_taxonomy"), args.out,
            args.allow_failures)
    elif args.command == "clean":
        result = pipelines.run_cleaning_from_dir(spark, args.data, args.out, args.allow_failures)
    elif args.command == "census":
        result = pipelines.run_census(spark, args.out, data_dir=args.data)
    elif args.command == "reports":
        pipelines.run_report_suite(
            spark, read_table(spark, args.data, "york_occurrences"),
            read_table(spark, args.data, "sites"), read_table(spark, args.data, "municipalities"),
            args.out)
        result = {"written": args.out}
    else:
        pipelines.export_by_year(cleaning.clean_incidents(spark, args.data), args.out,
                                 args.first, args.last)
        result = {"written": args.out}
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
