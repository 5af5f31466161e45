"""Command line: run an analysis over a folder of tables, or a raw-text job.

    python -m commutelens query age_share_matched --data /path/to/tables
    python -m commutelens query tract_share_matched --data /path/to/tables --output shares/ --format csv
    python -m commutelens job commuters --dimension salary --input in/ --output out/
    python -m commutelens job gender --county 42029 --input in/ --output out/
    python -m commutelens shares --csv od/ rac/ --dimension age
    python -m commutelens shares --text landing/ --dimension salary
    python -m commutelens list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from commutelens import catalog
from commutelens.bands import DEFAULT_COUNTY, dimension
from commutelens.plans import jobs


def _queries() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == catalog.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="commutelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    q = sub.add_parser("query", help="run one analysis and print its rows")
    q.add_argument("name")
    q.add_argument("--data", required=True, help="folder with od_main, rac and landed_lines Parquet tables")
    q.add_argument("--limit", type=int, default=50, help="rows to print")
    q.add_argument("--output", help="new folder for all rows, instead of printing some")
    q.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    j = sub.add_parser("job", help="run a keyed-text job over delivered text files")
    j.add_argument("kind", choices=["gender", "commuters"])
    j.add_argument("--input", required=True)
    j.add_argument("--output", required=True)
    j.add_argument("--dimension", default="age", choices=["age", "salary"])
    j.add_argument("--county", default=DEFAULT_COUNTY)
    sh = sub.add_parser("shares", help="global shares from header CSV or raw text files")
    source = sh.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", nargs=2, metavar=("OD_PATH", "RAC_PATH"))
    source.add_argument("--text", nargs="+", metavar="PATH")
    sh.add_argument("--dimension", default="age", choices=["age", "salary"])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_queries().items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    if args.command == "query" and args.name not in _queries():
        parser.error(f"unknown analysis {args.name!r}; see 'commutelens list'")
    spark = (SparkSession.builder.appName("commutelens")
             # More groups than there are counties; see approx_distinct_home_blocks.
             .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "10000").getOrCreate())
    if args.command == "query":
        result = _queries()[args.name](spark, args.data)
        if args.output:
            result.write.format(args.format).option("header", True).save(args.output)
        else:
            rows = result.take(args.limit + 1)
            spark.createDataFrame(rows[: args.limit], result.schema).show(args.limit, truncate=False)
            if len(rows) > args.limit:
                print(f"There are more than {args.limit} rows; --output writes them all.")
    elif args.command == "shares":
        dim = dimension(args.dimension)
        result = (jobs.csv_file_shares(spark, *args.csv, dim) if args.csv
                  else jobs.text_file_shares(spark, args.text, dim))
        result.show(truncate=False)
    elif args.kind == "gender":
        jobs.run_gender_ratio_job(spark, args.input, args.output, args.county).show()
    else:
        jobs.run_commuter_job(spark, args.input, args.output, dimension(args.dimension)).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
