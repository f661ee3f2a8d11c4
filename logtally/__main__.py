"""Command-line entry: ``python -m logtally <job> ...``, or ``spark-submit logtally/__main__.py <job> ...``.

Jobs:

* ``report GLOB OUT [--text TEXT_OUT]``: the five-question report of the log
  files matching GLOB, saved as Parquet at OUT (and as text at TEXT_OUT).
* ``ingest GLOB TABLE [--root ROOT]``: parse the files into the request table.
* ``incremental NOTICES LANDING TABLE STATE``: load newly noticed files once.
* ``wordcount GLOB OUT``: word counts of text files as ``(word,n)`` lines.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from logtally.plans import incremental, ingest, report, wordcount


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logtally", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    p = jobs.add_parser("report", help="five-question traffic report")
    p.add_argument("paths")
    p.add_argument("out")
    p.add_argument("--text", help="also write the text report to this folder")
    p = jobs.add_parser("ingest", help="parse log files into the request table")
    p.add_argument("paths")
    p.add_argument("table")
    p.add_argument("--root", help="report file names relative to this folder")
    p = jobs.add_parser("incremental", help="load newly delivered files once")
    p.add_argument("notices")
    p.add_argument("landing")
    p.add_argument("table")
    p.add_argument("state")
    p = jobs.add_parser("wordcount", help="count words of text files")
    p.add_argument("paths")
    p.add_argument("out")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"logtally-{args.job}").getOrCreate()
    if args.job == "report":
        started = time.monotonic()
        answers = report.run_traffic_report(spark, args.paths, args.out)
        if args.text:
            elapsed_ms = int(1000 * (time.monotonic() - started))
            report.write_text_report(answers, args.paths, args.text, elapsed_ms)
    elif args.job == "ingest":
        ingest.ingest_files(spark, args.paths, args.table, root=args.root)
    elif args.job == "incremental":
        incremental.run_incremental_ingest(spark, args.notices, args.landing, args.table, args.state)
    elif args.job == "wordcount":
        wordcount.word_count_job(spark, args.paths, args.out)


if __name__ == "__main__":
    main()
