"""Command line: ``python -m loglens publish|generate ...`` (or through spark-submit).

publish   run the batch job over landed JSON-lines files into report tables
generate  write a seeded synthetic corpus of JSON-lines files

The SparkSession comes from the environment (spark-submit or the defaults), so master,
memory and shuffle settings stay the caller's choice.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="loglens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = ap.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="classify landed lines and publish the report tables")
    pub.add_argument("--input", required=True, help="folder (or glob) of .jsonl / .jsonl.gz files")
    pub.add_argument("--output", required=True, help="folder for the report tables and run summary")
    pub.add_argument("--window-seconds", type=int, default=60, help="error timeline window length")
    pub.add_argument("--top-k", type=int, default=1000, help="number of busiest users to keep")
    gen = sub.add_parser("generate", help="write a seeded synthetic corpus")
    gen.add_argument("--lines", type=int, default=1_000_000)
    gen.add_argument("--output", required=True)
    gen.add_argument("--shards", type=int, default=8)
    gen.add_argument("--gzip", action="store_true")
    gen.add_argument("--seed", type=int, default=42)
    gen.add_argument("--malformed", type=float, default=0.004, help="share of broken lines")
    return ap


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"loglens-{args.command}").getOrCreate()
    if args.command == "publish":
        from loglens.plans.publish import publish_log_reports
        from loglens.sources.jsonl import read_jsonl_positions

        summary = publish_log_reports(
            spark, read_jsonl_positions(spark, args.input), args.output, args.window_seconds, args.top_k
        )
        print(json.dumps(summary.first().asDict()))
    else:
        from loglens.plans.corpus import synthesize_log_corpus

        synthesize_log_corpus(spark, args.lines, args.output, args.shards, "gzip" if args.gzip else "none",
                              args.malformed, args.seed)


if __name__ == "__main__":
    main()
