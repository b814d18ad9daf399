"""Run one report or job from the command line.

``python -m riskledger <name> <data_dir> [--show N]`` runs a report or job over
the register's Parquet tables.  Three jobs take other inputs:

* ``clean-csv <file or folder> --out DIR`` publishes the fact table of a CSV export;
* ``classify-json <reports.json> --out DIR [--client module:factory]``
  classifies a JSON array of texts;
* ``classify-text <text>`` classifies one text and prints its record.

With ``--client``, a function that makes a hosted-model client, reports are
classified by the model, and by the keyword rules where it gives no usable
reply; a failed call is made once more.  Jobs that publish tables without ``--out`` write them under
``spark.checkpoint.dir``.  Submit with spark-submit on a cluster.
"""

import argparse
import datetime
import importlib
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from riskledger import jobs
from riskledger.operators.classification import classify_records
from riskledger.plans.classifier import run_classify_report_batch, run_live_classification
from riskledger.plans.etl import run_clean_csv
from riskledger.session import build_session
from riskledger.sources.tables import read_reports_json, reports_from_texts


def available() -> list[str]:
    """Names of the reports and jobs over a data folder."""
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    )


def clean_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_clean_csv(spark, args.input, args.out, args.as_of)["fact"]


def classify_json(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    reports = read_reports_json(spark, args.input)
    if not args.client:
        return run_classify_report_batch(reports, args.out)["classified"]
    module, _, factory = args.client.partition(":")
    return run_live_classification(reports, args.out, getattr(importlib.import_module(module), factory), max_attempts=2)["classified"]


def classify_text(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    args.show = args.show or 1
    return classify_records(reports_from_texts(spark, [args.input]))


INPUT_JOBS = {"clean-csv": clean_csv, "classify-json": classify_json, "classify-text": classify_text}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskledger", description="Run an incident analytics report or job.")
    parser.add_argument("name", choices=[*available(), *INPUT_JOBS], metavar="name", help="report or job (see --list)")
    parser.add_argument("input", help="folder holding the register's Parquet tables, or the input of the job")
    parser.add_argument("--out", help="folder that clean-csv and classify-json publish to")
    parser.add_argument("--as-of", default=datetime.date.today().isoformat(), help="date that open incidents are aged to by clean-csv (default: today)")
    parser.add_argument("--client", help="module:function that makes the hosted-model client of classify-json")
    parser.add_argument("--show", type=int, default=0, help="print the first N result rows")
    if argv is None and len(sys.argv) > 1 and sys.argv[1] == "--list":
        print("\n".join([*available(), *INPUT_JOBS]))
        return 0
    args = parser.parse_args(argv)
    if args.name in ("clean-csv", "classify-json") and not args.out:
        parser.error(f"{args.name} needs --out")
    spark = build_session(f"riskledger-{args.name}")
    result = INPUT_JOBS[args.name](spark, args) if args.name in INPUT_JOBS else getattr(jobs, args.name)(spark, args.input)
    if args.show:
        result.show(args.show, truncate=False)
    print(f"{args.name}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
