"""Command line: prepare delivered files and run the analyses.

    python -m wattlens prepare  DELIVERED OUTPUT
    python -m wattlens sector   PREPARED OUTPUT
    python -m wattlens profiles PREPARED OUTPUT
    python -m wattlens all      PREPARED OUTPUT
    python -m wattlens reports  DELIVERED OUTPUT

(or ``spark-submit path/to/wattlens/__main__.py sector PREPARED OUTPUT`` on a cluster).

DELIVERED holds ';'-separated files with a header as published, PREPARED headerless ones as ``prepare`` writes
them; every file is read, and a malformed prepared record fails the run. ``reports`` goes from delivered files to
both reports. Each run writes to a new folder below OUTPUT, whose name is printed to standard error, and when it
has finished takes the place of the run before as the current output. Such an OUTPUT can be the next task's input: its
current run is read. Final reports are printed to standard output.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wattlens.operators import profiles, sectors
from wattlens.plans.preparation import read_prepared_text, run_prepare
from wattlens.plans.profile_analysis import run_profile_analysis
from wattlens.plans.reports import reports_from_exports, run_reports
from wattlens.plans.sector_analysis import run_sector_analysis
from wattlens.session import current_run, output_run
from wattlens.sources.export_files import read_export_folder


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wattlens", description=__doc__.splitlines()[0])
    parser.add_argument("task", choices=["prepare", "sector", "profiles", "all", "reports"])
    parser.add_argument("input", help="folder of text files")
    parser.add_argument("output", help="folder that takes a new folder for this run")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wattlens-{args.task}").getOrCreate()
    source = current_run(spark, args.input) or args.input
    with output_run(spark, args.output) as output:
        print(f"writing to {output}", file=sys.stderr)
        run(spark, args.task, source, output)


def run(spark: SparkSession, task: str, source: str, output: str) -> None:
    """One task from a folder of text to a new folder."""
    if task == "prepare":
        run_prepare(read_export_folder(spark, source), output)
    elif task == "reports":
        reports_from_exports(spark, source, output)
    elif task == "all":
        run_reports(spark, read_prepared_text(spark, source), output)
    else:
        rows = read_prepared_text(spark, source)
        if task == "sector":
            lines = sectors.sector_report_text(run_sector_analysis(spark, rows, output))
        else:
            lines = profiles.profile_report_text(run_profile_analysis(spark, rows, output))
        for row in lines.orderBy("line_number").toLocalIterator():
            print(row["text"])


if __name__ == "__main__":
    main()
