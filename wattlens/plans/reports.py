"""Both analyses on one input, with both final reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.operators import profiles, sectors
from wattlens.plans import inputs
from wattlens.plans.preparation import run_prepare
from wattlens.plans.profile_analysis import run_profile_analysis
from wattlens.plans.sector_analysis import run_sector_analysis
from wattlens.session import job_run
from wattlens.sources.export_files import read_export_folder


def run_reports(spark: SparkSession, prepared: DataFrame, output_dir: str, show: bool = True) -> DataFrame:
    """Runs the sector analysis, then the profile analysis, each in its own folder.

    Returns (report, line_number, text) for both final reports and, with ``show``,
    prints them; the reports hold a few lines per sector or class.
    """
    leaders = run_sector_analysis(spark, prepared, f"{output_dir}/sector")
    result = run_profile_analysis(spark, prepared, f"{output_dir}/profiles")
    lines = (
        sectors.sector_report_text(leaders)
        .select(F.lit("sector").alias("report"), "line_number", "text")
        .unionByName(
            profiles.profile_report_text(result).select(F.lit("profiles").alias("report"), "line_number", "text")
        )
    )
    if show:
        for row in lines.orderBy("report", "line_number").toLocalIterator():
            print(row["text"])
    return lines


def reports_from_exports(spark: SparkSession, export_dir: str, output_dir: str, show: bool = True) -> DataFrame:
    """Takes a folder of delivered files to both reports, over prepared text in ``<output_dir>/prepared``."""
    prepared = run_prepare(read_export_folder(spark, export_dir), f"{output_dir}/prepared")
    return run_reports(spark, prepared, output_dir, show)


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    with job_run(spark, "run_all_reports") as output:
        return run_reports(spark, inputs.prepared(spark, data_dir), output)
