"""Sector leaders as a job: per-department counts stage, then the final report.

The counts stage is written as tab-separated text and the leaders are computed
from every part file of that stage read back, which also cuts the lineage: a
lost executor recomputes from the small stage, not from the input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.operators import sectors
from wattlens.plans import inputs
from wattlens.schema import SECTOR_LABELS
from wattlens.session import job_folder, job_run
from wattlens.sources.sinks import read_report_lines, read_tab_stage, write_report_lines, write_tab_stage

COUNTS_STAGE_SCHEMA = T.StructType(
    [T.StructField("department_code", T.StringType()), T.StructField("text", T.StringType())]
)


def parse_counts_text(stage: DataFrame) -> DataFrame:
    """Six count columns back from 'Résidentiel:<a>,...,Autres:<f>'."""
    pairs = F.split(F.col("text"), ",")
    counts = []
    for i, (label, col) in enumerate(zip(SECTOR_LABELS, sectors.COUNT_COLUMNS)):
        part = F.element_at(pairs, i + 1)
        name, value = F.substring_index(part, ":", 1), F.substring_index(part, ":", -1)
        counts.append(
            F.when(name == label, value.cast("long"))
            .otherwise(F.raise_error(F.concat(F.lit("bad sector counts: "), F.col("text"))))
            .alias(col)
        )
    return stage.select("department_code", *counts)


def write_counts_stage(prepared: DataFrame, folder: str) -> None:
    write_tab_stage(sectors.sector_counts_text(sectors.department_sector_counts(prepared)), folder)


def read_counts_stage(spark: SparkSession, folder: str) -> DataFrame:
    return parse_counts_text(read_tab_stage(spark, folder, COUNTS_STAGE_SCHEMA))


def run_sector_analysis(spark: SparkSession, prepared: DataFrame, output_dir: str) -> DataFrame:
    """Writes ``<output_dir>/counts`` and ``<output_dir>/final``; returns the leaders.

    ``output_dir`` must be new: earlier results are never overwritten or removed.
    """
    counts_dir, final_dir = f"{output_dir}/counts", f"{output_dir}/final"
    write_counts_stage(prepared, counts_dir)
    counts = read_counts_stage(spark, counts_dir)
    leaders = sectors.sector_leaders_from_tops(sectors.department_top_sector(counts))
    write_report_lines(sectors.sector_report_text(leaders), final_dir)
    return leaders


# Queries over a folder of tables.


def department_sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.department_sector_counts(inputs.prepared(spark, data_dir))


def department_top_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.department_top_sector(sectors.department_sector_counts(inputs.prepared(spark, data_dir)))


def sector_site_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_site_averages(inputs.prepared(spark, data_dir))


def dominant_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.dominant_sector(inputs.prepared(spark, data_dir))


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector job on the prepared rows, writing its stages below the job folder."""
    with job_run(spark, "sector_leaders") as output:
        return run_sector_analysis(spark, inputs.prepared(spark, data_dir), output)


def sector_leaders_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector job on prepared text lines parsed by position; a malformed line fails it."""
    rows = inputs.prepared_line_rows(spark, data_dir)
    with job_run(spark, "sector_leaders_from_files") as output:
        return run_sector_analysis(spark, rows, output)


def sector_leaders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_leaders_by_year(inputs.prepared(spark, data_dir))


def sector_top_department_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_top_department_overall(inputs.prepared(spark, data_dir))


def sector_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the counts stage and returns it as read back from all of its part files."""
    folder = f"{job_folder(spark, 'sector_counts_text')}/counts"
    write_counts_stage(inputs.prepared(spark, data_dir), folder)
    return read_tab_stage(spark, folder, COUNTS_STAGE_SCHEMA)


def sector_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_report_text(sectors.sector_leaders(inputs.prepared(spark, data_dir)))


def sector_mean_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_mean_consumption(inputs.prepared(spark, data_dir))


def sector_mean_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_mean_shares(inputs.prepared(spark, data_dir))


def sector_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_totals_by_year(inputs.prepared(spark, data_dir))


def read_sector_report(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_report_lines(spark, f"{output_dir}/final")
