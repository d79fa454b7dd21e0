"""Preparation, profiling and delivered-file jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlens.operators import changes, communes, deliveries, mixes, neighbours, prepare, summary
from wattlens.plans import inputs
from wattlens.session import job_folder, job_run, materialize
from wattlens.sources.prepared_files import read_prepared_folder
from wattlens.sources.sinks import read_prepared_csv, write_prepared_csv


def run_prepare(published: DataFrame, output_dir: str) -> DataFrame:
    """Writes the prepared rows of a published table as ';' text to ``output_dir``, a new folder, and returns
    them read back."""
    write_prepared_csv(prepare.prepared_rows(published), output_dir)
    return read_prepared_csv(published.sparkSession, output_dir)


def read_prepared_text(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows read back by position from every part file of a folder."""
    return read_prepared_folder(spark, folder).drop("file_name")


# Queries over a folder of tables.


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the published table and exports the prepared rows as headerless ';' files."""
    with job_run(spark, "prepare_dataset") as output:
        return run_prepare(inputs.published(spark, data_dir), output)


def export_prepared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the prepared rows and returns what the written files read back to."""
    with job_run(spark, "export_prepared_csv") as output:
        return run_prepare(inputs.published(spark, data_dir), output)


def prepare_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the delivered files with their headers and exports their prepared rows."""
    with job_run(spark, "prepare_export_files") as output:
        return run_prepare(inputs.parsed_exports(spark, data_dir), output)


def scan_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.parsed_exports(spark, data_dir)


def scan_prepared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.prepared_line_rows(spark, data_dir, keep=("file_name", "line_number"))


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the merged table (one row per commune and year) and returns it read back."""
    folder = job_folder(spark, "merge_corrections")
    deliveries.merge_corrections(inputs.parsed_exports(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def territory_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption by territory from the delivered files with later corrections applied."""
    return deliveries.territory_consumption(deliveries.merge_corrections(inputs.parsed_exports(spark, data_dir)))


def territory_consumption_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes from year to year by territory, from the delivered files with later corrections applied."""
    return changes.territory_consumption_changes(deliveries.merge_corrections(inputs.parsed_exports(spark, data_dir)))


def largest_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The municipalities that use half of the electricity, from the delivered files with later corrections applied."""
    merged = deliveries.merge_corrections(inputs.parsed_exports(spark, data_dir))
    return changes.largest_consumers(materialize(merged.select("year", "commune_code", *changes.TOTALS.values())))


def commune_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return communes.commune_register(inputs.published(spark, data_dir))


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.neighbour_comparison(inputs.published(spark, data_dir))


def commune_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixes.commune_types(inputs.prepared(spark, data_dir))


def export_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.export_file_checks(inputs.export_lines(spark, data_dir))


def dropped_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.dropped_incomplete_rows(inputs.published(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.column_profile(inputs.published(spark, data_dir))


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.rows_per_year(inputs.published(spark, data_dir))


def repeated_commune_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.repeated_commune_years(inputs.published(spark, data_dir))


def age_share_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.age_share_total(inputs.prepared(spark, data_dir))


def age_total_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.age_total_frequencies(inputs.prepared(spark, data_dir))


def zero_age_share_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.zero_age_share_rows(inputs.prepared(spark, data_dir))


def dominant_surface_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.dominant_surface_band(inputs.prepared(spark, data_dir))


def dominant_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.dominant_age_band(inputs.prepared(spark, data_dir))


def dwelling_share_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.dwelling_share_columns(inputs.prepared(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.describe_numeric(inputs.published(spark, data_dir))


def approx_describe_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.approx_describe_quartiles(inputs.published(spark, data_dir))


def approx_communes_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.approx_communes_per_department(inputs.published(spark, data_dir))
