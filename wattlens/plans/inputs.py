"""The inputs of the jobs, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlens.operators.prepare import prepared_rows
from wattlens.sources.export_files import parse_export_lines, read_export_lines
from wattlens.sources.prepared_files import parse_prepared_lines, read_prepared_line_table
from wattlens.sources.tables import read_published, table_path


def published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_published(spark, data_dir)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_rows(read_published(spark, data_dir))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_lines(spark, table_path(data_dir, "export_lines"))


def parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_export_lines(export_lines(spark, data_dir))


def prepared_line_rows(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    lines = read_prepared_line_table(spark, table_path(data_dir, "prepared_lines"))
    return parse_prepared_lines(lines, keep)
