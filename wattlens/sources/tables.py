"""Reading the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlens.schema import PUBLISHED_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published yearly table with its 43 columns in file order.

    Later selections prune columns at the Parquet scan, so the large outline
    columns are read only by the jobs that need them.
    """
    return read_table(spark, data_dir, "commune_energy").select(*PUBLISHED_COLUMNS)
