"""Writers for prepared text, tab-separated stage files and report lines.

Writers never delete: each writes a folder that must not exist yet, so a run
never mixes its parts with an earlier run's or removes anything it did not make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.functions.delimited import CSV_OPTIONS, NEVER_PRESENT
from wattlens.schema import PREPARED_COLUMNS, PREPARED_SCHEMA

# One task reads a whole file back; files of this many rows, about 100 MB, keep tasks small.
ROWS_PER_FILE = 250_000


def write_prepared_csv(df: DataFrame, path: str) -> None:
    """Headerless ';'-separated text, 41 columns in order, no row index.

    Fields holding ';', '"' or a line break are quoted with '""' for an inner quote.
    Doubles are written in Java's shortest round-trip form, so they read back to
    the same value.
    """
    (
        df.select(*PREPARED_COLUMNS)
        .write.mode("errorifexists")
        .option("sep", ";")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", "true")
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("maxRecordsPerFile", str(ROWS_PER_FILE))
        .csv(path)
    )


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`write_prepared_csv` wrote, read by position. Anything else there fails the job.

    Files of other origin need :func:`wattlens.sources.prepared_files.read_prepared_folder`, which divides large ones.
    """
    return spark.read.options(**CSV_OPTIONS | {"mode": "FAILFAST"}).schema(PREPARED_SCHEMA).csv(path)


def write_tab_stage(df: DataFrame, path: str) -> None:
    """A stage result as tab-separated text without header, columns in order.

    Text is written untrimmed, so keys such as commune codes read back exactly.
    """
    (
        df.write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_tab_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads every part file of a tab-separated stage folder with a fixed schema."""
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        # An empty text was written as "", a missing value as nothing.
        .option("nullValue", NEVER_PRESENT)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_report_lines(lines: DataFrame, path: str) -> None:
    """A report as plain text: the ``text`` column in ``line_number`` order, one file."""
    # Reports have a handful of lines (one per sector or class); one file keeps them in order.
    (
        lines.repartition(1)
        .sortWithinPartitions("line_number")
        .select("text")
        .write.mode("errorifexists")
        .text(path)
    )


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("text"))
