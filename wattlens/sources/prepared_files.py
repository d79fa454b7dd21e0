"""Headerless prepared text read by position.

Each record holds the 41 prepared columns (positions 0-40 of the published table)
separated by ';', quotes honoured. Parsing is strict: a record with another number
of fields, an empty numeric field or an unparsable number fails the whole job, so
a malformed delivery never yields partial results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.delimited import NUMBER, field_count, split_fields, strip_line_end
from wattlens.schema import MEASURE_COLUMNS, PREPARED_COLUMNS, TEXT_COLUMNS
from wattlens.sources.records import read_records

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"


def _typed_checked(df: DataFrame, field, malformed: Column, record: Column, keep) -> DataFrame:
    """Types the 41 fields and fails the job on the first malformed record."""
    year = F.when(field("year").rlike(WHOLE_NUMBER), field("year").try_cast("int"))
    measures = [F.when(field(c).rlike(NUMBER), field(c).try_cast("double")) for c in MEASURE_COLUMNS]
    bad = malformed | reduce(lambda a, b: a | b, [m.isNull() for m in [year] + measures])
    message = F.concat(F.lit("malformed prepared line: "), F.substring(record, 1, 200))
    checked = df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(
        year.alias("year"),
        *[F.coalesce(field(c), F.lit("")).alias(c) for c in TEXT_COLUMNS],
        *[m.alias(c) for m, c in zip(measures, MEASURE_COLUMNS)],
        *keep,
    )


def parse_prepared_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed prepared rows from a DataFrame with one record per ``line``.

    ``keep`` names columns of ``lines`` carried next to the 41 parsed columns.
    """
    parsed = lines.select(
        F.col("line"), field_count("line").alias("_fields"), split_fields("line", PREPARED_COLUMNS).alias("_f"), *keep
    )
    return _typed_checked(
        parsed,
        lambda c: F.col(f"_f.{c}"),
        F.col("_fields") != len(PREPARED_COLUMNS),
        F.col("line"),
        keep,
    )


def read_prepared_folder(spark: SparkSession, path: str) -> DataFrame:
    """Typed prepared rows, with their ``file_name``, from every file of a folder of prepared text.

    Quoted fields may hold line breaks. A quote left open at the end of a file fails the job like
    any other malformed record.
    """
    records = read_records(spark, path)
    message = F.concat(F.lit("quote left open: "), F.substring("record", 1, 200))
    closed = records.where(F.when(F.col("open"), F.raise_error(message)).otherwise(F.lit(True)))
    return parse_prepared_lines(closed.select("file_name", strip_line_end("record").alias("line")), ("file_name",))


def read_prepared_line_table(spark: SparkSession, path: str) -> DataFrame:
    """The table of prepared lines stored as Parquet (file_name, line_number, line)."""
    return spark.read.parquet(path).select("file_name", "line_number", "line")
