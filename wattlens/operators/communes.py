"""A register of municipalities from rows that write their codes and names in several ways."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def repaired_code() -> Column:
    """``commune_code`` with the leading zero that some tools drop, if only then it starts with its department's code."""
    code, department = F.col("commune_code"), F.col("department_code")
    with_zero = F.concat(F.lit("0"), code)
    return F.when(~code.startswith(department) & with_zero.startswith(department), with_zero).otherwise(code)


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names with letters and accents joined where one character exists for both (Unicode form NFC)."""
    return names.str.normalize("NFC")


def commune_register(published: DataFrame) -> DataFrame:
    """One row per municipality: its repaired ``commune_code``, the codes written for it, its most frequent ``name``, how
    many spellings that has, its first and last year and its rows.

    Names are compared composed and without spaces around them; ties go to the smallest. Rows are first reduced to one
    for each code and spelling, so a municipality with very many rows costs no more than others.
    """
    spelled = published.groupBy(repaired_code().alias("code"), "commune_name").agg(
        F.collect_set("commune_code").alias("written"),  # with and without the zero: two at most
        F.count(F.lit(1)).alias("n"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    named = spelled.withColumn("name", F.nullif(F.trim(composed("commune_name")), F.lit("")))
    by_name = named.groupBy("code", "name").agg(
        F.array_distinct(F.flatten(F.collect_list("written"))).alias("written"),
        F.count("commune_name").alias("spellings"),
        F.sum("n").alias("n"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    most = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("n"), "name")))
    return by_name.groupBy(F.col("code").alias("commune_code")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("written")))).alias("written_codes"),
        most["name"].alias("name"),
        F.sum("spellings").alias("spellings"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.sum("n").alias("rows"),
    )
