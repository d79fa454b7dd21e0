"""Cleaning and quality checks of the published table.

Prepared rows are the published rows whose 41 columns other than the two outline
columns hold no missing value (null, or NaN for numbers). They are copied
unchanged: repeats and repeated (commune, year) keys stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.functions.expressions import (
    all_present,
    is_missing,
    label_of,
    left_sum,
    round_half_even,
    tolerant_argmax_index,
)
from wattlens.schema import (
    AGE_BAND_LABELS,
    AGE_COLUMNS,
    BAND_TOLERANCE,
    PREPARED_COLUMNS,
    PUBLISHED_COLUMNS,
    SURFACE_BAND_LABELS,
    SURFACE_COLUMNS,
)


def prepared_rows(published: DataFrame) -> DataFrame:
    """Drops the outline columns, then every row with a missing value."""
    return published.select(*PREPARED_COLUMNS).where(all_present(published, PREPARED_COLUMNS))


def dropped_incomplete_rows(published: DataFrame) -> DataFrame:
    """The rows preparation drops, with the names of their missing columns in table order."""
    types = {f.name: f.dataType for f in published.schema.fields}
    flags = [F.when(is_missing(c, types[c]), F.lit(c)) for c in PREPARED_COLUMNS]
    missing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        published.select("year", "commune_code", "department_code", missing.alias("missing_columns"))
        .where(F.size("missing_columns") > 0)
    )


def served_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows of municipalities with at least one residential site."""
    return prepared.where(F.col("res_sites") != 0)


def surface_band_index():
    small = F.col("surface_1")
    medium = left_sum(SURFACE_COLUMNS[1:5])
    large = F.col("surface_6")
    return tolerant_argmax_index([small, medium, large], BAND_TOLERANCE)


def age_band_index():
    old = left_sum(AGE_COLUMNS[0:3])
    middle = left_sum(AGE_COLUMNS[3:6])
    recent = F.col("age_7")
    return tolerant_argmax_index([old, middle, recent], BAND_TOLERANCE)


def dominant_surface_band(prepared: DataFrame) -> DataFrame:
    """Floor-area band with the largest share; a band within 0.01 of the largest
    and earlier in order (small, medium, large) wins."""
    return prepared.select(
        "commune_code", "year", label_of(surface_band_index(), SURFACE_BAND_LABELS).alias("surface_band")
    )


def dominant_age_band(prepared: DataFrame) -> DataFrame:
    """Building-age band with the largest share, favouring older bands within 0.01."""
    return prepared.select(
        "commune_code", "year", label_of(age_band_index(), AGE_BAND_LABELS).alias("age_band")
    )


def dwelling_share_columns(prepared: DataFrame) -> DataFrame:
    """Share of dwellings over 80 m² and of residences built up to 1945."""
    return prepared.select(
        "commune_code",
        "year",
        (F.col("surface_5") + F.col("surface_6")).alias("large_share"),
        (F.col("age_1") + F.col("age_2")).alias("prewar_share"),
    )


def age_total_column():
    return round_half_even(left_sum(AGE_COLUMNS), 0).cast("long")


def age_share_total(prepared: DataFrame) -> DataFrame:
    """Sum of the seven age shares, rounded half to even, per prepared row."""
    return prepared.select("commune_code", "year", age_total_column().alias("age_total"))


def age_total_frequencies(prepared: DataFrame) -> DataFrame:
    """How often each rounded age-share total occurs, most common first."""
    return (
        prepared.select(age_total_column().alias("age_total"))
        .groupBy("age_total")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "age_total")
    )


def zero_age_share_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows whose rounded age shares add up to 0 (a check; nothing is removed)."""
    return prepared.where(age_total_column() == 0)


def rows_per_year(published: DataFrame) -> DataFrame:
    return published.groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def column_profile(published: DataFrame) -> DataFrame:
    """Non-missing values and rows per column, for the raw and the prepared stage.

    One scan computes both stages: each row carries one presence flag per column
    and a completeness flag, and the prepared counts add only complete rows.
    """
    types = {f.name: f.dataType for f in published.schema.fields}
    flags = published.select(
        *[(~is_missing(c, types[c])).cast("int").alias(f"has__{c}") for c in PUBLISHED_COLUMNS]
    )
    complete = None
    for c in PREPARED_COLUMNS:
        complete = F.col(f"has__{c}") if complete is None else complete * F.col(f"has__{c}")
    flags = flags.withColumn("complete", complete)
    aggs = [F.count(F.lit(1)).alias("raw_rows"), F.sum("complete").alias("prep_rows")]
    for c in PUBLISHED_COLUMNS:
        aggs.append(F.sum(f"has__{c}").alias(f"raw__{c}"))
    for c in PREPARED_COLUMNS:
        aggs.append(F.sum(F.col("complete") * F.col(f"has__{c}")).alias(f"prep__{c}"))
    totals = flags.agg(*aggs)
    entries = [
        F.struct(F.lit("raw").alias("stage"), F.lit(c).alias("column"), F.lit(i).alias("position"),
                 F.col(f"raw__{c}").alias("non_missing"), F.col("raw_rows").alias("rows"))
        for i, c in enumerate(PUBLISHED_COLUMNS)
    ] + [
        F.struct(F.lit("prepared").alias("stage"), F.lit(c).alias("column"), F.lit(i).alias("position"),
                 F.col(f"prep__{c}").alias("non_missing"), F.col("prep_rows").alias("rows"))
        for i, c in enumerate(PREPARED_COLUMNS)
    ]
    return totals.select(F.inline(F.array(*entries))).select(
        "stage", "column", "position",
        F.coalesce(F.col("non_missing"), F.lit(0)).cast("long").alias("non_missing"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def repeated_commune_years(published: DataFrame) -> DataFrame:
    """(commune_code, year) keys with two or more rows, and how many rows really differ.

    Rows are compared through a 128-bit fingerprint of all 43 columns plus a mask of
    their null positions, so the shuffle carries a few bytes per row instead of the
    outline text. Two different rows share a fingerprint with probability ~2^-128.
    """
    cols = [F.col(c) for c in PUBLISHED_COLUMNS]
    null_mask = sum(
        (F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
         for i, c in enumerate(PUBLISHED_COLUMNS)),
        F.lit(0).cast("long"),
    )
    fingerprint = F.struct(
        null_mask.alias("m"),
        F.xxhash64(F.lit("a"), *cols).alias("h1"),
        F.xxhash64(F.lit("b"), null_mask, *cols).alias("h2"),
    )
    per_row = published.groupBy("commune_code", "year", fingerprint.alias("fp")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        per_row.groupBy("commune_code", "year")
        .agg(F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


