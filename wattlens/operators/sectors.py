"""Sector leaders: which sector leads consumption per site, where.

A row's per-site values are the residential and professional means as published
and total / sites for the four other sectors. The leading sector of a row has the
largest defined value, ties to the earlier sector. Departments count their rows by
leading sector (rows, not municipalities), each department's top sector is its most
frequent leader, and each sector's leader is the department with the largest count
among those it tops.

Every aggregation here is partial first (map-side) and then final, so a department
that holds a large share of the rows costs one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.expressions import argmax_index, exact_sum, label_of, per_site
from wattlens.schema import SECTOR_KEYS, SECTOR_LABELS, SECTORS

COUNT_COLUMNS = tuple(f"{k}_n" for k in SECTOR_KEYS)


def site_average_columns():
    """The six per-site values, in sector order."""
    return [
        F.col("res_avg_mwh").alias("res"),
        F.col("pro_avg_mwh").alias("pro"),
        per_site("agri_total_mwh", "agri_sites").alias("agri"),
        per_site("ind_total_mwh", "ind_sites").alias("ind"),
        per_site("ter_total_mwh", "ter_sites").alias("ter"),
        per_site("other_total_mwh", "other_sites").alias("other"),
    ]


def sector_index_column():
    """0-based index of the leading sector of a prepared row."""
    return argmax_index(site_average_columns())


def sector_site_averages(prepared: DataFrame) -> DataFrame:
    return prepared.select("commune_code", "year", *site_average_columns())


def dominant_sector(prepared: DataFrame) -> DataFrame:
    return prepared.select(
        "commune_code",
        "year",
        "department_code",
        label_of(sector_index_column(), SECTOR_LABELS).alias("sector"),
    )


def _sector_counts(prepared: DataFrame, keys: list[str]) -> DataFrame:
    idx = sector_index_column()
    led = prepared.select(*keys, idx.alias("sector_idx"))
    return led.groupBy(*keys).agg(
        *[F.count_if(F.col("sector_idx") == i).alias(c) for i, c in enumerate(COUNT_COLUMNS)]
    )


def department_sector_counts(prepared: DataFrame) -> DataFrame:
    """Per department, the number of rows each sector leads, zeros included."""
    return _sector_counts(prepared, ["department_code"])


def _top_sector(counts: DataFrame, keys: list[str]) -> DataFrame:
    cols = [F.col(c) for c in COUNT_COLUMNS]
    idx = argmax_index(cols)
    return counts.select(
        *keys,
        label_of(idx, SECTOR_LABELS).alias("sector"),
        F.element_at(F.array(*cols), idx + 1).alias("n"),
    )


def department_top_sector(counts: DataFrame) -> DataFrame:
    """Each department's most frequent leading sector and its count; earlier sector wins ties."""
    return _top_sector(counts, ["department_code"])


def _best_department(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the department with the largest n, ties to the smallest code in binary order."""
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("department_code").alias("department_code")))
    return df.groupBy(*keys).agg(best.alias("b")).select(
        *keys, F.col("b.department_code").alias("department_code"), (-F.col("b.neg_n")).alias("n")
    )


def sector_leaders_from_tops(tops: DataFrame) -> DataFrame:
    """For each sector, the strongest department among those whose top sector it is."""
    return _best_department(tops, ["sector"])


def sector_leaders(prepared: DataFrame) -> DataFrame:
    """At most six rows: sector, leading department, its count."""
    return sector_leaders_from_tops(department_top_sector(department_sector_counts(prepared)))


def sector_leaders_by_year(prepared: DataFrame) -> DataFrame:
    """Sector leaders computed separately within each year."""
    counts = _sector_counts(prepared, ["year", "department_code"])
    tops = _top_sector(counts, ["year", "department_code"])
    return _best_department(tops, ["year", "sector"]).select("year", "sector", "department_code", "n")


def sector_top_department_overall(prepared: DataFrame) -> DataFrame:
    """For each sector, the department where it leads the most rows, over all departments."""
    counts = department_sector_counts(prepared)
    entries = F.array(
        *[F.struct(F.lit(label).alias("sector"), F.col(c).alias("n")) for label, c in zip(SECTOR_LABELS, COUNT_COLUMNS)]
    )
    long = counts.select("department_code", F.inline(entries)).where(F.col("n") > 0)
    return _best_department(long, ["sector"])


def sector_counts_text(counts: DataFrame) -> DataFrame:
    """'Résidentiel:<a>,Professionnel:<b>,...' per department, counts in sector order."""
    parts = [F.concat(F.lit(f"{label}:"), F.col(c).cast("string")) for label, c in zip(SECTOR_LABELS, COUNT_COLUMNS)]
    return counts.select("department_code", F.concat_ws(",", *parts).alias("text"))


def sector_report_text(leaders: DataFrame) -> DataFrame:
    """The final report lines: 'sector<TAB>Département <code> (<n>)' in binary order of sector.

    The input has at most six rows, so numbering them in one task is bounded.
    """
    text = F.concat(
        F.col("sector"), F.lit("\tDépartement "), F.col("department_code"),
        F.lit(" ("), F.col("n").cast("string"), F.lit(")"),
    )
    order = Window.orderBy(F.col("sector"))
    return leaders.select(F.row_number().over(order).cast("int").alias("line_number"), text.alias("text"))


def sector_mean_consumption(prepared: DataFrame) -> DataFrame:
    """Mean of each sector's row-level per-site values (0/0 skipped, ±Infinity kept)."""
    means = prepared.select(*site_average_columns()).agg(
        *[F.avg(k).alias(k) for k in SECTOR_KEYS]
    )
    entries = F.array(
        *[F.struct(F.lit(label).alias("sector"), F.col(k).alias("mean_mwh")) for label, k in zip(SECTOR_LABELS, SECTOR_KEYS)]
    )
    return means.select(F.inline(entries))


def sector_mean_shares(prepared: DataFrame) -> DataFrame:
    """Each sector mean as a percentage of the sum of the six, one decimal, halves to even.

    All null if a mean is null, infinite or NaN, or if the means add up to 0.
    """
    means = prepared.select(*site_average_columns()).agg(
        *[F.avg(k).alias(k) for k in SECTOR_KEYS]
    )
    total = sum((F.col(k) for k in SECTOR_KEYS[1:]), F.col(SECTOR_KEYS[0]))
    usable = None
    for k in SECTOR_KEYS:
        ok = F.col(k).isNotNull() & ~F.isnan(F.col(k)) & (F.abs(F.col(k)) != F.lit(float("inf")))
        usable = ok if usable is None else usable & ok
    usable = usable & (total != 0)
    entries = F.array(
        *[
            F.struct(
                F.lit(label).alias("sector"),
                F.when(usable, F.bround(F.lit(100.0) * F.col(k) / total, 1)).alias("pct"),
            )
            for label, k in zip(SECTOR_LABELS, SECTOR_KEYS)
        ]
    )
    return means.select(F.inline(entries))


# Sums of published figures are taken as decimals, so yearly totals do not depend on partitioning.
TOTAL_DECIMALS = 9


def sector_totals_by_year(prepared: DataFrame) -> DataFrame:
    """Per year and sector: sites, consumption and consumption per site as a ratio of sums.

    The ratio is the yearly counterpart of :func:`sector_mean_consumption`, which averages
    row-level ratios instead; it is null when the sector has no site that year.
    """
    sums = []
    for _label, prefix, _key in SECTORS:
        for part in ("sites", "total_mwh"):
            sums.append(exact_sum(f"{prefix}_{part}", TOTAL_DECIMALS).alias(f"{prefix}_{part}"))
    yearly = prepared.groupBy("year").agg(*sums)
    entries = []
    for label, prefix, _key in SECTORS:
        sites, total = F.col(f"{prefix}_sites"), F.col(f"{prefix}_total_mwh")
        entries.append(
            F.struct(
                F.lit(label).alias("sector"),
                sites.alias("sites"),
                total.alias("total_mwh"),
                F.when(sites != 0, total / sites).alias("mwh_per_site"),
            )
        )
    return yearly.select("year", F.inline(F.array(*entries)))
