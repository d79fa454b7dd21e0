"""Consumption profiles: which housing traits go with low or high residential use.

Served rows (prepared rows with residential sites) are reduced to one row per
municipality: the mean residential consumption per site over its rows and the
traits of its latest row. Four metrics are binned with global rank-based cuts,
each municipality gets a class per metric, and each consumption class is
described by the most frequent level of five factors, chosen separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.expressions import (
    argmax_index,
    class_by_cuts,
    exact_sum,
    label_of,
    truncated_number_text,
)
from wattlens.operators.prepare import age_band_index, surface_band_index
from wattlens.operators.ranks import Hold, select_ranks
from wattlens.schema import AGE_BAND_LABELS, CLASS_METRICS, PROFILE_FACTORS, SURFACE_BAND_LABELS
from wattlens.session import materialize

# Residential means are summed as decimals so the result does not depend on how
# rows are partitioned: the cuts are values of these means, and a last-bit
# difference between two evaluations could move a municipality across a cut.
MEAN_DECIMALS = 12


def commune_table(served: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per commune_code with the mean and the latest row's traits as ordinals.

    With ``by`` columns there is one for each of their values too.

    The latest row is the one with the greatest (year, collective_pct, heating_pct,
    population, surface band, age band); max over a struct compares left to right,
    and like the sum it is computed partially before the shuffle.
    """
    latest = F.struct(
        F.col("year"),
        F.col("collective_pct"),
        F.col("heating_pct"),
        F.col("population"),
        surface_band_index().alias("surface_band"),
        age_band_index().alias("age_band"),
    )
    agg = served.groupBy(*by, "commune_code").agg(
        exact_sum("res_avg_mwh", MEAN_DECIMALS).alias("_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(latest).alias("_latest"),
    )
    return agg.select(
        *by,
        "commune_code",
        (F.col("_sum") / F.col("_rows")).alias("mean_res_mwh"),
        F.col("_latest.collective_pct").alias("collective_pct"),
        F.col("_latest.surface_band").alias("surface_band"),
        F.col("_latest.age_band").alias("age_band"),
        F.col("_latest.heating_pct").alias("heating_pct"),
        F.col("_latest.population").alias("population"),
    )


def commune_profiles(served: DataFrame) -> DataFrame:
    """The per-municipality table with band labels."""
    t = commune_table(served)
    return t.select(
        "commune_code",
        "mean_res_mwh",
        "collective_pct",
        label_of("surface_band", SURFACE_BAND_LABELS).alias("surface_band"),
        label_of("age_band", AGE_BAND_LABELS).alias("age_band"),
        "heating_pct",
        "population",
    )


def commune_metrics_long(communes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Four rows per commune: (metric, value) for conso, housing, heating and population."""
    entries = F.array(
        *[F.struct(F.lit(name).alias("metric"), F.col(src).cast("double").alias("value")) for name, src, *_ in CLASS_METRICS]
    )
    return communes.select(*by, "commune_code", F.inline(entries))


def profile_cuts(metrics_long: DataFrame, by: tuple[str, ...] = (), hold: Hold = materialize) -> DataFrame:
    """min, max and rank-based cuts per metric.

    With n values sorted ascending, cuts sit at 0-based positions k * (n // 4) for
    k = 1, 2, 3 (population: k * (n // 3), k = 1, 2). These are not standard
    quantiles: 10, 20, ..., 70 give 20, 30, 40. With ``by`` columns each of their groups has
    its own cuts.
    """
    n = F.col("n")
    is_pop = F.col("metric") == "population"
    q = F.when(is_pop, F.floor(n / 3)).otherwise(F.floor(n / 4)).cast("long")
    positions = [q, 2 * q, F.when(is_pop, F.lit(None)).otherwise(3 * q)]
    ranked = select_ranks(metrics_long.select(*by, "metric", "value"), [*by, "metric"], "value", positions, hold=hold)
    return ranked.select(
        *by,
        "metric",
        "min",
        "max",
        F.col("rank_0").alias("cut_1"),
        F.col("rank_1").alias("cut_2"),
        F.col("rank_2").alias("cut_3"),
    )


def cut_struct(cuts: DataFrame):
    """The eleven cuts as one scalar subquery returning a struct of ``<metric>_<k>`` fields.

    A single subquery is computed once and read by every task.
    """
    fields = []
    for name, *_ in CLASS_METRICS:
        for k in (1, 2, 3):
            fields.append(F.max(F.when(F.col("metric") == name, F.col(f"cut_{k}"))).alias(f"{name}_{k}"))
    return cuts.agg(F.struct(*fields).alias("cuts")).scalar()


def classify_communes(communes: DataFrame, cuts: DataFrame) -> DataFrame:
    """Class ordinals per commune from the global cuts, plus its band ordinals."""
    row = cut_struct(cuts)
    classes = []
    for name, src, nclass, *_ in CLASS_METRICS:
        bounds = [row.getField(f"{name}_{k}") for k in range(1, nclass)]
        classes.append(class_by_cuts(F.col(src), bounds))
    return communes.select(
        "commune_code",
        classes[0].alias("conso_class"),
        classes[1].alias("housing_class"),
        classes[2].alias("heating_class"),
        classes[3].alias("population_class"),
        F.col("surface_band").cast("int").alias("surface_band"),
        F.col("age_band").cast("int").alias("age_band"),
    )


def class_sizes(classified: DataFrame) -> DataFrame:
    return classified.groupBy("conso_class").agg(F.count(F.lit(1)).alias("communes"))


def _level_count_columns():
    cols = []
    for factor, src, levels in PROFILE_FACTORS:
        for level in range(levels):
            cols.append(F.count_if(F.col(src) == level).alias(f"{factor}__{level}"))
    return cols


def class_level_counts(classified: DataFrame) -> DataFrame:
    """Per consumption class, one count column per (factor, level); zeros included."""
    return classified.groupBy("conso_class").agg(*_level_count_columns())


def class_factor_counts(classified: DataFrame) -> DataFrame:
    """(conso_class, factor, level, n) over each factor's full level domain."""
    wide = class_level_counts(classified)
    entries = F.array(
        *[
            F.struct(F.lit(factor).alias("factor"), F.lit(level).alias("level"), F.col(f"{factor}__{level}").alias("n"))
            for factor, _, levels in PROFILE_FACTORS
            for level in range(levels)
        ]
    )
    return wide.select("conso_class", F.inline(entries))


def profile_cuts_by_year(served: DataFrame) -> DataFrame:
    """The cuts that each year's rows give on their own."""
    yearly = materialize(commune_table(served, ("year",)))
    return profile_cuts(commune_metrics_long(yearly, ("year",)), ("year",))


def consumption_class_moves(served: DataFrame) -> DataFrame:
    """How many municipalities went from which consumption class to which between a year and the next.

    Each year's own cuts apply, so a move is one relative to the others. Municipalities that stay count
    too; those without a row in either year don't.
    """
    yearly = materialize(commune_table(served, ("year",)).select("year", "commune_code", F.col("mean_res_mwh").alias("value")))
    cuts = profile_cuts(yearly.withColumn("metric", F.lit("conso")), ("year",))
    # One row of cuts for each year of data.
    classed = yearly.join(F.broadcast(cuts.select("year", "cut_1", "cut_2", "cut_3")), "year")
    classed = classed.select("year", "commune_code", class_by_cuts("value", ["cut_1", "cut_2", "cut_3"]).alias("to_class"))
    before = F.lag(F.struct("year", "to_class")).over(Window.partitionBy("commune_code").orderBy("year"))
    moves = classed.withColumn("before", before).where(F.col("before.year") == F.col("year") - 1)
    return moves.groupBy("year", F.col("before.to_class").alias("from_class"), "to_class").agg(F.count(F.lit(1)).alias("communes"))


def factor_strength(counts: DataFrame) -> DataFrame:
    """Cramér's V between consumption class and each factor, from the output of :func:`class_factor_counts`.

    0 means that the factor tells nothing about the class, 1 that it settles it; null if there is only one class
    or level.
    """
    factor, n = Window.partitionBy("factor"), F.col("n")
    cells = counts.select(
        "factor",
        "n",
        F.sum("n").over(factor).alias("communes"),
        F.sum("n").over(Window.partitionBy("factor", "conso_class")).alias("of_class"),
        F.sum("n").over(Window.partitionBy("factor", "level")).alias("of_level"),
        "conso_class",
        "level",
    )
    expected = F.col("of_class") * F.col("of_level") / F.col("communes")
    cells = cells.withColumn("excess", F.when(expected > 0, (n - expected) * (n - expected) / expected))
    classes = F.count_distinct(F.when(F.col("of_class") > 0, F.col("conso_class")))
    levels = F.count_distinct(F.when(F.col("of_level") > 0, F.col("level")))
    totals = cells.groupBy("factor", "communes").agg(F.sum("excess").alias("chi_square"), F.least(classes, levels).alias("k"))
    v = F.when(F.col("k") > 1, F.sqrt(F.col("chi_square") / (F.col("communes") * (F.col("k") - 1))))
    return totals.select("factor", "communes", "chi_square", v.alias("cramers_v"))


def class_factor_modes(classified: DataFrame) -> DataFrame:
    """Per consumption class, each factor's most frequent level, ties to the lowest level."""
    wide = class_level_counts(classified)
    return wide.select(
        "conso_class",
        *[
            argmax_index([F.col(f"{factor}__{level}") for level in range(levels)]).alias(factor)
            for factor, _, levels in PROFILE_FACTORS
        ],
    )


def bin_range_labels(cuts: DataFrame) -> DataFrame:
    """The fifteen class labels with their ranges: 'Conso basse(>=5,<7MWh)' and so on.

    Bounds are the cuts rounded to 10 decimals, then cut toward zero at 2 decimals;
    binning itself uses the exact cuts. Each cut is formatted once per metric row.
    """
    metric = F.col("metric")

    def by_metric(values):
        expr = None
        for (name, *_), value in zip(CLASS_METRICS, values):
            expr = F.when(metric == name, value) if expr is None else expr.when(metric == name, value)
        return expr

    prefixes = by_metric([F.array(*[F.lit(p) for p in m[3]]) for m in CLASS_METRICS])
    units = by_metric([F.lit(m[4]) for m in CLASS_METRICS])
    classes = by_metric([F.lit(m[2]) for m in CLASS_METRICS])
    texts = cuts.select(
        "metric",
        prefixes.alias("prefixes"),
        units.alias("unit"),
        classes.alias("classes"),
        *[truncated_number_text(F.col(f"cut_{k}")).alias(f"b{k}") for k in (1, 2, 3)],
    )
    p, u, n = F.col("prefixes"), F.col("unit"), F.col("classes")
    b1, b2, b3 = F.col("b1"), F.col("b2"), F.col("b3")
    close = F.concat(u, F.lit(")"))
    entries = F.array(
        F.struct(F.lit(0).alias("class"), F.concat(p[0], F.lit("(<"), b1, close).alias("label")),
        F.struct(F.lit(1).alias("class"), F.concat(p[1], F.lit("(>="), b1, F.lit(",<"), b2, close).alias("label")),
        F.struct(
            F.lit(2).alias("class"),
            F.when(n == 4, F.concat(p[2], F.lit("(>="), b2, F.lit(",<"), b3, close))
            .otherwise(F.concat(p[2], F.lit("(>="), b2, close))
            .alias("label"),
        ),
        F.struct(F.lit(3).alias("class"), F.concat(F.get(p, 3), F.lit("(>="), b3, close).alias("label")),
    )
    return texts.select("metric", F.inline(F.slice(entries, 1, n)))


def label_struct(cuts: DataFrame):
    """One scalar subquery: a struct with the array of class labels of each metric."""
    labels = bin_range_labels(cuts)
    fields = []
    for name, _src, nclass, *_ in CLASS_METRICS:
        fields.append(
            F.array(
                *[F.max(F.when((F.col("metric") == name) & (F.col("class") == c), F.col("label"))) for c in range(nclass)]
            ).alias(name)
        )
    return labels.agg(F.struct(*fields).alias("labels")).scalar()


def labelled_profiles(modes: DataFrame, cuts: DataFrame) -> DataFrame:
    """Turns class and level ordinals into their labels."""
    arrays = label_struct(cuts)

    def label(metric: str, ordinal: str):
        return F.element_at(arrays.getField(metric), F.col(ordinal) + 1)

    return modes.select(
        label("conso", "conso_class").alias("conso_class"),
        label("housing", "housing").alias("housing"),
        label_of("surface", SURFACE_BAND_LABELS).alias("surface"),
        label_of("age", AGE_BAND_LABELS).alias("age"),
        label("heating", "heating").alias("heating"),
        label("population", "population").alias("population"),
    )


def profiles_from_communes(communes: DataFrame, hold: Hold = materialize) -> DataFrame:
    """Per consumption class present, the labels of the five modal factor levels.

    ``communes`` is the output of :func:`commune_table`; it is read by the cuts and
    by the classification, so callers should pass a materialized table.
    """
    cuts = profile_cuts(commune_metrics_long(communes), hold=hold)
    classified = classify_communes(communes, cuts)
    return labelled_profiles(class_factor_modes(classified), cuts)


def consumption_profiles(served: DataFrame) -> DataFrame:
    """Consumption profiles of the served rows, with the per-commune table materialized once."""
    return profiles_from_communes(materialize(commune_table(served)))


PROFILE_LINE_FIELDS = ("housing", "surface", "age", "heating", "population")


def profile_report_text(profiles: DataFrame) -> DataFrame:
    """Six lines per class in binary order of the class label: the label and a tab,
    then a tab and each of the five modal labels. At most four classes."""
    order = Window.orderBy(F.col("conso_class"))
    numbered = profiles.withColumn("_i", F.row_number().over(order) - 1)
    lines = F.array(
        F.concat(F.col("conso_class"), F.lit("\t")),
        *[F.concat(F.lit("\t"), F.col(c)) for c in PROFILE_LINE_FIELDS],
    )
    return numbered.select("_i", F.posexplode(lines).alias("_j", "text")).select(
        (F.col("_i") * 6 + F.col("_j") + 1).cast("int").alias("line_number"), "text"
    )
