"""Table statistics: exact summaries, approximate quantiles and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.operators.ranks import ACCURACY, GRID, quantile_grid, select_ranks
from wattlens.schema import NUMERIC_COLUMNS

QUARTILES = (0.25, 0.5, 0.75)


def numeric_values(published: DataFrame) -> DataFrame:
    """Long form (column, value) of the numeric columns, without null or NaN values."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in NUMERIC_COLUMNS]
    )
    return (
        published.select(F.inline(entries))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def _all_columns(published: DataFrame) -> DataFrame:
    """One row per numeric column name, so columns without values still get a row."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(i).alias("position")) for i, c in enumerate(NUMERIC_COLUMNS)])
    return published.sparkSession.range(1).select(F.inline(entries))


def describe_numeric(published: DataFrame) -> DataFrame:
    """count, mean, sample std, min, linearly interpolated quartiles and max per numeric column.

    Quantile p sits at 0-based position h = p * (n - 1) of the sorted values,
    between the values at floor(h) and floor(h) + 1. Those exact order statistics
    come from :func:`select_ranks`, in the same pass as count, mean and std.
    """
    n = F.col("n")
    positions = []
    for p in QUARTILES:
        h = F.lit(p) * (n - 1)
        lower = F.floor(h).cast("long")
        positions += [lower, F.least(lower + 1, n - 1)]
    ranked = select_ranks(
        numeric_values(published),
        ["column"],
        "value",
        positions,
        extra=[F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")],
    )
    quartiles = []
    for i, p in enumerate(QUARTILES):
        h = F.lit(p) * (n - 1)
        frac = h - F.floor(h)
        a, b = F.col(f"rank_{2 * i}"), F.col(f"rank_{2 * i + 1}")
        value = F.when(frac == 0, a).otherwise(a + frac * (b - a))
        quartiles.append(value.alias(f"p{int(p * 100)}"))
    stats = ranked.select("column", "n", "mean", "std", "min", *quartiles, "max")
    return (
        _all_columns(published)
        .join(stats, "column", "left")
        .select(
            "column",
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            "mean",
            "std",
            "min",
            "p25",
            "p50",
            "p75",
            "max",
        )
    )


def approx_describe_quartiles(published: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Exact count and sketch-based quartiles per numeric column, in one pass.

    ``percentile_approx`` returns actual values whose rank is within n / accuracy of
    the target.
    """
    stats = numeric_values(published).groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("q"),
    )
    return (
        _all_columns(published)
        .join(stats, "column", "left")
        .select(
            "column",
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def approx_communes_per_department(published: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct commune codes per department."""
    return published.groupBy("department_code").agg(
        F.approx_count_distinct("commune_code", rsd).cast("double").alias("communes")
    )


def approx_profile_cuts(metrics_long: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Profile cuts from one pass with a quantile sketch per metric.

    The grid value at fraction j / GRID is the value of rank ceil(j n / GRID) - 1;
    taking j = floor((p + 1) GRID / n) lands within n / GRID + n / accuracy ranks of
    position p, and exactly on it while n <= GRID. Cuts from one sorted grid never
    decrease.
    """
    stats = metrics_long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        quantile_grid("value", accuracy).alias("grid"),
    )
    n = F.col("n")
    is_pop = F.col("metric") == "population"
    q = F.when(is_pop, F.floor(n / 3)).otherwise(F.floor(n / 4)).cast("long")

    def at(pos):
        j = F.least(F.floor((pos + 1) * F.lit(float(GRID)) / n).cast("int"), F.lit(GRID))
        return F.element_at("grid", j + 1)

    return stats.select(
        "metric",
        "min",
        "max",
        at(q).alias("cut_1"),
        at(2 * q).alias("cut_2"),
        F.when(is_pop, F.lit(None).cast("double")).otherwise(at(3 * q)).alias("cut_3"),
    )
