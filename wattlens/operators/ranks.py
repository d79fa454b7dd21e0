"""Exact order statistics for large inputs.

``select_ranks`` returns, per group, the values at given 0-based positions of the
group's sorted values (equal values kept). A window ordered over a whole group
would sort each group in one task. Instead:

1. One aggregation gives each group's size and a grid of approximate quantiles
   (``percentile_approx``, bounded memory per task).
2. Each target position gets a bracket [lo, hi] from grid points a few steps
   below and above it; the grid step (n / GRID) is ten times the sketch's rank
   error, so the bracket holds the target.
3. One pass over the values counts, per target, the values below its bracket
   and each distinct value inside it, aggregated partially before the shuffle.
4. The bracket is cut into SUB_BUCKETS equal-width buckets. Bucket totals are
   aggregated across tasks; a window over at most SUB_BUCKETS totals finds the
   bucket holding the position, and a window over that bucket's distinct values
   only walks the running count to the exact value.

The result is exact. If a bracket ever missed its target, the job fails rather
than return a wrong value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.session import materialize

# Computes a table once for its several readers.
Hold = Callable[[DataFrame], DataFrame]

GRID = 1000
ACCURACY = 10 * GRID
MARGIN = 2
SUB_BUCKETS = 10000


def _sub_bucket(x: Column, lo: Column, hi: Column) -> Column:
    """Equal-width bucket of x within [lo, hi], non-decreasing in x.

    Brackets too wide for a finite width are divided by the logarithm of the values.
    """

    def scaled(v: Column) -> Column:
        largest = F.lit(1.7976931348623157e308)
        return F.signum(v) * F.log1p(F.least(F.abs(v), largest))

    def part(v: Column, a: Column, b: Column) -> Column:
        raw = F.floor((v - a) / (b - a) * F.lit(float(SUB_BUCKETS)))
        return F.when(b > a, F.least(F.greatest(raw, F.lit(0)), F.lit(SUB_BUCKETS - 1))).otherwise(F.lit(0))

    finite = F.abs(hi - lo) < F.lit(float("inf"))
    return F.when(finite, part(x, lo, hi)).otherwise(part(scaled(x), scaled(lo), scaled(hi))).cast("int")


def quantile_grid(value: str, accuracy: int = ACCURACY) -> Column:
    """``percentile_approx`` at fractions 0, 1/GRID, ..., 1.

    The fraction array is written as one SQL literal, so building the plan costs one
    call instead of one per fraction.
    """
    fractions = ", ".join(f"{i / GRID!r}D" for i in range(GRID + 1))
    return F.expr(f"percentile_approx(`{value}`, array({fractions}), {int(accuracy)})")


def group_stats(values: DataFrame, groups: Sequence[str], value: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Per group: n, min, max, the approximate quantile grid and any ``extra`` aggregates."""
    return values.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        quantile_grid(value).alias("grid"),
        *extra,
    )


def select_ranks(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    positions: Sequence[Column],
    extra: Sequence[Column] = (),
    hold: Hold = materialize,
) -> DataFrame:
    """Values at 0-based sorted positions within each group.

    Reads ``values`` twice: for the statistics and for the counts around the positions. Both
    results are small and kept through ``hold``.

    ``values`` holds the group columns and a non-null, non-NaN ``value``.
    ``positions`` are Column expressions over ``n`` (group size) and the group
    columns; a null position yields a null result. Returns the group columns, n,
    min, max, the ``extra`` aggregates (computed in the same pass as n) and
    ``rank_0`` ... ``rank_{k-1}``, one row per non-empty group.
    """
    groups = list(groups)
    k = len(positions)
    stats = hold(group_stats(values, groups, value, extra))
    extra_names = [c for c in stats.columns if c not in (*groups, "n", "min", "max", "grid")]

    step = F.lit(float(GRID)) / F.col("n")
    bracket_cols = []
    for t, pos in enumerate(positions):
        p = pos.cast("long")
        j = F.floor(p * step).cast("int")
        lo_i = F.greatest(j - MARGIN, F.lit(0))
        hi_i = F.least(j + MARGIN + 1, F.lit(GRID))
        bracket_cols += [
            p.alias(f"pos_{t}"),
            # greatest/least skip nulls, so a missing position must not get a bracket.
            F.when(p.isNull(), F.lit(None))
            .when(lo_i == 0, F.col("min"))
            .otherwise(F.element_at("grid", lo_i + 1))
            .alias(f"lo_{t}"),
            F.when(p.isNull(), F.lit(None))
            .when(hi_i == GRID, F.col("max"))
            .otherwise(F.element_at("grid", hi_i + 1))
            .alias(f"hi_{t}"),
        ]
    targets = stats.select(*groups, "n", "min", "max", *extra_names, *bracket_cols)

    # One row per group: the broadcast side does not grow with the values.
    joined = values.select(*groups, F.col(value).cast("double").alias("v")).join(
        F.broadcast(targets.drop("n", "min", "max", *extra_names)), groups
    )
    v = F.col("v")
    entries = []
    for t in range(k):
        lo, hi, pos = F.col(f"lo_{t}"), F.col(f"hi_{t}"), F.col(f"pos_{t}")
        key = [F.lit(t).alias("t"), pos.alias("pos"), lo.alias("lo"), hi.alias("hi")]
        entries.append(
            F.when(v < lo, F.struct(*key, F.lit(None).cast("double").alias("x")))
            .when(v <= hi, F.struct(*key, v.alias("x")))
        )
    # explode + where stay in generated code; a lambda filter over the array would not.
    emitted = joined.select(*groups, F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
    target = [*groups, "t", "pos"]
    counts = hold(
        emitted.groupBy(*groups, *[F.col(f"e.{c}").alias(c) for c in ("t", "pos", "lo", "hi", "x")]).agg(
            F.count(F.lit(1)).alias("cnt")
        )
    )

    # Values below the bracket form bucket -1; bracketed values fall into SUB_BUCKETS
    # equal-width buckets, in value order. Bucket totals are aggregated across tasks;
    # a window over at most SUB_BUCKETS + 1 totals finds the bucket holding the
    # position, and only that bucket's distinct values are walked.
    bucketed = counts.withColumn(
        "b", F.when(F.col("x").isNull(), F.lit(-1)).otherwise(_sub_bucket(F.col("x"), F.col("lo"), F.col("hi")))
    )
    by_bucket = Window.partitionBy(*target).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = (
        bucketed.groupBy(*target, "b")
        .agg(F.sum("cnt").alias("tot"))
        .withColumn("upto", F.sum("tot").over(by_bucket))
        .where(F.col("upto") > F.col("pos"))
        .groupBy(*target)
        .agg(F.min(F.struct("b", (F.col("upto") - F.col("tot")).alias("offset"))).alias("c"))
        .select(*target, F.col("c.b").alias("b"), F.col("c.offset").alias("offset"))
    )
    by_value = Window.partitionBy(*target).orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per target: the broadcast side does not grow with the values.
    found = (
        bucketed.where(F.col("b") >= 0)
        .join(F.broadcast(chosen), [*target, "b"])
        .withColumn("upto", F.col("offset") + F.sum("cnt").over(by_value))
        .groupBy(*target)
        .agg(F.min(F.when(F.col("upto") > F.col("pos"), F.col("x"))).alias("x"))
    )
    # A target whose position lies below its bracket chooses bucket -1 and finds no
    # value; one above its bracket chooses nothing. Both fail below.
    checked = found.select(
        *groups,
        "t",
        F.when(F.col("x").isNull(), F.raise_error(F.lit("rank bracket missed its target")))
        .otherwise(F.col("x"))
        .cast("double")
        .alias("x"),
    )
    wide = checked.groupBy(*groups).agg(
        *[F.max(F.when(F.col("t") == t, F.col("x"))).alias(f"rank_{t}") for t in range(k)]
    )
    result = targets.join(wide, groups, "left")
    ranks = []
    for t in range(k):
        r, pos = F.col(f"rank_{t}"), F.col(f"pos_{t}")
        ranks.append(
            F.when(pos.isNull(), F.lit(None).cast("double"))
            .when(r.isNull(), F.raise_error(F.lit("rank bracket missed its target")).cast("double"))
            .otherwise(r)
            .alias(f"rank_{t}")
        )
    return result.select(*groups, "n", "min", "max", *extra_names, *ranks)
