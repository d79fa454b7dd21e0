"""Row-wise expressions shared by the analyses.

All builders return plain Spark Columns, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, dtype: T.DataType | None = None) -> Column:
    """True when a value is null, or NaN for floating point columns."""
    c = col_of(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def all_present(df, columns: Sequence[str]) -> Column:
    """True when none of the columns holds a missing value.

    Written as one ``greatest`` over the missing flags rather than a conjunction of
    per-column tests: the optimizer would otherwise infer and carry a constraint per
    column through every later join and projection, which costs seconds of planning
    per query on a 41-column table.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return ~F.greatest(*[is_missing(c, types[c]) for c in columns])


def per_site(total, sites) -> Column:
    """total / sites, with 0/0 as null and a nonzero total over 0 sites as ±Infinity."""
    total, sites = col_of(total), col_of(sites)
    return (
        F.when(sites != 0, total / sites)
        .when(total > 0, F.lit(float("inf")))
        .when(total < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def exact_sum(c, decimals: int) -> Column:
    """Sum over rows that doesn't depend on their order: finite values add up as decimals.

    Infinite values make the sum infinite, both signs together NaN. A finite value too large for
    a decimal fails the job instead of dropping out. Null without a value.
    """
    c, infinity = col_of(c), F.lit(float("inf"))
    finite = F.when(F.abs(c) < infinity, c)
    exact = finite.try_cast(f"decimal(38,{decimals})")
    message = F.concat(F.lit("value too large to add exactly: "), c.cast("string"))
    exact = F.when(finite.isNotNull() & exact.isNull(), F.raise_error(message).cast(f"decimal(38,{decimals})")).otherwise(exact)
    plus, minus, nan = F.max(c == infinity), F.max(c == -infinity), F.max(F.isnan(c))
    return (
        F.when(nan | (plus & minus), F.lit(float("nan")))
        .when(plus, infinity)
        .when(minus, -infinity)
        .otherwise(F.sum(exact).cast("double"))
    )


def left_sum(columns: Sequence) -> Column:
    """Adds the columns strictly left to right."""
    return reduce(lambda a, b: a + b, [col_of(c) for c in columns])


def argmax_index(values: Sequence) -> Column:
    """0-based index of the largest value; nulls are skipped and the earliest wins ties.

    Null when every value is null.
    """
    arr = F.array(*[col_of(v).cast("double") for v in values])
    return F.array_position(arr, F.array_max(arr)).cast("int") - 1


def tolerant_argmax_index(values: Sequence, tolerance: float) -> Column:
    """0-based index of the first value within ``tolerance`` of the largest one."""
    cols = [col_of(v) for v in values]
    top = F.greatest(*cols)
    expr = F.lit(len(cols) - 1)
    for i in range(len(cols) - 2, -1, -1):
        expr = F.when(F.abs(top - cols[i]) < tolerance, F.lit(i)).otherwise(expr)
    return expr.cast("int")


def label_of(index, labels: Sequence[str]) -> Column:
    """Maps a 0-based ordinal to its label."""
    return F.element_at(F.array(*[F.lit(s) for s in labels]), col_of(index) + 1)


def class_by_cuts(value, cuts: Sequence) -> Column:
    """Index of the first cut the value is strictly below, else the top class.

    A value equal to a cut goes to the higher class; equal cuts leave a class empty.
    """
    value = col_of(value)
    expr = F.lit(len(cuts))
    for i in range(len(cuts) - 1, -1, -1):
        expr = F.when(value < col_of(cuts[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def round_half_even(c, scale: int = 0) -> Column:
    return F.bround(col_of(c), scale)


def truncated_number_text(c, decimals: int = 2) -> Column:
    """Text of a number rounded to 10 decimals, then cut toward zero at ``decimals``.

    Printed with '.', no grouping and no trailing zeros: 4.359 -> '4.35', 0.5 -> '0.5',
    1200.0 -> '1200'. Rounding first keeps 4.35 (stored as 4.3499999...) at 4.35.
    """
    d = F.round(col_of(c), 10).cast("decimal(38,10)")
    cut = F.when(d >= 0, F.floor(d, F.lit(decimals))).otherwise(F.ceil(d, F.lit(decimals)))
    text = cut.cast("string")
    text = F.when(F.instr(text, ".") > 0, F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)
    return F.when(text == "-0", F.lit("0")).otherwise(text)
