"""Sorts municipalities by how their consumption divides among the sectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.expressions import exact_sum
from wattlens.operators.communes import repaired_code
from wattlens.operators.deliveries import TOTAL_DECIMALS
from wattlens.schema import SECTORS
from wattlens.session import materialize

TYPES = 5
STARTS = 5
SHARES = [f"{prefix}_share" for _, prefix, _ in SECTORS]


def sector_shares(prepared: DataFrame) -> DataFrame:
    """Each sector's share of a municipality's consumption over all its rows, where that is above 0."""
    totals = [f"{prefix}_total_mwh" for _, prefix, _ in SECTORS]
    sums = prepared.groupBy(repaired_code().alias("commune_code")).agg(*(exact_sum(t, TOTAL_DECIMALS).alias(t) for t in totals))
    whole = sum((F.col(t) for t in totals[1:]), F.col(totals[0]))
    used = sums.withColumn("whole", whole).filter("whole > 0")
    return used.select("commune_code", *((F.col(t) / F.col("whole")).alias(s) for t, s in zip(totals, SHARES, strict=True)))


def _centres(communes: DataFrame) -> list[list[float]]:
    """The mean shares of each type: the best of several k-means runs, as one may end in a poor division."""
    different = communes.select(*(F.round(s, 12).alias(s) for s in SHARES)).distinct().limit(TYPES + 1).collect()
    if len(different) <= TYPES:
        return [list(row) for row in different]
    points = communes.select(array_to_vector(F.array(*SHARES)).alias("features"))
    runs = [KMeans(k=TYPES, seed=seed, maxIter=100, tol=1e-4).fit(points) for seed in range(STARTS)]
    best = min(runs, key=lambda run: run.summary.trainingCost)
    return [centre.tolist() for centre in best.clusterCenters()]


def commune_types(prepared: DataFrame) -> DataFrame:
    """Municipalities in five types with similar shares of the six sectors, numbered from the most frequent.

    With five different divisions or fewer, each is a type of its own.
    """
    communes = materialize(sector_shares(prepared))
    centres = _centres(communes) or [[0.0] * len(SHARES)]
    apart = [sum((F.col(s) - x) * (F.col(s) - x) for s, x in zip(SHARES, centre, strict=True)) for centre in centres]
    nearest = F.array_position(F.array(*apart), F.array_min(F.array(*apart)))
    sorted_in = communes.withColumn("nearest", nearest)
    sizes = sorted_in.groupBy("nearest").agg(F.count(F.lit(1)).alias("n"))
    numbers = sizes.select("nearest", F.row_number().over(Window.orderBy(F.desc("n"), "nearest")).alias("type"))
    # One row for each type.
    return sorted_in.join(F.broadcast(numbers), "nearest").select("commune_code", "type", *SHARES)
