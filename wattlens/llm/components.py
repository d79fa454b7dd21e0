"""Connected components of a graph whose links don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of the links (``a``, ``b``) the smallest node that it reaches: ``node``, ``root``.

    Alternates two steps until nothing changes: each node hands its larger neighbours to the smallest one it
    knows, then the rest. The number of rounds grows with the logarithm of the longest path. Loops and repeated
    links change nothing; links with a null end are left out.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.filter("a IS NOT NULL AND b IS NOT NULL AND a != b").select(larger, smaller).distinct()
    links, state = materialize(links), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(moved.unionByName(least.withColumnRenamed("m", "b")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
