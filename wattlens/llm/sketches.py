"""Document fingerprints: the smallest hashes of a text's word shingles.

Such a sketch has a fixed size, and the sketch of a whole follows from those of its parts. Two sketches estimate how
alike two texts are and how much of one lies in the other; one alone estimates how many different shingles
a text has. Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
SIZE = 64


def add_sketch(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the sketch of a text column: its :data:`SIZE` smallest different shingle hashes, in ascending order.

    Each word makes a shingle with the up to four words before it, so short texts have as many shingles as words
    and share some after an edit. Words end at white space and keep case and signs. A null text is an
    empty one; a text without words has an empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+"), "")
    # The word hashes are a column of their own: inside the second function they would be made anew for each word.
    hashed = rows.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    shingles = F.transform(F.col(name), lambda h, i: F.xxhash64(h, *(F.get(F.col(name), i - n) for n in range(1, SHINGLE))))
    return hashed.withColumn(name, F.slice(F.sort_array(F.array_distinct(shingles)), 1, SIZE))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def merge_groups(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The sketch of all rows of each group, from the sketches of its rows.

    Hashes are made unique before they are ranked, and ranked by parts of the hash range before the rest meets, so
    no task holds a large group.
    """
    hashes = sketches.select(*keys, F.explode(name).alias("hash")).distinct()
    in_part = Window.partitionBy(*keys, F.pmod(F.xxhash64("hash"), F.lit(256))).orderBy("hash")
    few = hashes.withColumn("place", F.row_number().over(in_part)).filter(F.col("place") <= SIZE)
    return few.groupBy(*keys).agg(F.slice(F.sort_array(F.collect_list("hash")), 1, SIZE).alias(name))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of shingles common to both texts among those of either; 1 for two texts without words."""
    both = merged(a, b)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has no words."""
    own = F.array_intersect(merged(a, b), a)
    return F.when(F.size(own) == 0, 1.0).otherwise(F.size(F.array_intersect(own, b)) / F.size(own))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of different shingles; exact for texts with fewer than a sketch holds."""
    part = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / part)


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal digits, 16 for each hash; equal texts have equal ones."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def compare_with(rows: DataFrame, text: str, edited: str, other_sketch: str) -> DataFrame:
    """Fingerprints of two versions of a text and how alike the first is to the second and to another text.

    Replaces the two text columns and the sketch of the other text by ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.
    """
    both = add_sketch(add_sketch(rows, text, "fingerprint"), edited, "edited_fingerprint")
    own, new = F.col("fingerprint"), F.col("edited_fingerprint")
    return both.drop(text, edited).select(
        *(c for c in rows.columns if c not in (text, edited, other_sketch)),
        as_text(own).alias("fingerprint"),
        as_text(new).alias("edited_fingerprint"),
        resemblance(own, new).alias("near_edited"),
        resemblance(own, F.coalesce(other_sketch, F.array().cast("array<long>"))).alias("near_next"),
    )
