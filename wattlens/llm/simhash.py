"""Groups near-duplicate documents by the bit distance of their SimHash fingerprints.

Fingerprints are cut into segments of two bits, whose bit counts place them in a grid of 32 dimensions. The
Manhattan distance of two such points never exceeds the bit distance of the fingerprints. With the segments in
eight blocks, points within four steps agree on at least four blocks, so they share a cell in at least one of
the 70 projections onto four blocks. Of the points in a cell, those within four steps are compared exactly.

Equal fingerprints are one point. Crowded cells are split by exact bits, and where many points still stand together,
one that is linked leaves the search, so a large group of copies costs about its size and not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.components import smallest_reachable
from wattlens.llm.texts import slices, split_words, stored

SEED = 42
BLOCKS = 8
# Cells with more points are split further.
CROWDED = 8
PART_POINTS = 1 << 18
_FIRST_BITS = np.uint64(0x5555555555555555)


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed number) of every document.

    A bit is set if more than half of the hashes of the text's word shingles set it; repeated shingles count each
    time. A text with fewer words is one shingle, one without words has the fingerprint 0. A-Z count as a-z.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each shingle becomes several Python objects for a moment, so slices are small.
        for batch in slices(batches, 1 << 20):
            words, ends = split_words(pc.ascii_lower(batch.column("text")))
            begins = np.concatenate([[0], ends[:-1]])
            text = " ".join(words.to_numpy(zero_copy_only=False).tolist()).encode()
            sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
            stops = np.cumsum(sizes + 1) - 1
            per_doc = np.where(ends > begins, np.maximum(ends - begins - shingle + 1, 1), 0)
            totals = np.cumsum(per_doc)
            first = np.arange(per_doc.sum()) + np.repeat(begins - (totals - per_doc), per_doc)
            last = np.minimum(first + shingle, np.repeat(ends, per_doc)) - 1
            spans = zip((stops - sizes)[first].tolist(), stops[last].tolist(), strict=True)
            digest = xxhash.xxh64_intdigest
            hashes = np.fromiter((digest(text[a:b], SEED) for a, b in spans), np.uint64, len(first))
            filled = np.flatnonzero(per_doc)
            found = np.zeros(len(ends), np.uint64)
            if len(filled):
                heads = (totals - per_doc)[filled]
                for bit in range(64):
                    votes = np.add.reduceat((hashes >> np.uint64(bit)).astype(np.uint8) & 1, heads, dtype=np.int64)
                    found[filled] |= (2 * votes > per_doc[filled]).astype(np.uint64) << np.uint64(bit)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, fingerprint long")


def _counts(points: np.ndarray) -> np.ndarray:
    """The bit count of every segment, written as 00, 01 or 11, so that differing bits add up to the Manhattan distance."""
    low, high = points & _FIRST_BITS, (points >> np.uint64(1)) & _FIRST_BITS
    return ((low & high) << np.uint64(1)) | low | high


def _cells(counts: np.ndarray, bits: int) -> np.ndarray:
    """The grid cells of segment counts in one projection, numbered evenly over 64 bits."""
    mixed = (counts & np.uint64(bits)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _linked(points: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links between different points, enough to connect all that are linked through others."""
    while len(points) > 1:
        root, waiting, points = points[0], [points[0]], points[1:]
        while waiting and len(points):
            near = np.bitwise_count(points ^ waiting.pop()) <= distance
            if near.any():
                members = points[near]
                yield from ((int(m), int(root)) for m in members)
                waiting.extend(members)
                points = points[~near]


def _links_of_projection(points: np.ndarray, bits: int, distance: int) -> np.ndarray:
    """Pairs of points that share a cell of one projection and are linked.

    Crowded cells are split by the fingerprints' own bits in the projection: points within four bits agree exactly on
    four blocks, so they stay together in the projection onto these.
    """
    counts = _counts(points)
    cell, exact = _cells(counts, bits), points & np.uint64(bits)
    order = np.lexsort((exact, cell))
    points, counts, cell, exact = points[order], counts[order], cell[order], exact[order]
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    sizes = np.diff(starts, append=len(points))
    crowded = np.repeat(sizes > CROWDED, sizes)
    new = (cell[1:] != cell[:-1]) | (crowded[1:] & (exact[1:] != exact[:-1]))
    starts = np.flatnonzero(np.concatenate([[True], new]))
    sizes = np.diff(starts, append=len(points))
    group = np.repeat(np.arange(len(starts)), sizes)
    few = np.repeat(sizes <= CROWDED, sizes)
    found = []
    for step in range(1, min(CROWDED, len(points))):
        together = (group[step:] == group[:-step]) & few[step:]
        near = np.flatnonzero(together & (np.bitwise_count(counts[step:] ^ counts[:-step]) <= distance))
        near = near[np.bitwise_count(points[near + step] ^ points[near]) <= distance]
        found.append(np.stack([points[near + step], points[near]], axis=1))
    # What is left in larger groups agrees on half its bits: mostly variants of one text, which leave the search together.
    for i in np.flatnonzero(sizes > CROWDED).tolist():
        members = points[starts[i] : starts[i] + sizes[i]]
        found.append(np.array(list(_linked(members, distance)), np.uint64).reshape(-1, 2))
    return np.concatenate([np.zeros((0, 2), np.uint64), *found])


def _gathered(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[np.ndarray]:
    """The fingerprints of all batches in arrays of at least ``most``, but for the last."""
    waiting: list[np.ndarray] = []
    for batch in batches:
        waiting.append(batch.column("fingerprint").to_numpy().view(np.uint64))
        if sum(map(len, waiting)) >= most:
            yield np.concatenate(waiting)
            waiting = []
    if waiting:
        yield np.concatenate(waiting)


def near_links(points: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``distance`` bits, at most four."""
    if distance > BLOCKS // 2:
        raise ValueError(f"fingerprints further apart than {BLOCKS // 2} bits may share no cell")
    projections = [sum(0xFF << 8 * b for b in chosen) for chosen in combinations(range(BLOCKS), BLOCKS // 2)]
    # The cells of a projection are dealt into a power of two of parts, each with about as many points at any size.
    level = (points.count() // PART_POINTS).bit_length()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _gathered(batches, PART_POINTS):
            counts = _counts(values)
            for number, bits in enumerate(projections):
                part = (_cells(counts, bits) >> np.uint64(32) >> np.uint64(32 - level)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
                sent = values[order]
                blocks = [sent[a:b].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
                heads = part[order[edges[:-1]]]
                columns = [pa.array(np.full(len(heads), number, np.int32)), pa.array(heads), pa.array(blocks, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["projection", "part", "points"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        here = np.frombuffer(b"".join(table.column("points").to_pylist()), "<u8")
        links = _links_of_projection(here, projections[key[0].as_py()], distance).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    blocks = points.select("fingerprint").mapInArrow(send, "projection int, part long, points binary")
    return blocks.groupBy("projection", "part").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row for each document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that can be
    reached from it over fingerprints at most ``distance`` bits apart.

    A null text is an empty one. Repeated rows stay; a document without ``doc_id`` links others and has the
    ``component_id`` of its group, null if no member has a ``doc_id``.
    """
    signed = stored(fingerprints(documents, shingle), "fingerprints")
    points = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = smallest_reachable(near_links(points, distance)).withColumnRenamed("node", "fingerprint")
    grouped = points.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    components = grouped.join(first, "root").select("fingerprint", "component_id")
    return signed.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
