"""Packs documents into sequences of fixed length: shortest pack first, over the histogram of lengths.

The plan for filling sequences depends only on how many pieces of each length there are, so it is made once from
at most ``capacity`` numbers. Documents then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.llm.encoding import encoder, read_tokenizer
from wattlens.llm.texts import slices, stored

PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place")


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places pieces, longest first, each into the emptiest open sequence that has room for it.

    Equal sequences are handled together: a row (length, first_rank, pieces, first_sequence, offset) puts that
    many pieces of a length, from that rank on, into successive sequences at the same offset.
    """
    open_by_room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    rows, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank, room = counts[length], 0, capacity
        while left:
            while room >= length and not open_by_room[room]:
                room -= 1
            if room >= length:
                first, alike = open_by_room[room].pop()
                used = min(left, alike)
                if used < alike:
                    open_by_room[room].append((first + used, alike - used))
                space = room
            else:
                first, used, space = sequences, left, capacity
                sequences += left
            rows.append((length, rank, used, first, capacity - space))
            open_by_room[space - length].append((first, used))
            rank, left = rank + used, left - used
    return rows


def cut_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's ids, with ``end_id`` after them, cut after each ``capacity`` ids.

    ``task`` and ``place`` number the pieces of equal length: ``place`` counts those that the same task cut before.
    """
    content = read_tokenizer(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = encoder(content), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], np.uint32)
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text")), strict=True):
                ids = np.concatenate([ids, end]).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc, start, len(piece), zlib.crc32(piece), len(ids), task, int(seen[len(piece)])))
                    seen[len(piece)] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=list(PIECE_COLUMNS))

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, ", ".join(f"{c} long" for c in PIECE_COLUMNS))


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """One row for each piece of a document: ``doc_id``, ``start`` and ``length`` in the document's ids,
    ``ids_crc32`` of them as 32-bit little-endian integers, ``doc_tokens``, and where the piece lies:
    ``sequence_id`` and ``offset``.

    Each id, ``end_id`` after each document included, lies in exactly one piece, and the pieces of a sequence
    follow each other without a gap. A null text is an empty one: its piece is ``end_id`` alone. Repeated rows are packed each;
    a null ``doc_id`` stays null.
    """
    spark = documents.sparkSession
    pieces = stored(cut_pieces(documents, tokenizer, end_id, capacity), "pieces")
    by_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    # The plan holds a few rows for each length up to the capacity, however many documents there are.
    columns = "length long, first_rank long, alike long, first_sequence long, offset long"
    plan = spark.createDataFrame(fill_sequences(counts, capacity), columns)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.withColumn("base", F.coalesce(F.sum("pieces").over(before), F.lit(0))).drop("pieces")
    ranked = pieces.join(ranks, ["length", "task"]).withColumn("rank", F.col("base") + F.col("place"))
    nth = F.col("rank") - F.col("first_rank")
    fits = (F.col("p.length") == F.col("s.length")) & (nth >= 0) & (nth < F.col("alike"))
    placed = ranked.alias("p").join(F.broadcast(plan).alias("s"), fits)
    return placed.select(
        "doc_id", "start", "p.length", "ids_crc32", "doc_tokens", (F.col("first_sequence") + nth).alias("sequence_id"), "offset"
    )
