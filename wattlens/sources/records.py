"""Records of text files whose quoted fields may hold line breaks, found while reading.

A line ends a record if an even number of quotes stands up to there. Each task reads its part of a file in order and
carries that along, so no text is sorted or sent around. Only files that several tasks share need a look ahead: their
parts first report whether they hold an odd number of quotes, and the pieces of records at their borders.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattlens.session import materialize

_FILE, _NUMBERS = [("file", pa.string())], ["part", "at", "size", "n_bytes", "odd", "n_outside", "n_inside"]
_PART = pa.schema([*_FILE, *((c, pa.int64()) for c in _NUMBERS), *((c, pa.string()) for c in ("head", "begun", "tail"))])
_RECORD = pa.schema([*_FILE, ("at", pa.int64()), ("number", pa.int64()), ("record", pa.string()), ("open", pa.bool_())])
# Bytes of a file that its lines don't account for, with a line feed each, if it ends with one: none or a byte-order mark.
_LINE_FEED_LEFT = (0, 3)


PART_BYTES = "spark.sql.files.maxPartitionBytes"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file of a folder, those of one part of a file in order.

    Files are always divided at multiples of :data:`PART_BYTES`. Left alone, Spark also goes by the cores and files at hand,
    and what is known about a part would no longer fit when the lines are read again. A session of its own holds the settings
    for that.

    Spark leaves out files whose names start with a dot or an underscore. They are read under other names, which a mount
    table made for this one read gives them.
    """
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/[._]*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    names = {s.getPath().toString(): s.getPath().getName() for s in found if s.isFile() and s.getLen()}
    # Spark takes these for partitions and summaries and reads them.
    hidden = [p for p, n in names.items() if n[0] == "." or "=" not in n and not n.startswith(("_metadata", "_common_metadata"))]

    reader, view = spark.newSession(), f"lines_{uuid.uuid4().hex}"
    for setting in (PART_BYTES, "spark.sql.files.openCostInBytes"):
        reader.conf.set(setting, spark.conf.get(PART_BYTES))

    def read(paths: str | list[str], **options: str) -> DataFrame:
        return reader.read.options(lineSep="\n", **options).text(paths).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("part"),
            F.unix_seconds("_metadata.file_modification_time").alias("at"),
            F.col("_metadata.file_size").alias("size"),
            F.col("value").alias("line"),
        )

    lines = read(folder)
    if hidden:
        mount = f"hidden-{uuid.uuid4().hex}"
        links = {f"fs.viewfs.mounttable.{mount}.link./{i}": p for i, p in enumerate(hidden)}
        more = read([f"viewfs://{mount}/{i}" for i in range(len(hidden))], **links)
        number = F.substring_index("file", "/", -1).cast("int")
        lines = lines.unionByName(more.withColumn("file", F.get(F.array(*map(F.lit, hidden)), number)))
    # Through a view the lines belong to the caller's session.
    lines.createGlobalTempView(view)
    lines = spark.table(f"global_temp.{view}")
    spark.catalog.dropGlobalTempView(view)
    return lines


class RecordCutter:
    """Cuts lines that arrive in order into records; ``inside`` tells whether a quoted field is open before the next one."""

    def __init__(self, inside: bool = False):
        self.inside, self.begun = int(inside), []

    def rest(self) -> str | None:
        """What stands behind the last record that ended."""
        return "\n".join(self.begun) if self.begun else None

    def feed(self, lines: pa.Array) -> pa.Array:
        """The records that end in these lines."""
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        state = (self.inside + np.cumsum(quotes)) % 2
        ends = np.flatnonzero(state == 0) + 1
        self.inside = int(state[-1])
        rest = lines.slice(int(ends[-1]) if len(ends) else 0)
        offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
        if len(records) and self.begun:
            first = pa.array(["\n".join([*self.begun, records[0].as_py()])], pa.string())
            records, self.begun = pa.concat_arrays([first, records.slice(1)]), []
        if len(rest):
            self.begun.append("\n".join(rest.to_pylist()))
        return records


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Array]]:
    """Lines that follow each other in one part of a file, after the values of the other columns, which they share."""
    for batch in batches:
        *columns, lines = batch.columns
        file, part = columns[0], columns[1]
        changed = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(part[1:], part[:-1])).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(changed) + 1).tolist(), len(batch)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b > a:
                yield tuple(c[a].as_py() for c in columns), lines.slice(a, b - a)


def _n_bytes(lines: pa.Array) -> int:
    return pc.sum(pc.binary_length(lines)).as_py() + len(lines)


def _describe_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each part of a shared file holds if it starts outside (0) or inside (1) quotes: the number of records that
    end in it, and what belongs to records that reach over its borders."""
    for (file, part, at, size), group in groupby(_stretches(batches), itemgetter(0)):
        outside, inside, n_bytes, n_outside, n_inside, head = RecordCutter(), RecordCutter(True), 0, 0, 0, None
        for _, lines in group:
            n_bytes += _n_bytes(lines)
            n_outside += len(outside.feed(lines))
            ended = inside.feed(lines)
            head = ended[0].as_py() if len(ended) and not n_inside else head
            n_inside += len(ended)
        head, tail = (head, inside.rest()) if n_inside else (inside.rest(), None)
        row = (file, part, at, size, n_bytes, outside.inside, n_outside, n_inside, head, outside.rest(), tail)
        yield pa.RecordBatch.from_pylist([dict(zip(_PART.names, row, strict=True))], _PART)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records that lie in one part; of files with one part also the last if it stays open."""
    for (file, part, at, size, inside, base), group in groupby(_stretches(batches), itemgetter(0)):
        if part and base is None:
            raise RuntimeError(f"{file} changed while it was read")
        cutter, n_bytes, number = RecordCutter(bool(inside)), 0, base or 0
        for _, lines in group:
            n_bytes += _n_bytes(lines)
            records = cutter.feed(lines)
            numbers = np.arange(number + 1, number + len(records) + 1)
            number += len(records)
            if inside and len(records):  # the end of a record from the part before
                records, numbers, inside = records.slice(1), numbers[1:], 0
            yield _records(file, at, numbers, records, False)
        if base is None and cutter.begun:
            text = cutter.rest() + ("\n" if size - n_bytes in _LINE_FEED_LEFT else "") + '"'
            yield _records(file, at, np.array([number + 1]), pa.array([text]), True)


def _records(file: str, at: int, numbers: np.ndarray, records: pa.Array, is_open: bool) -> pa.RecordBatch:
    n = len(records)
    return pa.RecordBatch.from_arrays([pa.repeat(file, n), pa.repeat(at, n), pa.array(numbers), records, pa.repeat(is_open, n)], _RECORD.names)


def _placed_parts(parts: DataFrame) -> DataFrame:
    """What :func:`_describe_parts` finds, with whether each part starts ``inside`` quotes, the number of records that end
    before it (``base``), and what the whole file has."""
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("inside", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    parts = parts.withColumn("n", F.when(F.col("inside") == 1, F.col("n_inside")).otherwise(F.col("n_outside")))
    whole = Window.partitionBy("file")
    return parts.select(
        "*",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"),
        F.sum("n").over(whole).alias("total"),
        (F.col("size") - F.sum("n_bytes").over(whole)).isin(*_LINE_FEED_LEFT).alias("line_feed"),
    )


def _joined_pieces(parts: DataFrame) -> DataFrame:
    """The records that reach over borders between parts."""
    is_inside = F.col("inside") == 1
    head = F.struct(F.when(is_inside, F.col("head")).alias("text"), (F.col("base") + 1).alias("number"))
    tail = F.struct(F.when(is_inside, F.col("tail")).otherwise(F.col("begun")).alias("text"), (F.col("base") + F.col("n") + 1).alias("number"))
    pieces = parts.select("file", "at", "part", "total", "line_feed", F.posexplode(F.array(head, tail)).alias("place", "piece"))
    pieces = pieces.filter("piece.text IS NOT NULL")
    texts = F.array_sort(F.collect_list(F.struct("part", "place", "piece.text")))
    joined = pieces.groupBy("file", "at", F.col("piece.number").alias("number")).agg(
        F.array_join(F.transform(texts, lambda t: t["text"]), "\n").alias("record"),
        F.first("line_feed").alias("line_feed"),
        (F.col("number") > F.max("total")).alias("open"),
    )
    closing = F.when(F.col("open") & F.col("line_feed"), '\n"').when(F.col("open"), '"').otherwise("")
    return joined.select("file", "at", "number", F.concat("record", closing).alias("record"), "open")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of each file of a folder, whatever the file's name.

    Columns: ``file_name``, ``delivered_at`` (the file's modification time in whole seconds), ``number`` (from 1
    in each file), ``record`` (its text without the line feed at its end) and ``open``: whether the file ended inside
    a quoted field. That field then holds all text up to there, and a closing quote is added.
    """
    lines = _lines(spark, folder)
    # Divided files are looked up by their size, without reading others.
    undivided = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(PART_BYTES))
    shared = materialize(lines.filter(F.col("size") > undivided).mapInArrow(_describe_parts, from_arrow_schema(_PART)))
    columns = ["file", "part", "at", "size", "inside", "base", "line"]
    if shared.isEmpty():
        placed = lines.withColumns({"inside": F.lit(0), "base": F.lit(None).cast("long")}).select(*columns)
        records = placed.mapInArrow(_cut, from_arrow_schema(_RECORD))
    else:
        parts = _placed_parts(shared)
        # One short row for each part of a large file: fewer than Spark's driver keeps to plan the reading.
        known = F.broadcast(parts.select("file", "part", F.col("inside").cast("int"), "base"))
        placed = lines.join(known, ["file", "part"], "left").select(*columns)
        records = placed.mapInArrow(_cut, from_arrow_schema(_RECORD)).unionByName(_joined_pieces(parts))
    name = F.url_decode(F.replace(F.element_at(F.split("file", "/"), -1), F.lit("+"), F.lit("%2B"))).alias("file_name")
    return records.select(name, F.timestamp_seconds("at").alias("delivered_at"), "number", "record", "open")
