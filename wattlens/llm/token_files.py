"""Token ids of a corpus as flat binary files for training loaders.

A folder holds, for each part, ``NAME.ids`` (all ids of its documents, unsigned 16-bit integers, or 32-bit
ones if an id needs them, little-endian), ``NAME.offsets`` (a signed 64-bit count of ids before each document
of the part, and their total) and ``NAME.documents`` (the document ids, signed 64-bit). The Parquet table
``parts`` lists the parts in document order with ``base``, the number of ids in all parts before. A part's
files count only if ``parts`` names them: what a failed or repeated task left is never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.llm.encoding import encoder, read_tokenizer
from wattlens.llm.texts import slices

PART_SCHEMA = "name string, width int, documents long, unnamed long, tokens long, first_doc long"


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encodes every text and writes the files to ``folder``, which must not exist yet.

    Documents lie in ascending ``doc_id`` order, ``end_id`` after the ids of each; equal ids lie next to each
    other in any order, and documents without an id come first. A null text is an empty one. ``folder`` must
    be visible to all executors.
    """
    content = read_tokenizer(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(content)
        width = 2 if max(words.library.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        files, root = _filesystem(folder)
        name, sizes, docs, unnamed, ids_file = f"part-{uuid.uuid4().hex}", [], [], 0, None
        for batch in slices(batches):
            if ids_file is None:
                files.create_dir(root, recursive=True)
                ids_file = files.open_output_stream(f"{root}/{name}.ids")
            column = batch.column("doc_id")
            unnamed += column.null_count
            docs.append(column.fill_null(0).to_numpy(zero_copy_only=False))
            end = np.array([end_id], np.uint32)
            texts = words.encode(batch.column("text"))
            sizes.append(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
            ids_file.write(np.concatenate([x for ids in texts for x in (ids, end)]).astype(f"<u{width}").tobytes())
        if ids_file is None:
            return
        ids_file.close()
        offsets, docs = np.concatenate([[0], *sizes]).cumsum(), np.concatenate(docs)
        for kind, values in (("offsets", offsets), ("documents", docs)):
            with files.open_output_stream(f"{root}/{name}.{kind}") as out:
                out.write(values.astype("<i8").tobytes())
        first = None if unnamed else int(docs[0])
        counts = {"documents": len(docs), "unnamed": unnamed, "tokens": int(offsets[-1]), "first_doc": first}
        schema = pa.schema([("name", pa.string()), ("width", pa.int32()), *((c, pa.int64()) for c in counts)])
        yield pa.RecordBatch.from_pylist([{"name": name, "width": width, **counts}], schema)

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, PART_SCHEMA).write.parquet(f"{folder}/written")
    # One row for each part, so a single task can add them up.
    parts = documents.sparkSession.read.schema(PART_SCHEMA).parquet(f"{folder}/written")
    order = Window.orderBy(F.col("first_doc").asc_nulls_first(), "name").rowsBetween(Window.unboundedPreceding, -1)
    parts.withColumn("base", F.coalesce(F.sum("tokens").over(order), F.lit(0))).write.parquet(f"{folder}/parts")


def _load(files: pafs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A whole file as an array; mapped into memory where the file system has local paths."""
    if isinstance(files, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if files.get_file_info(path).size else np.zeros(0, dtype)
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document of the files: where its ids start in the whole corpus, how many they are, and
    the CRC-32 of the ids as 32-bit little-endian integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids = _load(files, f"{root}/{part['name']}.ids", f"<u{part['width']}")
            offsets = _load(files, f"{root}/{part['name']}.offsets", "<i8")
            docs = _load(files, f"{root}/{part['name']}.documents", "<i8")
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            ids_of = pa.array(np.array(docs), mask=np.arange(len(docs)) < part["unnamed"])
            starts, sizes = pa.array(offsets[:-1] + part["base"]), pa.array(np.diff(offsets))
            yield pa.RecordBatch.from_arrays(
                [ids_of, starts, sizes, pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    parts = spark.read.schema(f"{PART_SCHEMA}, base long").parquet(f"{folder}/parts")
    spread = parts.repartition(spark.sparkContext.defaultParallelism * 4)
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
