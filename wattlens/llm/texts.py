"""Shared steps of the text operators: slices of bounded size, words as numbers, stored tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.session import job_folder

_WORD = re.compile(r"[ \t-\r]*[^ \t-\r]+")
SLICE_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to a fresh folder that all executors share and reads it back.

    What several later steps read is thereby computed once, and a lost executor costs only
    the reading of its part.
    """
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about ``limit`` bytes of ``text``; a longer text is a slice alone.

    A null text becomes an empty one.
    """
    for batch in batches:
        at = batch.schema.get_field_index("text")
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            part = batch.slice(start, stop - start)
            yield part.set_column(at, "text", pc.fill_null(part.column(at), ""))
            start = stop
        # Workers live on between tasks; what one batch needed goes back to the system.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, one after another, and where each text's words end.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed
    and carriage return.
    """
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    ends = lists.offsets.to_numpy()[1:].astype(np.int64) - lists.offsets[0].as_py()
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        ends = np.concatenate([[0], np.cumsum(full, dtype=np.int64)])[ends]
        words = words.filter(pa.array(full))
    return words, ends


def keep_words(text: str, keep: np.ndarray) -> str:
    """A text without some of its words, and without the white space before those."""
    return "".join(compress(_WORD.findall(text), keep.tolist())).lstrip(" \t\n\v\f\r")


def word_values(words: pa.Array, value=xxhash.xxh3_64_intdigest, dtype=np.uint64) -> np.ndarray:
    """``value`` of every word, computed once for each distinct word. The default is a 64-bit hash."""
    coded = words.dictionary_encode()
    of_word = np.fromiter(map(value, coded.dictionary.to_pylist()), dtype, len(coded.dictionary))
    return of_word[coded.indices.to_numpy()] if len(words) else of_word


def owners(ends: np.ndarray) -> np.ndarray:
    """For elements grouped one text after another: the number of the text that each belongs to."""
    return np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))


def squeeze(values: np.ndarray) -> bytes:
    """Integers as compressed differences; short where neighbours are close."""
    steps = np.diff(values.astype("<i8"), prepend=np.int64(0))
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    """The integers that :func:`squeeze` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i8").ravel())


def text_groups(documents: DataFrame, group_bytes: int = 32 << 20) -> int:
    """Into how many groups documents are dealt so that each has about ``group_bytes`` of text: a power of two, 256 at
    least."""
    total = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return 1 << max(8, (total // group_bytes).bit_length())
