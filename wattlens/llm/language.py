"""Tells a text's language by which language's words compress it best.

For each language, its most widespread words form a raw-content dictionary for zstandard, the most frequent last,
where references to them are cheapest. A text is compressed once with each dictionary, in short blocks so that
the dictionary counts more than the text's own repetitions; the smallest total names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.llm.texts import slices

UNKNOWN = "und"
BLOCK = 2048
DICTIONARY_BYTES = 4096
# zstandard leaves a few words alone uncompressed. So each block stands several times after words of the dictionary, which
# cost every language a single reference, and its matches show at any length.
REPEATS = 3
_LEAD = 300
_CERTAINTY = 50.0  # a runner-up 2 % larger weighs 1/e of the best


class Language(NamedTuple):
    """A language's dictionary and its share of the documents learnt from, which decides between equals."""

    dictionary: bytes
    share: float


def learn_languages(documents: DataFrame, texts_per_language: int = 1000) -> dict[str, Language]:
    """A dictionary for each ``lang`` value, from about ``texts_per_language`` whole texts of each, chosen by a hash of
    ``doc_id``. Rows without a language, text or ``doc_id`` teach nothing."""
    known = documents.select("doc_id", "lang", "text").filter("doc_id IS NOT NULL AND lang IS NOT NULL")
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    sizes = {r["lang"]: r["n"] for r in counts.collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("n") < F.lit(texts_per_language << 20)
    chosen = known.join(F.broadcast(counts), "lang").filter(draw)
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    spread = chosen.select("lang", words).filter("word != ''").groupBy("lang", "word").agg(F.count("*").alias("texts"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("texts"), "word"))
    # A dictionary holds no more words than half its bytes.
    top = spread.withColumn("place", place).filter(F.col("place") <= DICTIONARY_BYTES // 2).orderBy("lang", "place").collect()
    dictionaries: dict[str, bytes] = {}
    for row in top:
        longer = f" {row['word']}".encode() + dictionaries.get(row["lang"], b" ")
        if len(longer) <= DICTIONARY_BYTES:
            dictionaries[row["lang"]] = longer
    return {name: Language(words, sizes[name] / sum(sizes.values())) for name, words in dictionaries.items()}


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3, strategy=zstandard.STRATEGY_BTOPT, min_match=3, window_log=16, write_content_size=False
    )
    return zstandard.ZstdCompressor(dict_data=raw, compression_params=parameters)


class _Identifier:
    """The compressors of all languages, made once for each task."""

    def __init__(self, languages: dict[str, Language], min_margin: float):
        self.names, self.min_margin = sorted(languages), min_margin
        self.compressors = [_compressor(languages[n].dictionary) for n in self.names]
        self.leads = [languages[n].dictionary[-_LEAD:] for n in self.names]
        self.rarity = np.array([-np.log2(languages[n].share) / 8 for n in self.names])

    def __call__(self, texts: pa.Array) -> list[tuple[str, float, bool]]:
        """The language, score and rejection of each text."""
        lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False) & bool(self.names)
        pairs = zip(texts.to_numpy(zero_copy_only=False).tolist(), lettered.tolist(), strict=True)
        return [self._of(text.lower().encode()) if usable else (UNKNOWN, 0.0, True) for text, usable in pairs]

    def _of(self, data: bytes) -> tuple[str, float, bool]:
        blocks = [(data[i : i + BLOCK] + b" ") * REPEATS for i in range(0, len(data), BLOCK)]
        languages = zip(self.compressors, self.leads, strict=True)
        sizes = self.rarity + [sum(len(c.compress(lead + b)) for b in blocks) for c, lead in languages]
        over = sizes / sizes.min() - 1
        narrow = len(over) > 1 and float(np.partition(over, 1)[1]) < self.min_margin
        return self.names[int(np.argmin(sizes))], 1 / float(np.exp(-_CERTAINTY * over).sum()), narrow


def identify_languages(documents: DataFrame, languages: dict[str, Language], min_margin: float) -> DataFrame:
    """One row for each document: ``doc_id``, the likeliest ``language``, its ``score`` (0 to 1) and whether it is
    ``rejected``.

    A text is rejected if the second-best language needs less than ``min_margin`` more bytes, as a share. Null texts
    and texts without a letter are rejected as ``und`` with score 0, as all are if no language was learnt.
    Of equally short results the more common language wins.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _Identifier(languages, min_margin)
        for batch in slices(batches):
            named, scores, rejected = zip(*find(batch.column("text")), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(named, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=["doc_id", "language", "score", "rejected"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(identify, "doc_id long, language string, score double, rejected boolean")


def keep_identified(documents: DataFrame, languages: dict[str, Language], min_margin: float) -> DataFrame:
    """The documents that :func:`identify_languages` doesn't reject, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _Identifier(languages, min_margin)
        for batch in slices(batches):
            yield batch.filter(pa.array([not rejected for _, _, rejected in find(batch.column("text"))], pa.bool_()))

    # Spark can't hand columns with a dot in their name to Python.
    plain = documents.toDF(*(c if c == "text" else f"column_{i}" for i, c in enumerate(documents.columns)))
    return plain.mapInArrow(keep, plain.schema).toDF(*documents.columns)
