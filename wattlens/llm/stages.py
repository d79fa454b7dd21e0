"""Steps that turn the table of documents into packed training sequences.

Each takes a session, the documents kept so far and the folder of the source tables. All but the last return
documents with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.llm.contamination import find_benchmark_leaks
from wattlens.llm.language import keep_identified, learn_languages
from wattlens.llm.packing import pack_documents
from wattlens.llm.queries import tokenizer_file
from wattlens.llm.repeats import remove_repeats
from wattlens.llm.simhash import near_duplicates
from wattlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language can't be told."""
    return keep_identified(docs, learn_languages(docs), min_margin=0.001)


def _keyed(docs: DataFrame) -> DataFrame:
    """``row`` with all columns, ``text``, and as ``doc_id`` a key that is never null and that only rows with the same
    id and text share. Keys are hashes of 64 bits."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: that with the smallest ``doc_id``, one without only if none has any."""
    keyed = _keyed(docs)
    groups = near_duplicates(keyed, shingle=4, distance=4).select("doc_id", "component_id")
    ranked = groups.join(keyed.select("doc_id", F.col("row.doc_id").alias("id")), "doc_id")
    first = ranked.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id")).alias("first"))
    rest = keyed.join(first.select("first.doc_id"), "doc_id", "left_semi")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return rest.select("row", place.alias("place")).filter("place = 1").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 20 words and more that stood earlier, and drops documents that had nothing else.

    ``n_chars``, if there is one, follows the texts that were cut; all other columns stay as they are.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest")
    cut = remove_repeats(docs.select("doc_id", "text", rest), window=20).filter("n_removed = 0 OR n_removed < n_words")
    columns = {c: F.col("text" if c == "text" else f"rest.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, n_chars).otherwise(columns["n_chars"])
    return cut.select(*(value.alias(name) for name, value in columns.items()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also in other numbers, names or units."""
    keyed = _keyed(docs)
    leaks = find_benchmark_leaks(keyed, read_table(spark, data_dir, "benchmark")).select("doc_id")
    return keyed.join(leaks, "doc_id", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=2048)
