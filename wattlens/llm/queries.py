"""The operators applied to the tables of a folder, with production parameters.

Each function takes a session and the folder that holds the tables. Tokenizer files lie in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.alignment import align_tokens
from wattlens.llm.contamination import find_benchmark_leaks
from wattlens.llm.language import identify_languages, learn_languages
from wattlens.llm.packing import pack_documents
from wattlens.llm.quality import learn_quality, score_quality
from wattlens.llm.repeats import remove_repeats
from wattlens.llm.rules import BASE, STANDARD, fails, rule_ledger
from wattlens.llm.simhash import near_duplicates
from wattlens.llm.token_counts import count_tokens
from wattlens.llm.token_files import read_token_files, write_token_files
from wattlens.llm.toxicity import learn_toxicity, score_toxicity
from wattlens.session import job_folder
from wattlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Which of several equal parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files in a new folder and describes each document as read back from them."""
    folder = job_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, folder)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, marking those that exceed a context of 512."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the first document of its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words lost to repeated passages of 20 words and more, and the SHA-256 of the words kept."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), window=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is held out from learning."""
    documents, held_out = read_table(spark, data_dir, "documents"), fold(4) == 2
    model = learn_quality(documents, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    documents, held_out = read_table(spark, data_dir, "documents"), fold(5) == 0
    found = identify_languages(documents, learn_languages(documents.filter(~held_out)), min_margin=0.001)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or with other numbers, names or units."""
    return find_benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from learning."""
    documents, held_out = read_table(spark, data_dir, "documents"), fold(4) == 2
    chain = learn_toxicity(documents, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = score_toxicity(documents, chain)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, "categories")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer overlap in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_tokens(read_table(spark, data_dir, "documents"), *files, digest=True).withColumnRenamed("groups", "groups_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failure bits of every document, and whether the standard policy keeps it."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents"))
    measured = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select("doc_id", *measured, fails("failed", BASE).alias("base_failed"), (~fails("failed", STANDARD)).alias("kept"), "failed")
