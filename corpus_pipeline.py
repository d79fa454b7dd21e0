"""From raw documents to packed training sequences, in stages that can each be run and checked alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlens.llm import stages
from wattlens.llm.texts import stored
from wattlens.sources.tables import read_table

STAGES = [
    ("language identification", stages.keep_known_languages),
    ("near-duplicate removal", stages.drop_near_duplicates),
    ("repeated-passage removal", stages.drop_repeated_passages),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("sequence packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table of documents and returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
