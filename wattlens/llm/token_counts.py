"""Token counts of whole texts, without keeping any ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.encoding import encoder, read_tokenizer
from wattlens.llm.texts import slices


def count_tokens(documents: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_bytes`` of its text in UTF-8, ``n_tokens`` and whether these are
    ``over_limit``.

    ``tokenizer`` is the path of a file of the tokenizers library; no special tokens are added. Texts are encoded
    in batches of about equal bytes, long ones in parts cut where no token can cross. A null text is an empty
    one; a null ``doc_id`` stays null; repeated rows are counted each.
    """
    content = read_tokenizer(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(content)
        for batch in slices(batches):
            texts = batch.column("text")
            counts = words.count(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counts), pa.array(np.greater(counts, limit))],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
