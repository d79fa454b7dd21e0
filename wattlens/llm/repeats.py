"""Removes passages that already stood earlier in the corpus.

A rolling (Rabin-Karp) hash of every window of words is counted over the corpus. A window that an earlier one
equals marks its words, and overlapping windows thereby merge into the longest repeated passages.

Hashes travel in blocks, one for each slice of documents and part of the hash range. A slice sends each hash
once, with its first place, so a passage that fills a third of the corpus costs one entry for each slice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.texts import keep_words, owners, slices, split_words, squeeze, text_groups, unsqueeze, word_values

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = pa.schema([("part", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("starts", pa.binary())])


def window_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """The polynomial hash of each run of ``window`` values modulo 2^64, from hashes of runs half as long."""
    if len(values) < window:
        return np.zeros(0, np.uint64)
    run, size = values, 1  # hashes of all runs of a size that doubles
    out, done = None, 0
    while True:
        if window & size:
            if out is None:
                out, done = run, size
            else:
                n = len(values) - done - size + 1
                out, done = run[:n] * _power(done) + out[size : size + n], done + size
        if done == window:
            break
        run = run[: len(run) - size] * _power(size) + run[size:]
        size *= 2
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), n, 1 << 64))


def _group(doc_id: int, groups: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % groups


def _marks(docs: np.ndarray, starts: np.ndarray, groups: int) -> Iterator[dict]:
    """Repeated windows as blocks, one for each group of documents."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    ids, counts = np.unique(docs, return_counts=True)
    group = np.repeat(np.array([_group(d, groups) for d in ids.tolist()], np.int64), counts)
    order = np.argsort(group, kind="stable")
    for chosen in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(chosen):
            yield {"part": int(group[chosen[0]]), "docs": squeeze(docs[chosen]), "starts": squeeze(starts[chosen])}


def repeated_windows(documents: DataFrame, window: int, parts: int) -> DataFrame:
    """Blocks (``part``, ``docs``, ``starts``) of the windows that stand earlier too; ``part`` is one of ``parts`` groups of
    documents. The hashes are dealt into as many, a multiple of 256."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            words, ends = split_words(batch.column("text"))
            hashes = window_hashes(word_values(words), window)
            owner, begins = owners(ends), np.concatenate([[0], ends[:-1]])
            inside = np.flatnonzero(np.arange(len(hashes)) + window <= ends[owner[: len(hashes)]])
            hashes, owner = hashes[inside], owner[inside]
            docs, starts = batch.column("doc_id").to_numpy()[owner], inside - begins[owner]
            if ((docs[1:] == docs[:-1]) & (starts[1:] <= starts[:-1])).any():  # rows that share a doc_id
                order = np.lexsort((starts, docs))
                hashes, docs, starts = hashes[order], docs[order], starts[order]
            # Within the slice the first place stands for all; other places are repeats already. A repeated row has the
            # same places.
            _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
            head = first[number]
            again = (docs != docs[head]) | (starts != starts[head])
            if again.any():
                yield pa.RecordBatch.from_pylist(list(_marks(docs[again], starts[again], parts)), _BLOCK)
            first.sort()
            hashes, docs, starts = hashes[first], docs[first], starts[first]
            part = (hashes % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
            order = np.argsort(part, kind="stable")
            # The part stands for the lowest byte of its hashes.
            kept = np.ascontiguousarray((hashes[order] >> np.uint64(8)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7])
            edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1)) if len(order) else np.zeros(1, int)
            part, docs, starts = part[order], docs[order], starts[order]
            rows = [
                {"part": int(part[a]), "hashes": kept[a:b].tobytes(), "docs": squeeze(docs[a:b]), "starts": squeeze(starts[a:b])}
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)
            ]
            yield pa.RecordBatch.from_pylist(rows, _BLOCK)

    def find_later(table: pa.Table) -> pa.Table:
        blocks = table.to_pylist()
        passed = [b for b in blocks if b["hashes"] is None]
        counted = [b for b in blocks if b["hashes"] is not None]
        out = [{k: b[k] for k in ("part", "docs", "starts")} for b in passed]
        if counted:
            sevens = np.frombuffer(b"".join(b["hashes"] for b in counted), np.uint8).reshape(-1, 7)
            hashes = np.zeros((len(sevens), 8), np.uint8)
            hashes[:, :7] = sevens
            hashes = hashes.view("<u8").ravel()
            order = np.argsort(hashes)
            equal = hashes[order[1:]] == hashes[order[:-1]]
            several = order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])]
            docs = np.concatenate([unsqueeze(b["docs"]) for b in counted])[several]
            starts = np.concatenate([unsqueeze(b["starts"]) for b in counted])[several]
            hashes = hashes[several]
            order = np.lexsort((starts, docs, hashes))
            hashes, docs, starts = hashes[order], docs[order], starts[order]
            heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
            head = np.repeat(heads, np.diff(heads, append=len(hashes)))
            later = (docs != docs[head]) | (starts != starts[head])
            out += _marks(docs[later], starts[later], parts)
        return pa.Table.from_pylist(out, pa.schema([f for f in _BLOCK if f.name != "hashes"]))

    rows = documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    blocks = rows.mapInArrow(send, "part int, hashes binary, docs binary, starts binary")
    return blocks.groupBy("part").applyInArrow(find_later, "part int, docs binary, starts binary")


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """All documents with repeated passages cut out of ``text``; further columns stay as they are.

    A word goes if a run of ``window`` words that covers it also starts earlier: in a document with a smaller
    ``doc_id`` or before in the same one. Runs are judged on the texts as given. ``n_words`` and ``n_removed`` count
    words before and cut. White space between kept words stays; a text that loses nothing is returned unchanged, a
    null text as null. Documents without ``doc_id`` neither lose words nor make others lose theirs. Rows that share a
    ``doc_id`` count as one document: equal ones get equal results.

    Windows are compared by 64 bits of hash, so among n of them about n^2 / 2^65 pairs match by chance.
    """
    groups = text_groups(documents)
    carried = [c for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    rows = documents.select(
        F.struct(*carried).alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        (F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")) % groups).cast("int").alias("part"),
    )

    def cut(docs: pa.Table, marks: pa.Table) -> pa.Table:
        texts = docs.column("text").combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else texts.chunk(0)
        marked = marks.to_pylist()
        ids = np.concatenate([np.zeros(0, np.int64), *(unsqueeze(m["docs"]) for m in marked)])
        starts = np.concatenate([np.zeros(0, np.int64), *(unsqueeze(m["starts"]) for m in marked)])
        order = np.argsort(ids, kind="stable")
        ids, starts = ids[order], starts[order]
        _, ends = split_words(pc.fill_null(texts, ""))
        n_words = np.diff(ends, prepend=0)
        own = docs.column("doc_id").to_numpy()
        n_removed, changed = np.zeros(len(own), np.int64), {}
        lows, highs = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
        for i in np.flatnonzero(highs > lows).tolist():
            if not n_words[i]:
                continue
            begins = starts[lows[i] : highs[i]]
            begins = begins[begins < n_words[i]]
            cover = np.zeros(n_words[i] + 1, np.int64)
            np.add.at(cover, begins, 1)
            np.add.at(cover, np.minimum(begins + window, n_words[i]), -1)
            keep = np.cumsum(cover[:-1]) == 0
            n_removed[i] = len(keep) - keep.sum()
            if n_removed[i]:
                changed[i] = keep_words(texts[i].as_py(), keep)
        if changed:
            mask = np.zeros(len(own), bool)
            mask[list(changed)] = True
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(list(changed.values()), texts.type))
        return pa.table({"row": docs.column("row"), "text": texts, "n_words": n_words, "n_removed": n_removed})

    schema = rows.select("row", "text").schema.add("n_words", "long").add("n_removed", "long")
    marks = repeated_windows(documents, window, groups)
    done = rows.filter("doc_id IS NOT NULL").groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(cut, schema)
    # Nothing is cut from rows without doc_id, so they stay where they are and only their words are counted.
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    whole = rows.filter("doc_id IS NULL").select("row", "text", n_words.alias("n_words"), F.lit(0).cast("long").alias("n_removed"))
    done = done.unionByName(whole)
    kept = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns if c not in ("n_words", "n_removed")]
    return done.select(*kept, "n_words", "n_removed")
