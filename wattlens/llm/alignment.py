"""Aligns the tokens of two tokenizers and counts over the corpus which ids go together.

Both tokenizers end a token before a single space and around a single line feed, so texts are aligned word by word, and
each distinct word once. Counting is external: every slice of documents writes its pairs of ids, sorted, as compressed
runs, dealt out by the right-hand id. Runs are merged a bounded number at a time until one total is left. Sorted by
the right-hand id, the totals show the highest count of each while they stream back to the documents.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wattlens.llm.encoding import BARE, BORDER, BREAK, WordEncoder, read_tokenizer
from wattlens.llm.texts import owners, slices, squeeze, stored, unsqueeze

PARTS = 16  # into which the right-hand ids are dealt
FAN_IN = 64  # runs that are merged at once
RUN_PAIRS = 1 << 16  # pairs in a compressed piece of a run
ID_BITS = 32
_SPACE = "▁"
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_RUN = "part int, run long, piece int, pairs binary, totals binary"


class Aligner:
    """How the tokens of a byte-level tokenizer and of a sentencepiece model overlap in texts.

    Words are remembered up to ``capacity``; then the memory starts afresh.
    """

    def __init__(self, left: str, right: bytes, capacity: int = 300_000):
        self.left, self.right, self.capacity = WordEncoder(left, capacity=1), SentencePieceProcessor(model_proto=right), capacity
        if not self.left.spaced:
            raise ValueError("the left tokenizer must be byte-level and keep white space")
        self.left.library.encode_special_tokens = True
        self.left_sizes = [len(self.left.library.id_to_token(i) or "") for i in range(self.left.library.get_vocab_size())]
        self.right_bytes = [self._bytes(i) for i in range(self.right.vocab_size())]
        pieces = (self.right.id_to_piece(i) for i in range(self.right.vocab_size()))
        # No piece may reach over a border between words.
        self.by_word = not any(re.search(f"[^{_SPACE}]{_SPACE}|\n", p) for p in pieces)
        self.known: dict[str, tuple] = {}

    def _bytes(self, piece: int) -> bytes:
        text = self.right.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self.right.is_byte(piece) else text.replace(_SPACE, " ").encode()

    def _overlap(self, unit: str, right: list[int]) -> tuple[list[int], str, int, int, int]:
        """Linked ids, groups as text, and numbers of left tokens, right tokens and groups. No links: the tokens don't
        spell the same bytes."""
        text = unit[1:] if unit[:1] == BARE else f" {unit}"
        if b"".join([self.right_bytes[b] for b in right]) != text.encode():
            return [], "", 0, 0, 0
        left = self.left.unit(unit)
        left_sizes, right_bytes = self.left_sizes, self.right_bytes
        pairs, groups, i, j, first_i, first_j = [], [], 0, 0, 0, 0
        ahead = left_sizes[left[0]] - len(right_bytes[right[0]])  # bytes by which the left token ends later
        while True:
            pairs.append(right[j] << ID_BITS | left[i])
            if ahead == 0:
                groups.append(f"{','.join(map(str, left[first_i : i + 1]))}|{','.join(map(str, right[first_j : j + 1]))}")
                i, j = i + 1, j + 1
                if i == len(left):
                    return pairs, ";".join(groups), len(left), len(right), len(groups)
                first_i, first_j = i, j
                ahead = left_sizes[left[i]] - len(right_bytes[right[j]])
            elif ahead < 0:
                i += 1
                ahead += left_sizes[left[i]]
            else:
                j += 1
                ahead -= len(right_bytes[right[j]])

    def overlaps(self, units: list[str]) -> list[tuple]:
        """What :meth:`_overlap` gives for each unit."""
        fresh = [u for u in units if u not in self.known]
        if len(self.known) + len(fresh) > self.capacity:
            self.known, fresh = {}, units
        bare = [u[:1] == BARE for u in fresh]
        # Behind a line feed a text starts without the space that the model adds; two tokens stand for the line feed.
        encoded = self.right.encode([f"\n{u[1:]}" if b else u for u, b in zip(fresh, bare, strict=True)], num_threads=1)
        for unit, is_bare, right in zip(fresh, bare, encoded, strict=True):
            self.known[unit] = self._overlap(unit, right[2:] if is_bare else right)
        return [self.known[u] for u in units]

    def units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts' words, one text after another, and where each text's words end.

        A word has a space before it unless it starts with :data:`BARE`. Texts with other white space than single
        spaces and line feeds are cut only at single spaces between words.
        """
        marked = pc.replace_substring(texts, "\n", f" {BREAK} {BARE}")
        lists = pc.split_pattern(marked, " ")
        words = lists.flatten().dictionary_encode()
        ends = lists.offsets.to_numpy()[1:].astype(np.int64)
        bare = [w.removeprefix(BARE) for w in words.dictionary.to_pylist()]
        unclear = np.array([b != "\n" and (b.strip() != b or not b) for b in bare], bool)[words.indices.to_numpy()]
        unclear = np.diff(np.concatenate([[0], np.cumsum(unclear)])[ends], prepend=0) > 0
        unclear |= pc.match_substring(texts, BARE).to_numpy(zero_copy_only=False)
        unclear &= pc.binary_length(texts).to_numpy() > 0  # the only word of an empty text has no tokens
        if self.by_word and not unclear.any():
            return words, ends
        lists = lists.to_pylist()
        for i in np.flatnonzero(unclear | (not self.by_word)).tolist():
            text = texts[i].as_py()
            units = BORDER.split(f" {text}") if self.by_word else [f" {text}"]
            lists[i] = [BARE + u for u in units] if text else []
        return pa.array([u for units in lists for u in units], pa.string()).dictionary_encode(), np.cumsum([len(x) for x in lists])


@lru_cache(maxsize=1)
def _aligner(left: str, right: bytes) -> Aligner:
    """The aligner of this worker process; successive tasks share what it remembers."""
    return Aligner(left, right)


def _heads(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _align_slice(aligner: Aligner, texts: pa.Array, digest: bool) -> tuple[dict[str, list], np.ndarray, np.ndarray, np.ndarray]:
    """Columns for the texts; and for each pair of ids in a text the pair, the text's place and the number of links."""
    coded, ends = aligner.units(texts)
    codes, found = coded.indices.to_numpy(), aligner.overlaps(coded.dictionary.to_pylist())
    begins, owner = np.concatenate([[0], ends[:-1]]).astype(np.int64), owners(ends)
    sizes = np.array([len(f[0]) for f in found], np.int64)
    fits = np.ones(len(ends), bool)
    fits[owner[sizes[codes] == 0]] = False
    columns = {}
    for name, values in zip(_COUNTS, [*(np.array([f[k] for f in found], np.int64) for k in (2, 3, 4)), sizes], strict=True):
        total = np.concatenate([[0], np.cumsum(values[codes])])
        columns[name] = np.where(fits, total[ends] - total[begins], 0)
    spelled = np.array([f[1] for f in found], object)[codes].tolist()
    groups = [";".join(spelled[a:b]) if fit else "" for a, b, fit in zip(begins.tolist(), ends.tolist(), fits.tolist(), strict=True)]
    columns["groups"] = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups] if digest else groups
    # Words are counted in each text before they are taken apart into pairs.
    inside = fits[owner]
    words, times = np.unique(owner[inside] * max(len(found), 1) + codes[inside], return_counts=True)
    place, word = np.divmod(words, max(len(found), 1))
    flat = np.fromiter((p for f in found for p in f[0]), np.int64, int(sizes.sum()))
    many, first = sizes[word], np.cumsum(sizes) - sizes
    pairs = flat[np.repeat(first[word] - (np.cumsum(many) - many), many) + np.arange(many.sum())]
    place, times = np.repeat(place, many), np.repeat(times, many)
    order = np.lexsort((place, pairs))
    pairs, place, times = pairs[order], place[order], times[order]
    heads = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (place[1:] != place[:-1])])) if len(pairs) else order
    return columns, pairs[heads], place[heads], np.add.reduceat(times, heads) if len(heads) else times


def _runs(pairs: np.ndarray, place: np.ndarray, times: np.ndarray) -> Iterator[dict]:
    """A slice's pairs as one compressed run for each part of the right-hand ids."""
    part = (pairs >> ID_BITS) % PARTS
    for number in np.unique(part).tolist():
        own = part == number
        heads = _heads(pairs[own])
        yield {
            "part": number,
            "pairs": squeeze(pairs[own][heads]),
            "totals": squeeze(np.add.reduceat(times[own], heads)),
            "spread": squeeze(np.diff(heads, append=own.sum())),
            "places": squeeze(place[own]),
            "times": squeeze(times[own]),
        }


def _merge(table: pa.Table) -> pa.Table:
    """Adds up the counts of several sorted runs; each is unpacked piece by piece."""
    rows = sorted(table.to_pylist(), key=itemgetter("run", "piece"))

    def stream(pieces: list[dict]) -> Iterator[tuple[int, int]]:
        for p in pieces:
            yield from zip(unsqueeze(p["pairs"]).tolist(), unsqueeze(p["totals"]).tolist(), strict=True)

    merged = heapq.merge(*(stream(list(pieces)) for _, pieces in groupby(rows, itemgetter("run"))))
    pairs, totals, out = [], [], []

    def close() -> None:
        out.append({k: rows[0][k] for k in ("part", "run")} | {"piece": len(out), "pairs": squeeze(np.array(pairs)), "totals": squeeze(np.array(totals))})
        pairs.clear()
        totals.clear()

    for pair, n in merged:
        if pairs and pairs[-1] == pair:
            totals[-1] += n
            continue
        if len(pairs) == RUN_PAIRS:
            close()
        pairs.append(pair)
        totals.append(n)
    close()
    schema = pa.schema([("part", pa.int32()), ("run", pa.int64()), ("piece", pa.int32()), ("pairs", pa.binary()), ("totals", pa.binary())])
    return pa.Table.from_pylist(out, schema)


def _totals(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a part in order, their counts, and whether each is the highest of its right-hand id."""
    pieces = sorted(table.to_pylist(), key=itemgetter("piece"))
    pairs, totals = (np.concatenate([unsqueeze(p[c]) for p in pieces]) for c in ("pairs", "totals"))
    heads = _heads(pairs >> ID_BITS)
    return pairs, totals, totals == np.repeat(np.maximum.reduceat(totals, heads), np.diff(heads, append=len(pairs)))


def _hand_back(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """What each document's links of one part add up to."""
    out = {"run": [np.zeros(0, np.int64)], "place": [np.zeros(0, np.int64)], "n_best": [np.zeros(0, np.int64)], "count_sum": [np.zeros(0, np.int64)]}
    if len(runs):
        pairs, counts, best = _totals(totals)
        for row in runs.to_pylist():
            at = np.repeat(np.searchsorted(pairs, unsqueeze(row["pairs"])), unsqueeze(row["spread"]))
            place, times = unsqueeze(row["places"]), unsqueeze(row["times"])
            sums = np.zeros((2, place.max() + 1), np.int64)
            np.add.at(sums[0], place, times * best[at])
            np.add.at(sums[1], place, times * counts[at])
            used = np.unique(place)
            for name, values in zip(out, (np.full(len(used), row["run"]), used, sums[0, used], sums[1, used]), strict=True):
                out[name].append(values)
    return pa.table({name: np.concatenate(values) for name, values in out.items()})


def _written_slices(documents: DataFrame, left: str, right: str, digest: bool) -> DataFrame:
    """Aligns all documents once and keeps the outcome: a row for each document and, with ``part``, one for each run."""
    content, model = read_tokenizer(left), Path(right).read_bytes()
    own = ["run long", "place long", "doc_id long", *(f"{c} long" for c in _COUNTS), "groups string"]
    schema = ", ".join([*own, "part int", *(f"{c} binary" for c in ("pairs", "totals", "spread", "places", "times"))])
    binary = ["pairs", "totals", "spread", "places", "times"]
    arrow = pa.schema(
        [(c.split()[0], pa.string() if c == "groups string" else pa.int64()) for c in own] + [("part", pa.int32())] + [(c, pa.binary()) for c in binary]
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(content, model)
        for number, batch in enumerate(slices(batches)):
            run = TaskContext.get().partitionId() << 32 | number
            columns, *links = _align_slice(aligner, batch.column("text"), digest)
            columns |= {"run": np.full(len(batch), run), "place": np.arange(len(batch)), "doc_id": batch.column("doc_id")}
            nothing = {f.name: pa.nulls(len(batch), f.type) for f in arrow if f.name not in columns}
            yield pa.RecordBatch.from_pydict(columns | nothing, arrow)
            yield pa.RecordBatch.from_pylist([row | {"run": run} for row in _runs(*links)], arrow)

    return stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema), "aligned-slices")


def _merged_runs(runs: DataFrame, groups: int) -> DataFrame:
    """One run for each part, with the total count of every pair. ``groups`` is the number of bundles to start with."""
    merged = runs.select("part", "run", F.lit(0).alias("piece"), "pairs", "totals")
    while True:
        merged = merged.groupBy("part", F.pmod(F.xxhash64("run"), F.lit(groups))).applyInArrow(_merge, _RUN)
        if groups == 1:
            return merged
        groups = -(-groups // FAN_IN)


def align_tokens(documents: DataFrame, left: str, right: str, digest: bool = False) -> DataFrame:
    """One row for each document: how its tokens by two tokenizers overlap.

    ``left`` is the path of a byte-level tokenizer of the tokenizers library, which gets a space before the text,
    ``right`` that of a sentencepiece model, which adds one itself. Special strings in texts are plain text.

    Columns: ``doc_id``; ``n_a`` and ``n_b``, tokens of either side; ``n_groups``, stretches between places where tokens
    of both sides end; ``n_links``, pairs of tokens that share bytes; ``n_best``, those links whose pair of ids is linked
    most often in the corpus among the pairs of its right-hand id, ties included; ``count_sum``, the corpus-wide counts
    of all links added up; and ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of that.

    Null and empty texts, and texts that the tokens don't spell byte for byte, have no tokens: zeros and an empty
    ``groups``. A null ``doc_id`` stays null; repeated rows count each.
    """
    written = _written_slices(documents, left, right, digest)
    runs = written.filter("part IS NOT NULL")
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    groups = -(-most // FAN_IN)
    totals = stored(_merged_runs(runs, groups), "pair-totals")
    # A part's totals are bounded by the vocabularies; each bundle of runs gets a copy, so none waits for another.
    copies = totals.withColumn("bundle", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, groups - 1)))))
    bundled = runs.select("part", "run", "pairs", "spread", "places", "times", F.pmod(F.xxhash64("run"), F.lit(groups)).alias("bundle"))
    back = bundled.groupBy("part", "bundle").cogroup(copies.groupBy("part", "bundle"))
    back = back.applyInArrow(_hand_back, "run long, place long, n_best long, count_sum long")
    sums = back.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    joined = written.filter("part IS NULL").join(sums, ["run", "place"], "left")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return joined.select("doc_id", *_COUNTS, *zero, "groups")
