"""Finds stretches of a text in which the same words come again and again, and reduces each to its first round.

A repetition with period p of four rounds or more covers a multiple of 3p and the word p further on. So only these pairs
of places are looked at, for all p together about as many as a text has words times the logarithm of their number. From
each pair with equal words the repetition is followed to both sides. How far two places agree is looked up: the ends of the text
from some sampled places on are sorted once, any two places reach sampled ones after the same few steps, and the least
agreement between neighbours in the sorted order answers for everything between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.repeats import window_hashes
from wattlens.llm.texts import keep_words, owners, slices, split_words

ROUNDS = 4
LEAST_WORDS = 6
# Every difference modulo CYCLE is one between two of these residues.
CYCLE, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
PAIRS_AT_ONCE = 1 << 20


def _steps_to_cover() -> np.ndarray:
    """For places with residues a and b, how many steps lead both to a sampled one: [a, b]."""
    steps = np.arange(CYCLE)
    sampled = np.isin(steps, COVER)
    both = sampled[(steps[:, None, None] + steps) % CYCLE] & sampled[(steps[None, :, None] + steps) % CYCLE]
    return both.argmax(axis=2)


_STEPS = _steps_to_cover()


class CommonExtensions:
    """Answers from how many places on two positions of a sequence have equal values. The last value must be unique.

    Stretches of :data:`CYCLE` values are compared by 64 bits of hash.
    """

    def __init__(self, values: np.ndarray):
        self.values = values

    @cached_property
    def _sorted_samples(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each sampled place's rank, and the least agreement (in whole cycles) of neighbours over 2^k ranks."""
        n = len(self.values)
        # Past the end no two places are alike.
        padded = np.concatenate([self.values.astype(np.uint64), np.arange(1 << 40, (1 << 40) + CYCLE, dtype=np.uint64)])
        places = np.concatenate([np.arange(d, n, CYCLE) for d in COVER])
        blocks = window_hashes((padded + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), CYCLE)[places]
        sizes = [len(range(d, n, CYCLE)) for d in COVER]
        last = np.repeat(np.cumsum(sizes), sizes)
        # Ranks by one cycle, then by twice as many each time, until all differ.
        ranks, reach, at = [np.unique(blocks, return_inverse=True)[1]], 1, np.arange(len(places))
        while len(places) and ranks[-1].max() + 1 < len(places):
            after = np.where(at + reach < last, ranks[-1][np.minimum(at + reach, len(at) - 1)] + 1, 0)
            ranks.append(np.unique(ranks[-1] * (len(at) + 1) + after, return_inverse=True)[1])
            reach *= 2
        order = np.argsort(ranks[-1])
        a, b = order[:-1], order[1:]
        agree = np.zeros(len(a), np.int64)
        for k in range(len(ranks) - 2, -1, -1):
            x, y = a + agree, b + agree
            inside = (x < last[a]) & (y < last[b])
            agree += (inside & (ranks[k][np.minimum(x, len(at) - 1)] == ranks[k][np.minimum(y, len(at) - 1)])).astype(np.int64) << k
        table = [agree.astype(np.int32)]
        while 2 << len(table) - 1 <= len(agree):
            half = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        rank = np.zeros(n, np.int32)
        rank[places] = ranks[-1]
        return rank, table

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal values from ``a`` and ``b`` on, up to ``most``, one step at a time."""
        same, going, step = np.zeros(len(a), np.int64), np.flatnonzero(most > 0), 0
        while len(going):
            going = going[self.values[a[going] + step] == self.values[b[going] + step]]
            same[going] += 1
            step += 1
            going = going[most[going] > step]
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``a`` must be smaller than ``b`` everywhere."""
        steps = _STEPS[a % CYCLE, b % CYCLE]
        # The unique last value ends every comparison before the end.
        same = self._compare(a, b, np.minimum(steps, len(self.values) - b))
        far = np.flatnonzero(same == steps)
        if len(far):
            rank, table = self._sorted_samples
            x, y = a[far] + steps[far], b[far] + steps[far]
            low, high = np.minimum(rank[x], rank[y]), np.maximum(rank[x], rank[y])
            level = np.frexp(high - low)[1] - 1
            cycles = np.empty(len(far), np.int64)
            for k in np.unique(level).tolist():
                own = level == k
                cycles[own] = np.minimum(table[k][low[own]], table[k][high[own] - (1 << k)])
            x, y = x + cycles * CYCLE, y + cycles * CYCLE
            same[far] += cycles * CYCLE + self._compare(x, y, np.minimum(CYCLE, len(self.values) - y))
        return same


def _grid(begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places (first place, period) of which every repetition covers one, in bundles of bounded size."""
    longest = np.where(sizes >= LEAST_WORDS, sizes // ROUNDS, 0)
    text = np.repeat(np.arange(len(sizes)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    step = (ROUNDS - 1) * period
    many = -(-(sizes[text] - period) // step)
    total, start = np.cumsum(many), 0
    while start < len(text):
        before = int(total[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE, side="right")))
        n = many[start:stop]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(begins[text[start:stop]], n) + number * np.repeat(step[start:stop], n), np.repeat(period[start:stop], n)
        start = stop


def find_runs(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Repetitions in texts whose words are given as numbers from 0 on, one text after another: rows of (text, start,
    length, period), in this order. ``ends`` tells where each text's words end."""
    # A number of its own behind each text keeps repetitions from reaching over.
    number = np.arange(len(ends))
    values = np.empty(len(codes) + len(ends), np.int64)
    values[ends + number] = -1 - number
    values[np.arange(len(codes)) + owners(ends)] = codes
    sizes = np.diff(ends, prepend=0)
    begins = ends - sizes + number
    ahead, back = CommonExtensions(values), CommonExtensions(np.append(values[-2::-1], -1 - len(ends)))
    found = [np.zeros((0, 3), np.int64)]
    for first, period in _grid(begins, sizes):
        equal = values[first] == values[first + period]
        first, period = first[equal], period[equal]
        # Counted from the end, the place before `first`.
        mirror = len(values) - 1 - first
        before = back(mirror - period, mirror)
        length = before + ahead(first, first + period) + period
        found.append(np.column_stack([first - before, length, period])[length >= ROUNDS * period])
    runs = np.concatenate(found)
    runs = runs[(runs[:, 1] >= LEAST_WORDS)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of the period repeats too, over the same stretch.
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs = np.column_stack([text, runs[:, 0] - begins[text], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, its repetitions and ``text`` with each reduced to its first round.

    ``runs`` lists (``start``, ``length``, ``period``) in words, by start and period: stretches of six words or more
    that repeat the same ``period`` words at least four times over and go on for as long as they do. The period is the smallest one. A word
    is dropped if any run holds it behind the run's first round. White space between kept words stays; a text without
    runs is returned unchanged, a null text as null with no runs. A null ``doc_id`` stays null.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            words, ends = split_words(texts)
            runs = find_runs(words.dictionary_encode().indices.to_numpy(), ends)
            text, start, length, period = runs.T
            cuts = np.searchsorted(text, np.arange(len(ends) + 1))
            changed = {}
            for i in np.unique(text).tolist():
                own = slice(cuts[i], cuts[i + 1])
                size = int(ends[i] - (ends[i - 1] if i else 0))
                cover = np.zeros(size + 1, np.int64)
                np.add.at(cover, start[own] + period[own], 1)
                np.add.at(cover, start[own] + length[own], -1)
                changed[i] = keep_words(texts[i].as_py(), np.cumsum(cover[:-1]) == 0)
            parts = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (start, length, period)], ["start", "length", "period"])
            texts = pa.array([changed.get(i, t) for i, t in enumerate(texts.to_pylist())], pa.string()) if changed else texts
            lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), parts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, texts], names=["doc_id", "runs", "text"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, runs array<struct<start long, length long, period long>>, text string"
    found = rows.filter("text IS NOT NULL").mapInArrow(collapse, schema)
    nothing = rows.filter("text IS NULL").select("doc_id", F.array().cast("array<struct<start long, length long, period long>>").alias("runs"), "text")
    return found.unionByName(nothing)
