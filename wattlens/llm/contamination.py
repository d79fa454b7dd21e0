"""Finds benchmark items in documents, also where numbers, names or units were exchanged.

Texts are reduced to templates: each number, name and unit becomes a placeholder of its type. Windows of template words
are joined by hash with those of the benchmark. Windows of the words themselves are joined too, so that copies of items
that are mostly names or numbers are found. For a document and an item that share windows, the exchanged
values must then fit together: one value of the item always stands for the same value of the document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.repeats import window_hashes
from wattlens.llm.texts import owners, slices, split_words, stored

WINDOW = 8
# So many windows in a row are a passage of twenty words, too long for chance in an item of any length.
LONG_PASSAGE = 13
# Units of measure and currencies that count as placeholders after a number.
UNITS = frozenset(
    "mm cm m km g kg mg t l ml s min h d ms hz w kw kwh mwh v a j k °c °f % € $ £ eur usd gbp in ft yd mi lb oz mph".split()
)
# German writes all nouns with a capital. One that follows such a word is a noun and no name.
ARTICLES = frozenset(
    "der die das den dem des ein eine einen einem einer eines kein keine keinen keinem keiner keines im am vom zum zur beim ins ans".split()
)
_NUMBER = re.compile(r"[+\-]?\d[\d.,:/]*")
# What a number written with spaces between its thousands starts with, and goes on with.
_HEAD, _GROUP = re.compile(r"[+\-]?\d{1,3}"), re.compile(r"\d{3}(?:[.,]\d+)?")
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_EDGE = re.compile(r"^[^\w%€$£°+\-]+|[^\w%€$£°]+$")
NUMBER, NAME, UNIT = "\0number", "\0name", "\0unit"
BLOCK_WORDS = 2_000_000
_NUMBERS = {"doc_id": pa.int64(), "item_id": pa.int64(), "coverage": pa.float64(), "consistency": pa.float64()}
_LEAK = pa.schema([*_NUMBERS.items(), ("exchanged", pa.bool_())])


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of the texts; in scripts without spaces each character is one."""
    if pc.any(pc.match_substring_regex(texts, _UNSPACED)).as_py():
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \0 ")
    return split_words(texts)


def template_word(word: str) -> tuple[str, str]:
    """A word's place in the template and its value: a placeholder's type, or the word in small letters without the
    signs around it. Names are words with a capital first and a small letter after it. Units and nouns depend on what
    stands before them, see :func:`readings`."""
    value = _EDGE.sub("", word)
    if _NUMBER.fullmatch(value):
        return NUMBER, value
    if value[:1].isupper() and value[1:2].islower():
        return NAME, value
    return value.lower(), value


@dataclass
class Reading:
    """Texts as places, one text after another. A place is a word, or a run of words that stands for one value."""

    hashes: np.ndarray
    slots: np.ndarray  # whether a place is a placeholder
    firsts: np.ndarray  # the first word of each place, and at the end the number of words
    ends: np.ndarray  # where each text's places end

    def values(self, words: pa.Array, place: int) -> list[str]:
        first, stop = self.firsts[place : place + 2].tolist()
        return [template_word(w)[1] for w in words.slice(first, stop - first).to_pylist()]


def readings(words: pa.Array, ends: np.ndarray) -> list[Reading]:
    """The texts' words in small letters, then their templates: word by word, and with names of several words and
    spaced numbers as one place."""
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    pairs = [template_word(w) for w in coded.dictionary.to_pylist()]

    def each(values: list, dtype: type) -> np.ndarray:
        return np.array(values, dtype)[codes] if len(codes) else np.zeros(0, dtype)

    plain = each([xxhash.xxh3_64_intdigest(v.lower()) for _, v in pairs], np.uint64)
    hashes = each([xxhash.xxh3_64_intdigest(p) for p, _ in pairs], np.uint64)
    articles = each([v.lower() in ARTICLES for _, v in pairs], bool)
    kinds = each([1 if p == NUMBER else 2 if p == NAME else 3 if p in UNITS else 0 for p, _ in pairs], np.int8)
    inner = np.ones(len(words), bool)  # whether the word before belongs to the same text
    inner[[start for start in (0, *ends[:-1]) if start < len(words)]] = False
    nouns = (kinds == 2) & (articles | inner & np.roll(articles, 1))
    kinds[nouns], hashes[nouns] = 0, plain[nouns]
    unit = (kinds == 3) & inner & (np.roll(kinds, 1) == 1)
    hashes = np.where(unit, np.uint64(xxhash.xxh3_64_intdigest(UNIT)), hashes)
    slots = (kinds == 1) | (kinds == 2) | unit
    heads = each([p == NUMBER and _HEAD.fullmatch(v) is not None for p, v in pairs], bool)
    groups = each([p == NUMBER and _GROUP.fullmatch(v) is not None for p, v in pairs], bool)
    opens = np.ones(len(words) + 1, bool)
    opens[1:-1] = ~((kinds[1:] == 2) & (kinds[:-1] == 2) | groups[1:] & heads[:-1])
    opens[np.concatenate([[0], ends])] = True
    firsts = np.flatnonzero(opens)
    kept = firsts[:-1]
    single = np.arange(len(words) + 1)
    return [
        Reading(plain, np.zeros(len(words), bool), single, ends),
        Reading(hashes, slots, single, ends),
        Reading(hashes[kept], slots[kept], firsts, np.searchsorted(firsts, ends)),
    ]


@dataclass
class Windows:
    """The benchmark's windows of one reading in hash order."""

    reading: Reading
    hashes: np.ndarray
    places: np.ndarray  # where each window starts
    sizes: np.ndarray  # windows of each item
    spans: np.ndarray  # the length of each item's windows
    sieve: np.ndarray  # whether any hash ends in these bits


@dataclass
class BenchmarkBlock:
    """Some items, their words and their windows in each reading."""

    ids: list[int]
    words: pa.Array
    windows: list[Windows]


def _windows(reading: Reading, joined: bool = False) -> Windows:
    counts = np.diff(reading.ends, prepend=0)
    owner, literal = owners(reading.ends), np.concatenate([[0], np.cumsum(~reading.slots)])
    spans = np.where(counts >= WINDOW // 2, np.minimum(counts, WINDOW), 0)
    if joined:
        # With runs as one place, a short template needs four words of its own, or it would match anything.
        own = np.diff(literal[reading.ends], prepend=0)
        spans[(counts < WINDOW) & (own < WINDOW // 2)] = 0
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for length in np.unique(spans[spans > 0]).tolist():
        windows = window_hashes(reading.hashes, length)
        own = owner[: len(windows)]
        fits = (np.arange(len(windows)) + length <= reading.ends[own]) & (spans[own] == length)
        # At least a quarter of a window's words must be words: placeholders alone match anything.
        fits &= 4 * (literal[length:] - literal[:-length])[: len(windows)] >= length
        places.append(np.flatnonzero(fits))
        found.append(windows[places[-1]])
    found, places = np.concatenate(found), np.concatenate(places)
    order = np.argsort(found, kind="stable")
    found, places = found[order], places[order]
    sieve = np.zeros(1 << (16 * len(found) + 1).bit_length(), bool)
    sieve[found & np.uint64(len(sieve) - 1)] = True
    return Windows(reading, found, places, np.bincount(owner[places], minlength=len(counts)), spans, sieve)


def _block(rows: list) -> BenchmarkBlock:
    words, ends = _split(pa.array([r["text"] for r in rows], pa.string()))
    plain, template, joined = readings(words, ends)
    windows = [_windows(plain), _windows(template), _windows(joined, joined=True)]
    return BenchmarkBlock([r["item_id"] for r in rows], words, windows)


def _consistent(ours: Reading, our_words: pa.Array, theirs: Reading, words: pa.Array, item: int, pairs: np.ndarray) -> tuple[float, bool]:
    """The share of placeholders whose values fit together, and whether any value was exchanged."""
    seen = Counter()
    first, last = int(ours.ends[item - 1]) if item else 0, int(ours.ends[item]) - 1
    for a, b in pairs[ours.slots[pairs[:, 0]]].tolist():
        old, new = ours.values(our_words, a), theirs.values(words, b)
        # A run at the item's edge may go on in the text around it.
        new = new[-len(old) :] if a == first else new[: len(old)] if a == last else new
        if len(old) == len(new) and not old[0][-1:].isdigit():
            seen.update(zip(old, new, strict=True))
        else:
            seen[" ".join(old), " ".join(new)] += 1
    if not seen:
        return 1.0, False
    best: dict[str, int] = {}
    for (old, _), n in seen.items():
        best[old] = max(best.get(old, 0), n)
    return sum(best.values()) / sum(seen.values()), any(a != b for a, b in seen)


def _matches(reading: Reading, known: Windows) -> np.ndarray:
    """(text, item, distance, place in the benchmark, place in the texts) of equal windows, in this order."""
    owner, our_owner, hits = owners(reading.ends), owners(known.reading.ends), [np.zeros((0, 5), np.int64)]
    for length in np.unique(known.spans[known.spans > 0]).tolist():
        windows = window_hashes(reading.hashes, length)
        at = np.flatnonzero(known.sieve[windows & np.uint64(len(known.sieve) - 1)])
        at = at[at + length <= reading.ends[owner[at]]]
        low, high = (np.searchsorted(known.hashes, windows[at], side=side) for side in ("left", "right"))
        many = high - low
        place = known.places[np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())]
        start = np.repeat(at, many)
        hits.append(np.stack([owner[start], our_owner[place], start - place, place, start], axis=1))
    hits = np.concatenate(hits)
    return hits[np.lexsort(hits.T[::-1])]


def _stretch(hits: np.ndarray, width: int) -> np.ndarray:
    """Of one text's windows of one item, those in the stretch that holds most of the item, each window once.

    Words that were added or lost move what follows to a neighbouring distance. Distances in a stretch differ by
    less than ``width``, so a copy that follows the first is another stretch.
    """
    shifts, places = hits[:, 2].tolist(), hits[:, 3].tolist()
    inside, low, best, span = Counter(), 0, 0, (0, 0)
    for high, place in enumerate(places):
        inside[place] += 1
        while shifts[high] - shifts[low] >= width:
            inside[places[low]] -= 1
            if not inside[places[low]]:
                del inside[places[low]]
            low += 1
        if len(inside) > best:
            best, span = len(inside), (low, high + 1)
    hits = hits[slice(*span)]
    distances, times = np.unique(hits[:, 2], return_counts=True)
    hits = hits[np.argsort(np.abs(hits[:, 2] - distances[np.argmax(times)]), kind="stable")]
    return hits[np.unique(hits[:, 3], return_index=True)[1]]


def _search(texts: pa.Array, block: BenchmarkBlock, min_coverage: float, min_consistency: float) -> dict[tuple[int, int], tuple[float, float, bool]]:
    """Coverage, consistency and whether values were exchanged, for each text and item in it."""
    words, ends = _split(texts)
    leaks: dict[tuple[int, int], tuple[float, float, bool]] = {}
    for reading, known in zip(readings(words, ends), block.windows, strict=True):
        hits = _matches(reading, known)
        edges = np.flatnonzero(np.concatenate([[True], np.diff(hits[:, :2], axis=0).any(axis=1), [True]])) if len(hits) else np.zeros(1, int)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            text, item = hits[a, :2].tolist()
            size, length = int(known.sizes[item]), int(known.spans[item])
            if b - a < min(min_coverage * size, LONG_PASSAGE):
                continue
            # Where most windows agree on the distance between item and document, and around there.
            shifts, times = np.unique(hits[a:b, 2], return_counts=True)
            passages = [hits[a:b][hits[a:b, 2] == shifts[np.argmax(times)]]]
            if len(shifts) > 1:
                passages.append(_stretch(hits[a:b], int(np.diff(known.reading.ends, prepend=0)[item])))
            for number, here in enumerate(passages):
                covered = len(here) / size
                if covered < min_coverage and (number or len(here) < LONG_PASSAGE) or covered <= leaks.get((text, item), (0.0,))[0]:
                    continue
                pairs = np.unique((here[:, None, 3:] + np.arange(length)[:, None]).reshape(-1, 2), axis=0)
                fit, new = _consistent(known.reading, block.words, reading, words, item, pairs)
                if fit >= min_consistency:
                    leaks[text, item] = covered, fit, new
    return leaks


def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_consistency: float = 0.8
) -> DataFrame:
    """One row for each document and benchmark item in it: ``doc_id``, ``item_id``, ``coverage`` (share of the item's
    windows found in one stretch of the document), ``consistency`` of exchanged values and whether any were
    ``exchanged``.

    A leak covers ``min_coverage`` of the item or a passage of twenty words. Exchanged values may have another number
    of words, and words may be added or lost between the windows.

    Equal benchmark texts count as one item under their smallest ``item_id``. Items of fewer than four words can't be
    told from chance and are left out, as are null texts. Repeated documents are reported each; a document without
    ``doc_id`` is reported with null.

    The benchmark is sent to all tasks in blocks of about two million words, each searched for in all documents.
    """
    items = benchmark.filter("text IS NOT NULL").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    sized = stored(items.withColumn("words", F.size(F.split("text", r"\s+"))), "benchmark-items")
    total = sized.agg(F.sum("words")).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WORDS))
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, coverage double, consistency double, exchanged boolean"
    found = []
    for number in range(blocks):
        own = sized if blocks == 1 else sized.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number)
        block = _block(own.select("item_id", "text").orderBy("item_id").collect())

        def search(batches: Iterator[pa.RecordBatch], block: BenchmarkBlock = block) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                ids = batch.column("doc_id").to_pylist()
                hits = [
                    {"doc_id": ids[text], "item_id": block.ids[item], "coverage": covered, "consistency": fit, "exchanged": new}
                    for (text, item), (covered, fit, new) in _search(batch.column("text"), block, min_coverage, min_consistency).items()
                ]
                if hits:
                    yield pa.RecordBatch.from_pylist(hits, _LEAK)

        hits = rows.mapInArrow(search, schema)
        found.append(hits if blocks == 1 else stored(hits, "benchmark-hits"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
