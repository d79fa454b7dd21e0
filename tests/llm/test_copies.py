"""Near duplicates, repeated passages and sketches against plain Python over all pairs and windows."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattlens.llm.components import smallest_reachable
from wattlens.llm.repeats import remove_repeats, window_hashes
from wattlens.llm.simhash import fingerprints, near_duplicates, near_links
from wattlens.llm.sketches import add_sketch, containment, distinct_shingles, merge_groups, resemblance

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 400)] + [(500, 500), (7, 3), (3, 7), (None, 4)]
    got = {r["node"]: r["root"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {*range(1, 41), *range(100, 400)}
    assert got == groups_of(nodes, [(a, b) for a, b in links if a and a != b])


def simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_documents, odd_rows):
    got = Counter((r["doc_id"], r["fingerprint"] % (1 << 64)) for r in fingerprints(odd_documents, 4).collect())
    assert got == Counter((i, simhash(text)) for i, text, *_ in odd_rows)


def test_links_connect_all_that_are_near(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    points = set(seeds.tolist())
    for seed in seeds[:10].tolist():  # dense groups, larger than what is compared pair by pair
        for _ in range(60):
            flips = rng.choice(64, rng.integers(1, 7), replace=False)
            points.add(seed ^ sum(1 << int(b) for b in flips))
    points = sorted(points)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in points]
    got = near_links(spark.createDataFrame(signed, "fingerprint long").repartition(4), 4).collect()
    links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in got]
    everything = [(a, b) for i, a in enumerate(points) for b in points[:i] if bin(a ^ b).count("1") <= 4]
    assert groups_of(points, links) == groups_of(points, everything)


def test_links_within_a_crowded_cell(spark):
    """Every segment of these points has one bit, so the grid alone can't tell them apart."""
    rng = np.random.default_rng(5)
    halves = rng.integers(0, 2, (1500, 32))
    moved = halves[:500].copy()
    for row in moved:
        row[rng.choice(32, rng.integers(1, 4), replace=False)] ^= 1  # 2, 4 or 6 bits away
    points = {sum(1 << 2 * i + int(half) for i, half in enumerate(row)) for row in [*halves, *moved]}
    values = np.array(sorted(points), np.uint64)
    a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1))
    got = near_links(spark.createDataFrame([(int(p),) for p in values.view(np.int64)], "fingerprint long"), 4).collect()
    links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in got]
    everything = list(zip(values[a].tolist(), values[b].tolist(), strict=True))
    assert len(everything) > 200
    assert groups_of(points, links) == groups_of(points, everything)


def test_links_refuse_distances_they_could_miss(spark):
    with pytest.raises(ValueError):
        near_links(spark.createDataFrame([], "fingerprint long"), 5)


def test_near_duplicate_groups(odd_documents, odd_rows, no_documents):
    signs = [(i, simhash(text)) for i, text, *_ in odd_rows]
    near = [(a, b) for k, (_, a) in enumerate(signs) for _, b in signs[:k] if bin(a ^ b).count("1") <= 4]
    groups = groups_of({s for _, s in signs}, near)
    first = {}
    for i, s in signs:
        if i is not None:
            first[groups[s]] = min(i, first.get(groups[s], i))
    got = Counter((r["doc_id"], r["component_id"]) for r in near_duplicates(odd_documents).collect())
    assert got == Counter((i, first.get(groups[s])) for i, s in signs)
    assert near_duplicates(no_documents).count() == 0


@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 21))
def test_equal_windows_have_equal_hashes(values, window):
    hashes = window_hashes(np.array(values, np.uint64) + np.uint64(11), window).tolist()
    windows = [tuple(values[i : i + window]) for i in range(len(values) - window + 1)]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows, strict=True)))


def test_repeated_passages(odd_documents, odd_rows, no_documents):
    window, seen, expected = 10, set(), {}
    for i, text, *_ in sorted({r for r in odd_rows if r[0] is not None}, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if run in seen:
                gone[k : k + window] = [True] * window
            seen.add(run)
        expected[i] = (len(words), sum(gone), [w for w, g in zip(words, gone, strict=True) if not g])
    rows = remove_repeats(odd_documents, window).collect()
    assert len(rows) == len(odd_rows)
    original = {i: text for i, text, *_ in odd_rows}
    for r in rows:
        assert (r["lang"], r["source"], r["part"], r["row"]) in {(x[2], "s", 1, "r") for x in odd_rows}
        if r["doc_id"] is None:
            assert r["n_removed"] == 0 and r["text"] == original[None]
            continue
        assert (r["n_words"], r["n_removed"], WORD.findall(r["text"] or "")) == expected[r["doc_id"]]
        if not r["n_removed"]:
            assert r["text"] == original[r["doc_id"]]
    assert sum(e[1] for e in expected.values()) >= 80
    assert remove_repeats(no_documents, window).count() == 0


def test_a_repeated_row_keeps_what_stands_nowhere_else(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(1, text), (1, text), (2, f"{text} end")], "doc_id long, text string")
    for parts in (1, 3):
        got = sorted((r["doc_id"], r["n_removed"], r["text"]) for r in remove_repeats(rows.repartition(parts), 10).collect())
        assert got == [(1, 0, text), (1, 0, text), (2, 30, "end")]


def test_rows_without_id_are_not_gathered_in_one_task(spark):
    texts = [None, "", " \t", "Ü b\u00a0c\x0bd  e\n", *(f"w{i} x" for i in range(60))]
    rows = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").repartition(8)
    got = remove_repeats(rows, 10).withColumn("task", F.spark_partition_id()).collect()
    assert Counter((r["text"], r["n_words"], r["n_removed"]) for r in got) == Counter((t, len(WORD.findall(t or "")), 0) for t in texts)
    assert len({r["task"] for r in got}) > 1


def shingles(text):
    words = WORD.findall(text or "")
    return {tuple(words[max(0, i - 4) : i + 1]) for i in range(len(words))}


def test_sketches_estimate_overlap(spark):
    words = [f"w{i}" for i in range(3000)]
    rows = [("a", " ".join(words[:2000]), " ".join(words[1000:])), ("b", "x y z", "x y q"), ("c", None, ""), ("d", "x", None)]
    df = add_sketch(add_sketch(spark.createDataFrame(rows, "name string, left string, right string"), "left", "l"), "right", "r")
    got = {
        r["name"]: tuple(r)[1:]
        for r in df.select("name", resemblance(df.l, df.r), containment(df.l, df.r), distinct_shingles(df.l)).collect()
    }
    a, b = shingles(rows[0][1]), shingles(rows[0][2])
    assert abs(got["a"][0] - len(a & b) / len(a | b)) < 0.2
    assert abs(got["a"][1] - len(a & b) / len(a)) < 0.25
    assert abs(got["a"][2] / len(a) - 1) < 0.4
    assert got["b"] == (0.5, pytest.approx(2 / 3), 3.0)
    assert got["c"] == (1.0, 1.0, 0.0)
    assert got["d"] == (0.0, 0.0, 1.0)


def test_sketches_of_parts_merge(spark):
    parts = [("g", " ".join(f"w{i}" for i in range(k * 200, k * 200 + 200))) for k in range(5)] + [("h", "one"), ("h", "one")]
    rows = add_sketch(spark.createDataFrame(parts, "name string, text string"), "text", "sketch")
    merged = {r["name"]: r["sketch"] for r in merge_groups(rows, ["name"], "sketch").collect()}
    every = {"g": set(), "h": set()}
    for r in rows.collect():
        every[r["name"]] |= set(r["sketch"])
    assert merged == {name: sorted(hashes)[:64] for name, hashes in every.items()}
