"""Repetitions against a search through all stretches of a text."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from wattlens.llm.runs import CommonExtensions, collapse_runs, find_runs


def all_runs(words):
    """Every stretch, by its smallest period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                if i > start and length >= max(6, 4 * period):
                    found.append((start, length, period))
                start = i + 1
    smallest = {}
    for start, length, period in found:
        smallest[start, length] = min(period, smallest.get((start, length), period))
    return sorted((s, n, p) for (s, n), p in smallest.items())


REPEATED = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=12), st.integers(1, 60)).map(lambda x: x[0] * x[1])
TEXTS = st.lists(st.one_of(st.lists(st.integers(0, 1), max_size=12), REPEATED), max_size=5).map(lambda parts: [w for p in parts for w in p])


@settings(max_examples=400, deadline=None)
@example([[0] * 5, [], [0] * 6, [0, 1] * 200 + [0], [0, 1, 0, 1, 0, 1, 0]])
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_runs_match_a_full_search(texts):
    got = find_runs(np.array([w for t in texts for w in t], np.int64), np.cumsum([len(t) for t in texts]))
    assert got.tolist() == [[i, *run] for i, t in enumerate(texts) for run in all_runs(t)]


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_extensions_match_direct_comparison(values):
    values = np.array([*values, -1])
    a, b = np.triu_indices(len(values), 1)
    a, b = a[-3000:], b[-3000:]
    got = CommonExtensions(values)(a, b)
    want = [next(k for k in range(len(values)) if values[i + k] != values[j + k]) for i, j in zip(a, b)]
    assert got.tolist() == want


def test_texts_keep_one_round(spark, odd_documents, odd_rows, no_documents):
    texts = {1: "x  a b\na b a b a b y", 2: "la la la la la", 3: "la la la la la la\tend ", 4: None, 5: "", 6: " \n"}
    got = {r["doc_id"]: r for r in collapse_runs(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}
    assert {i: r["text"] for i, r in got.items()} == texts | {1: "x  a b y", 3: "la\tend"}
    assert [tuple(x) for x in got[1]["runs"]] == [(1, 8, 2)]
    assert all(r["runs"] == [] for i, r in got.items() if i not in (1, 3))
    # The full search takes too long for the longest text.
    odd = ((r["doc_id"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(odd_documents).collect() if r["doc_id"] != 10)
    assert sorted(odd, key=repr) == sorted(((i, all_runs((t or "").split())) for i, t, *_ in odd_rows if i != 10), key=repr)
    assert collapse_runs(no_documents).count() == 0
