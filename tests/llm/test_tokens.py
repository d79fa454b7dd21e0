"""Token files, counts and packing against the tokenizers library on whole texts."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wattlens.llm.encoding import WordEncoder, read_tokenizer
from wattlens.llm.packing import fill_sequences, pack_documents
from wattlens.llm.token_counts import count_tokens
from wattlens.llm.token_files import read_token_files, write_token_files

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
_ENCODERS = {}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


# Pieces that meet in surprising ways: special strings, white space of web pages, letters whose small form has two characters.
PIECES = [*" \n\t\x02'a.Éß<|>1İ\u00a0\u0307\u2028", "\n\u00a0", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "'S", "Ab"]
TEXTS = st.lists(st.one_of(st.characters(codec="utf-8"), st.sampled_from(PIECES)), max_size=40).map("".join)


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@example(["a\n\u00a0\u00a0b", "\x02", "GAZİ.", "<|ENDOFTEXT|>x", "a\u00a0 b", "\x02\n\x02"])
@given(st.lists(TEXTS, max_size=4))
def test_words_encode_like_whole_texts(tokenizer_dir, name, texts):
    encoder = _ENCODERS.setdefault(name, WordEncoder(read_tokenizer(f"{tokenizer_dir}/{name}"), capacity=50))
    assert encoder.by_word
    expected = [encoder.library.encode(t, add_special_tokens=False).ids for t in texts]
    column = pa.array(texts, pa.string())
    assert [ids.tolist() for ids in encoder.encode(column)] == expected
    assert encoder.count(column).tolist() == [len(ids) for ids in expected]


def test_token_files_hold_every_document_in_order(spark, odd_documents, odd_rows, tokenizer_dir, scratch):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    write_token_files(odd_documents, f"{scratch}/files", path, end_id=0)
    got = sorted(map(tuple, read_token_files(spark, f"{scratch}/files").collect()), key=lambda r: r[1])
    library = Tokenizer.from_file(path)
    ids = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, *_ in odd_rows]
    assert [r[0] for r in got] == sorted((i for i, _ in ids), key=lambda i: (i is not None, i or 0))
    assert [r[1] for r in got] == np.cumsum([0, *(r[2] for r in got)]).tolist()[:-1]
    assert Counter((r[0], r[2], r[3]) for r in got) == Counter((i, len(x), crc(x)) for i, x in ids)


def test_no_documents_make_no_files(spark, no_documents, tokenizer_dir, scratch):
    write_token_files(no_documents, f"{scratch}/files", f"{tokenizer_dir}/byte_bpe_50k.json", end_id=0)
    assert read_token_files(spark, f"{scratch}/files").count() == 0
    assert count_tokens(no_documents, f"{tokenizer_dir}/byte_bpe_50k.json", 5).count() == 0
    assert pack_documents(no_documents, f"{tokenizer_dir}/word_bpe_49k.json", end_id=1).count() == 0


def test_counts(odd_documents, odd_rows, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    expected = Counter()
    for i, text, *_ in odd_rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected[i, len((text or "").encode()), n, n > 100] += 1
    assert Counter(map(tuple, count_tokens(odd_documents, path, limit=100).collect())) == expected


def test_packing_places_every_id_once(odd_documents, odd_rows, tokenizer_dir):
    path, capacity = f"{tokenizer_dir}/word_bpe_49k.json", 64
    pieces = pack_documents(odd_documents, path, end_id=1, capacity=capacity).collect()
    library = Tokenizer.from_file(path)
    expected = Counter()
    for i, text, *_ in odd_rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            expected[i, start, len(piece), crc(piece), len(ids)] += 1
    assert Counter(tuple(p[:5]) for p in pieces) == expected
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity


def test_sequences_fill_longest_first_into_the_emptiest():
    # 6 opens a sequence, both 5s open others, 4 goes to the emptiest of them, 3 to the next.
    rows = fill_sequences({6: 1, 5: 2, 4: 1, 3: 1}, 10)
    assert {(length, first, offset) for length, _, _, first, offset in rows} == {(6, 0, 0), (5, 1, 0), (4, 1, 5), (3, 2, 5)}


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40), max_size=12))
def test_plan_is_whole_and_never_too_full(counts):
    used, placed = Counter(), Counter()
    for length, rank, n, first, offset in fill_sequences(counts, 32):
        assert rank == placed[length]
        placed[length] += n
        for s in range(first, first + n):
            assert used[s] == offset
            used[s] += length
    assert placed == Counter(counts)
    assert all(n <= 32 for n in used.values())
