"""Aligned tokens against both libraries on whole texts, with every pair compared."""

import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wattlens.llm import alignment

PIECES = [*" \n\t\r\x02'a.Éß<|>1  ▁語", "  ", "\n\n", "<|endoftext|>", "</s>", "<0x0A>", "the ", "ing"]
TEXTS = st.lists(st.one_of(st.characters(codec="utf-8"), st.sampled_from(PIECES)), max_size=30).map("".join)


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def aligned(files):
    """A text's tokens of both sides, its links as places of tokens, and its groups; by the libraries alone."""
    left, right = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    left.encode_special_tokens = True
    letters = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in letters)}

    def spell(piece):
        return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece[:3] == "<0x" else piece.replace("▁", " ").encode()

    def align(text):
        if not text:
            return [], [], [], ""
        a, b = left.encode(f" {text}", add_special_tokens=False).ids, right.encode(text)
        a_bytes = [bytes(letters[c] for c in left.id_to_token(i)) for i in a]
        b_bytes = [spell(right.id_to_piece(i)) for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            return [], [], [], ""
        a_ends, b_ends = ([sum(map(len, x[: i + 1])) for i in range(len(x))] for x in (a_bytes, b_bytes))
        links = [
            (i, j)
            for i, (a_end, x) in enumerate(zip(a_ends, a_bytes))
            for j, (b_end, y) in enumerate(zip(b_ends, b_bytes))
            if max(a_end - len(x), b_end - len(y)) < min(a_end, b_end)
        ]
        groups, start = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            sides = [",".join(str(t) for t, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(sides))
            start = end
        return a, b, links, ";".join(groups)

    return align


@settings(max_examples=200, deadline=None)
@example(["a\n b", "\x02", " ", "", "a  b", "x\n", "\n\nx", "▁", "<s>", "a ▁b c"])
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_words_align_like_whole_texts(files, aligned, texts):
    aligner = alignment._aligner(alignment.read_tokenizer(files[0]), open(files[1], "rb").read())
    assert aligner.by_word
    columns, *_ = alignment._align_slice(aligner, pa.array(texts, pa.string()), digest=False)
    for i, text in enumerate(texts):
        a, b, links, groups = aligned(text)
        want = (len(a), len(b), groups.count("|"), len(links), groups)
        assert tuple(columns[c][i] for c in (*alignment._COUNTS, "groups")) == want


@pytest.mark.parametrize("fan_in", [64, 2])
def test_counts_cover_the_corpus(spark, odd_documents, odd_rows, files, aligned, monkeypatch, fan_in):
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    short = odd_documents.filter("text IS NULL OR length(text) < 50000")
    got = alignment.align_tokens(short, *files, digest=True).collect()
    found = [(i, aligned(t)) for i, t, *_ in odd_rows if len(t or "") < 50_000]
    ids = [[(a[x], b[y]) for x, y in links] for _, (a, b, links, _) in found]
    counts, best = Counter(pair for pairs in ids for pair in pairs), defaultdict(int)
    for (_, right), n in counts.items():
        best[right] = max(best[right], n)
    want = Counter()
    for (i, (a, b, links, groups)), pairs in zip(found, ids):
        n_best = sum(counts[p] == best[p[1]] for p in pairs)
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        want[i, len(a), len(b), groups.count("|"), len(links), n_best, sum(counts[p] for p in pairs), digest] += 1
    assert Counter(map(tuple, got)) == want


def test_no_documents(no_documents, files):
    assert alignment.align_tokens(no_documents, *files).count() == 0
