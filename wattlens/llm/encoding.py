"""Exact token ids of whole texts, with the work done once for each distinct word.

A tokenizer never merges across the border between two pieces of its split pattern, so a text's
ids are those of its words in order. Most words of a corpus recur, and looking one up is many
times faster than encoding it again.
"""

from __future__ import annotations

import json
import re
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BARE = "\x02"  # stands before a word that no space precedes
BREAK = BARE + "\n"
# Signs that a split pattern keeps apart from letters before them; the apostrophe isn't one.
_SIGNS = string.punctuation.replace("'", "")
BORDER = re.compile(r"(?<=\S)(?= \S)")
LONG_TEXT = 1 << 16


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, which travels to the tasks so that no executor needs the file."""
    return Path(path).read_text(encoding="utf-8")


def _byte_characters() -> dict[int, int]:
    """How byte-level vocabularies spell bytes: a printable Latin-1 character stands for itself, the
    other bytes take the characters from U+0100 on, in order."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - own))}


class WordEncoder:
    """Encodes Arrow arrays of texts as the tokenizers library does without added special tokens.

    Words are remembered up to ``capacity``; then the memory starts afresh. Tokenizers whose split
    pattern isn't known to end a piece at white space encode whole texts.
    """

    def __init__(self, content: str, capacity: int = 600_000):
        self.library = Tokenizer.from_str(content)
        self.capacity = capacity
        config = json.loads(content)
        first, normalizer = config.get("pre_tokenizer") or {}, config.get("normalizer")
        steps = [s["type"] for s in first.get("pretokenizers", [])]
        # Byte-level: a space belongs to the word after it. Lower-casing ones drop white space.
        self.spaced = first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"] and not normalizer
        dropping = steps == ["Split", "ByteLevel"] and first["pretokenizers"][0]["invert"]
        dropping = dropping and r"[^\s\p{L}\p{N}]+" in first["pretokenizers"][0]["pattern"].get("Regex", "")
        self.by_word = self.spaced or dropping and "Lowercase" in str(normalizer)
        self.characters = _byte_characters()
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _plain(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def unit(self, unit: str) -> list[int]:
        """Ids of a word or a run of signs; words of letters go straight to the merge rules."""
        space = " " if self.spaced and unit[:1] != BARE else ""
        word = unit.removeprefix(BARE)
        if not word.isalpha():
            return self._plain(space + word)
        if word.isascii():
            return [t.id for t in self.library.model.tokenize(("Ġ" if space else "") + (word if self.spaced else word.lower()))]
        if max(word) > "ɏ" or not self.spaced and not word.lower().isalpha():
            return self._plain(space + word)
        spelled = (space + (word if self.spaced else word.lower())).encode().decode("latin-1").translate(self.characters)
        return [t.id for t in self.library.model.tokenize(spelled)]

    def _look_up(self, units: list[str]) -> np.ndarray:
        """Where the ids of each unit are kept; new units are encoded first."""
        places = self.places
        found = list(map(places.get, units))
        fresh = list({u for u, at in zip(units, found, strict=True) if at is None}) if None in found else []
        if len(places) + len(fresh) > self.capacity and places:
            self._forget()
            places, fresh = self.places, list(set(units))
        if fresh:
            ids = [self.unit(u) for u in fresh]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            ends = self.ends[-1] + np.cumsum(sizes)
            if ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.ends[-1]], np.zeros(int(ends[-1]) + len(self.ids), np.uint32)])
            self.ids[self.ends[-1] : ends[-1]] = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
            places.update(zip(fresh, range(len(self.ends) - 1, len(self.ends) - 1 + len(fresh)), strict=True))
            self.ends = np.concatenate([self.ends, ends])
            found = list(map(places.__getitem__, units))
        return np.array(found, np.int64)

    def _units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word of the texts the places of its letters and of the signs after them; where each text's
        words end; and the texts that need encoding whole: their white space may not stand between two pieces, or
        they hold the character that marks words here."""
        unclear = pc.match_substring(texts, BARE).to_numpy(zero_copy_only=False)
        if self.spaced:
            texts = pc.binary_join_element_wise(pa.scalar(BARE), pc.replace_substring(texts, "\n", f" {BREAK} {BARE}"), pa.scalar(""))
        lists = pc.split_pattern(texts, " ")
        ends = lists.offsets.to_numpy()[1:].astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cores = [w.rstrip(_SIGNS) for w in words]
        signs = [BARE + w[len(c) :] if len(c) < len(w) else BARE for w, c in zip(words, cores, strict=True)]
        # Letters are apart from the signs after them; what else stands before signs is one unit with them. Some
        # letters have small forms that end in another kind of character, which joins the signs.
        for i in [i for i, s in enumerate(signs) if len(s) > 1 and not cores[i].removeprefix(BARE).lower().isalpha()]:
            cores[i], signs[i] = words[i], BARE
        if not self.spaced:
            cores = [c.lower() if c.isascii() and c.isalpha() else c for c in cores]
        kinds: dict[str, int] = {}
        kind = np.array([kinds.setdefault(s, len(kinds)) for s in signs], np.int64)
        found = self._look_up(cores + list(kinds))
        places = np.stack([found[: len(cores)], found[len(cores) :][kind]], axis=1)[codes] if words else np.zeros((0, 2), np.int64)
        if not self.spaced:
            return places, ends, np.flatnonzero(unclear)
        bare = [w.removeprefix(BARE) for w in words]
        doubtful = np.fromiter((w != BREAK and (b.strip() != b or not b) for w, b in zip(words, bare, strict=True)), bool, len(words))
        if doubtful.any():
            unclear = unclear | (np.diff(np.concatenate([[0], np.cumsum(doubtful[codes])])[ends], prepend=0) > 0)
        return places, ends, np.flatnonzero(unclear)

    def _whole(self, text: str) -> np.ndarray:
        """Ids of an irregular text, cut where a single space stands between words if it is long."""
        if len(text) <= LONG_TEXT:
            return np.array(self._plain(text), np.uint32)
        parts, start = [], 0
        while start < len(text):
            border = BORDER.search(text, start + LONG_TEXT) if start + LONG_TEXT < len(text) else None
            stop = border.start() if border else len(text)
            parts.append(np.array(self._plain(text[start:stop]), np.uint32))
            start = stop
        return np.concatenate(parts)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        if not self.by_word:
            return np.array([len(self._plain(t)) for t in texts.to_pylist()], np.int64)
        places, ends, unclear = self._units(texts)
        total = np.concatenate([[0], np.cumsum(np.diff(self.ends)[places].sum(axis=1))])
        counts = np.diff(total[ends], prepend=0)
        for i in unclear.tolist():
            counts[i] = len(self._whole(texts[i].as_py()))
        return counts

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        if not self.by_word:
            return [np.array(self._plain(t), np.uint32) for t in texts.to_pylist()]
        places, ends, unclear = self._units(texts)
        places = places.ravel()
        sizes = np.diff(self.ends)[places]
        stops = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.ends[places] - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)]
        cuts = np.concatenate([[0], stops])[2 * ends].tolist()
        out = [ids[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True)] if cuts else []
        for i in unclear.tolist():
            out[i] = self._whole(texts[i].as_py())
        return out


@lru_cache(maxsize=2)
def encoder(content: str) -> WordEncoder:
    """The encoder of this worker process; successive tasks share what it remembers."""
    return WordEncoder(content)
