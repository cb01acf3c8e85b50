"""Token ids of whole texts, with each distinct word given to the tokenizer only once a worker.

For tokenizers that split texts into words before they merge bytes, drop white space and lower-case:
their ids of a text are the ids of its words in turn.
"""

from __future__ import annotations

import json
import re

import numpy as np
from tokenizers import Tokenizer

from gridforce.llm.words import LOWER, Piece, Words

#: Words that a worker remembers before it starts anew.
REMEMBERED = 2_000_000

_LETTER, _DIGIT, _SIGN, _OTHER = 1, 2, 3, 0
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[0x21:0x7F] = _SIGN
_KIND[ord("'")] = _OTHER  # it belongs to contractions
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[ord("a") : ord("z") + 1] = _LETTER


def _kinds(data: np.ndarray) -> np.ndarray:
    """Kind of every byte; the accented letters from U+00C0 to U+00FF are letters, other non-ASCII isn't known."""
    kind = _KIND[data]
    lead = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kind[lead] = kind[lead + 1] = _LETTER
    return kind


def _cut(data: np.ndarray) -> np.ndarray:
    """Where a letter, digit or sign follows one of another of these kinds: every word ends there."""
    kind = _kinds(data)
    out = np.zeros(len(data), dtype=bool)
    out[1:] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    return out


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all ranges in turn."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Encodes pieces of texts with a tokenizer given as its JSON definition."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.final[[n for word, n in vocabulary.items() if word.endswith(suffix)]] = True
        special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)).encode()) if special else None
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.used = np.zeros(1 << 20, dtype=np.int32), 0
        self.starts, self.lengths = np.zeros(1 << 16, dtype=np.int64), np.zeros(1 << 16, dtype=np.int64)

    def _learn(self, hashes: list[int], words: list[str], plain: np.ndarray) -> None:
        lengths, ids = np.zeros(len(words), dtype=np.int64), [None, None]
        single = np.flatnonzero(plain)
        if len(single):
            ids[0] = np.array(self.tokenizer.encode(" ".join(words[k] for k in single), add_special_tokens=False).ids, dtype=np.int32)
            ends = np.flatnonzero(self.final[ids[0]]) + 1
            lengths[single] = np.diff(ends, prepend=0)
        rest = np.flatnonzero(~plain)
        coded = [x.ids for x in self.tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False)]
        lengths[rest] = [len(x) for x in coded]
        ids[1] = np.array([n for x in coded for n in x], dtype=np.int32)
        order = np.concatenate([single, rest])
        n, m = len(self.known), int(lengths.sum())
        while self.used + m > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(words) > len(self.starts):
            self.starts, self.lengths = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.lengths))
        self.ids[self.used : self.used + m] = np.concatenate([x for x in ids if x is not None])
        self.lengths[n : n + len(words)] = lengths[order]
        self.starts[n : n + len(words)] = self.used + np.cumsum(lengths[order]) - lengths[order]
        self.used += m
        self.known.update(zip((hashes[k] for k in order), range(n, n + len(words)), strict=True))

    def encode(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of the piece in turn, and how many each text has."""
        raw = piece.data.tobytes()
        if self.special and self.special.search(raw):
            texts = [raw[a:b].decode() for a, b in zip(piece.offsets[:-1], piece.offsets[1:], strict=True)]
            coded = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([n for x in coded for n in x], dtype=np.int32), np.array([len(x) for x in coded], dtype=np.int64)
        if len(self.known) > REMEMBERED:
            self.forget()
        words = Words(piece, cut=_cut)
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        listed = hashes.tolist()
        at = np.array([self.known.get(h, -1) for h in listed], dtype=np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            lower = LOWER[piece.data].tobytes()
            a, b = words.starts[first[new]], words.ends[first[new]]
            letters = np.concatenate(([0], np.cumsum(_kinds(words.data) == _LETTER)))
            self._learn([listed[k] for k in new], [lower[i:j].decode() for i, j in zip(a.tolist(), b.tolist(), strict=True)],
                        letters[b] - letters[a] == b - a)
            at[new] = [self.known[listed[k]] for k in new]
        at = at[which]
        lengths = self.lengths[at]
        total = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[spread(self.starts[at], lengths)], np.diff(total[words.bounds])


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The worker's own encoder for this definition."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


