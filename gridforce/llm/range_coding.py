"""Static range asymmetric numeral system (rANS) over token ids, with numpy lanes.

A block's ids are dealt to interleaved lanes in turn. All lanes share one frequency table and one
stream of 32-bit words, so that one vector step codes an id for each lane. The final states start the
decoder, which makes every block decodable by itself.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
LANES = 1024
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


class Frequencies:
    """Frequencies that add up to 2**SCALE_BITS, at least 1 for every symbol that occurs."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols, self.frequencies = symbols.astype(np.uint32), frequencies.astype(np.uint32)
        self.f = self.frequencies.astype(np.uint64)
        self.before = np.cumsum(self.f) - self.f

    @classmethod
    def counted(cls, counts: np.ndarray) -> Frequencies:
        """From the count of every id; at most 2**(SCALE_BITS - 1) ids may occur."""
        symbols = np.flatnonzero(counts)
        n, total = counts[symbols].astype(np.float64), 1 << SCALE_BITS
        if not len(symbols):
            return cls(symbols, symbols)
        scaled = 1 + np.floor(n / n.sum() * (total - len(symbols))).astype(np.int64)
        scaled[n.argmax()] += total - scaled.sum()
        return cls(symbols, scaled)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final states of the lanes and the stream of words."""
        rank = np.searchsorted(self.symbols, ids)
        f, before = self.f[rank], self.before[rank]
        state, out = np.full(LANES, _LOW), []
        for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            own, base = f[at : at + LANES], before[at : at + LANES]
            x = state[: len(own)]
            full = x >= own << np.uint64(63 - SCALE_BITS)
            out.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _WORD, x)
            q = x // own
            state[: len(own)] = (q << _SCALE) + (x - q * own) + base
        return state, np.concatenate(out[::-1]) if out else np.zeros(0, np.uint32)

    def decode(self, state: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """The n ids that `encode` was given."""
        owner = np.repeat(np.arange(len(self.f)), self.frequencies)
        state, words, used = state.copy(), words.astype(np.uint64), 0
        ranks = np.zeros(n, dtype=np.int64)
        for at in range(0, n, LANES):
            x = state[: min(LANES, n - at)]
            slot = x & np.uint64((1 << SCALE_BITS) - 1)
            own = owner[slot]
            ranks[at : at + LANES] = own
            x = self.f[own] * (x >> _SCALE) + slot - self.before[own]
            empty = np.flatnonzero(x < _LOW)
            x[empty] = (x[empty] << _WORD) | words[used : used + len(empty)]
            used += len(empty)
            state[: len(x)] = x
        return self.symbols[ranks]
