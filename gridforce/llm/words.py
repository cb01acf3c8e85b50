"""Words, shingles and fingerprints of whole texts, computed for many texts at once with numpy.

Texts are handled as UTF-8 bytes. Spark hands them over as Arrow batches; `pieces` cuts a batch into
runs of whole texts of about a megabyte, so memory doesn't depend on how many rows a batch holds.
A text longer than that forms a piece of its own. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_rng.integers(1 << 60, 1 << 63)) | 1
_PLACE = [(int(x) | 1) for x in _rng.integers(1 << 60, 1 << 63, 16)]
_LENGTH_SALT = _rng.integers(1, 1 << 63, 16, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_power_tables: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the fingerprint base and of its inverse, modulo 2**64."""
    if len(_power_tables.get("up", ())) < n:
        size = max(n, PIECE_BYTES + 1)
        _power_tables["up"] = _powers(_BASE, size)
        _power_tables["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _power_tables["up"][:n], _power_tables["down"][:n]


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums s and factors f, so that (s[b] - s[a]) * f[a] is a fingerprint of data[a:b] wherever it stands."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:-1], out=total[1:])
    return total, down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(separators: bytes | range | list[int]) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(separators)] = True
    return out


#: Bytes between words. Plain words end at ASCII white space only.
WHITE_SPACE = _table([0x20, *range(0x09, 0x0E)])
#: Words of letters and digits: every other ASCII byte separates, after lower-casing.
NOT_ALPHANUMERIC = _table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Piece:
    """Whole texts laid end to end: text k of the piece is data[offsets[k]:offsets[k + 1]]."""

    def __init__(self, first_row: int, data: np.ndarray, offsets: np.ndarray):
        self.first_row, self.data, self.offsets = first_row, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut an Arrow column of strings or binaries into pieces of whole texts."""
    if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type):
        texts = texts.fill_null("")
    else:
        texts = texts.fill_null(b"")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        own = offsets[first : last + 1]
        yield Piece(first, data[own[0] : own[-1]], own - own[0])
        first = last


class Words:
    """The lower-cased words of a piece: byte spans, 64-bit hashes, and bounds[k]:bounds[k + 1] as those of text k.

    `cut` says, from the lower-cased bytes, where further words begin.
    """

    def __init__(self, piece: Piece, separators: np.ndarray = WHITE_SPACE, cut: Callable[[np.ndarray], np.ndarray] | None = None):
        data = LOWER[piece.data]
        n = len(data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~separators[data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[piece.offsets] = True
        if cut:
            edge[:-1] |= cut(data)
        self.data = data
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.bounds = np.searchsorted(self.starts, piece.offsets)
        total, down = byte_sums(data)
        self.hashes = mix((total[self.ends] - total[self.starts]) * down[self.starts])

    def __len__(self) -> int:
        return len(self.starts)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words; entry i starts at word i."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(n, _LENGTH_SALT[length % 16], dtype=np.uint64)
    for k in range(length):
        out += hashes[k : k + n] * np.uint64(_PLACE[k % 16] + 2 * (k // 16))
    return mix(out)


def shingle_sets(words: Words, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted: (values, bounds).

    A text with fewer words than `length` has its whole word sequence as only shingle; one without
    words has none.
    """
    runs = sequence_hashes(words.hashes, length)
    found, counts = [], [0]
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= length:
            own = np.sort(runs[a : b - length + 1])
            if len(own) > 1:
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            own = sequence_hashes(words.hashes[a:b], b - a)
        else:
            own = runs[:0]
        found.append(own)
        counts.append(len(own))
    return np.concatenate(found) if found else runs[:0], np.cumsum(counts)
