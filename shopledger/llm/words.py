"""Words of many texts at once, as NumPy arrays.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; the letters A-Z count as a-z. Texts are joined
into one byte array, so the cost per text is small however short it is. Every
word gets a 64-bit name: equal words have equal names in every task, and two
different words share a name with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    have = _powers.get("up")
    if have is None or len(have) <= n:
        size = 1 << max(n + 1, CHUNK_BYTES).bit_length()
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            out = np.full(size, base, dtype=np.uint64)
            out[0] = 1
            _powers[key] = np.multiply.accumulate(out)
    return _powers["up"], _powers["down"]


def byte_names(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def prefix_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(total, down): bytes i to j hash to ``(total[j] - total[i]) * down[i]``, wherever they stand."""
    up, down = _power_table(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return total, down


@dataclass
class Words:
    """Words of a run of texts. ``first``..``first + count`` are the texts' places
    in the caller's list; ``text`` holds, for each word, its text's place. ``raw`` holds
    the texts' bytes, one blank after each; text i begins at ``begins[i]``."""

    first: int
    count: int
    raw: np.ndarray
    begins: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    name: np.ndarray

    def offsets(self) -> np.ndarray:
        """Where each text's words begin: words ``o[i]:o[i + 1]`` are of text i of the run."""
        return np.searchsorted(self.text, np.arange(self.first, self.first + self.count + 1))

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(name, text) of every run of n words within one text."""
        if len(self.name) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        h = sequence_names(self.name, n)
        inside = self.text[: len(h)] == self.text[n - 1 :]
        return h[inside], self.text[: len(h)][inside]


def sequence_names(names: np.ndarray, n: int) -> np.ndarray:
    """One name for each run of n names, in order."""
    size = len(names) - n + 1
    h = names[:size]
    for k in range(1, n):
        h = mix(h * np.uint64(3) + np.uint64(k)) + names[k : k + size]
    return mix(h)


def split_words(texts: list, chunk: int = CHUNK_BYTES, separator: np.ndarray = _SEPARATOR) -> Iterator[Words]:
    """Words of all texts (missing texts count as empty), in runs of about
    ``chunk`` bytes; a longer text forms a run of its own. ``separator`` says for each
    byte whether it parts words; a blank must."""
    first, held, size = 0, [], 0
    for i, t in enumerate(texts):
        raw = t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b""
        if held and size + len(raw) > chunk:
            yield _words(held, first, separator)
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield _words(held, first, separator)


def _words(raws: list[bytes], first: int, separator: np.ndarray) -> Words:
    raw = np.frombuffer(b" ".join([*raws, b""]), dtype=np.uint8)
    data = LOWER[raw]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separator[data]
    turns = np.diff(inside)
    start, end = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    total, down = prefix_hash(data)
    name = mix((total[end] - total[start]) * down[start])
    begins = np.cumsum([0] + [len(r) + 1 for r in raws])
    text = np.searchsorted(begins, start, side="right") - 1 + first
    return Words(first, len(raws), raw, begins, start, end, text, name)
