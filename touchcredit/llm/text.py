"""Word hashing over whole batches of texts with numpy.

A batch is joined into one byte buffer. Runs of bytes of one class (words, or words and
punctuation apart) are found and hashed with array operations, so the cost per word stays
far below that of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

WHITESPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_FACTORS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)

#: Byte classes: 0 ends a word, other values make runs of their own.
WORDS = np.ones(256, dtype=np.uint8)
WORDS[list(WHITESPACE)] = 0
WORDS_AND_PUNCTUATION = WORDS.copy()
WORDS_AND_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2


class Runs(NamedTuple):
    """Hashes of the runs of several texts; text i owns hashes[starts[i]:starts[i + 1]]."""

    hashes: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut texts into lists of about a megabyte, each with the index of its first text."""
    first, size, out = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if out and size + len(data) > CHUNK_BYTES:
            yield first, out
            first, size, out = i, 0, []
        out.append(data)
        size += len(data)
    if out:
        yield first, out


_powers = (np.empty(0, np.uint64), np.empty(0, np.uint64))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept for reuse up to a few MB."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers
    made = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps, dtype=np.uint64))
    if n <= 8 * CHUNK_BYTES:
        _powers = tuple(made)
    return tuple(made)


def hash_runs(texts: list[bytes], classes: np.ndarray = WORDS) -> Runs:
    """Hash every run of equal non-zero byte class in each text, in order."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    kinds = classes[data]
    change = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    begins = np.concatenate(([0], change)) if len(data) else change
    ends = np.append(change, len(data))
    word = kinds[begins] != 0
    begins, ends = begins[word], ends[word]
    power, inverse = _base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * inverse[begins])
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Runs(hashes, np.searchsorted(begins, offsets))


def hash_shingles(texts: list[bytes], size: int) -> Runs:
    """Hash every run of ``size`` consecutive words; fewer words make one shingle of them all."""
    words = hash_runs(texts)
    n = len(words.hashes)
    counts = np.diff(words.starts)
    rolling = np.full(max(0, n - size + 1), size, dtype=np.uint64)
    for k in range(size):
        factor = np.uint64(_WORD_FACTORS[k % 4] + 2 * (k // 4))
        rolling = mix(rolling * factor + words.hashes[k : n - size + 1 + k]) if len(rolling) else rolling
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate(([0], np.cumsum(per_text)))
    owner = np.repeat(np.arange(len(texts)), per_text)
    source = words.starts[owner] + np.arange(len(owner)) - starts[owner]
    short = counts[owner] < size
    out = np.empty(len(owner), dtype=np.uint64)
    out[~short] = rolling[source[~short]]
    for i in np.flatnonzero(short):
        value = np.array([counts[owner[i]]], dtype=np.uint64)
        for h in words.hashes[words.starts[owner[i]] : words.starts[owner[i] + 1]]:
            value = mix(value * np.uint64(_WORD_FACTORS[0]) + h)
        out[i] = value[0]
    return Runs(out, starts)


def distinct(runs: Runs) -> Runs:
    """The sorted distinct hashes of each text."""
    sets = [np.unique(runs.hashes[a:b]) for a, b in zip(runs.starts, runs.starts[1:])]
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return Runs(np.concatenate(sets) if sets else runs.hashes[:0], starts)
