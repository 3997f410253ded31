"""64-bit hashes of the words of many texts at once, computed with NumPy over their UTF-8 bytes.

A word is a run of bytes that are not separators. Its hash is a polynomial in the
bytes, so the hash of every word, and of any leading part of a word, comes from one
pass of array arithmetic instead of a Python step per word. A-Z count as a-z.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 21
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for every position of a block of `size` bytes."""

    def powers(base: int) -> np.ndarray:
        steps = np.full(size + 1, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


@lru_cache(maxsize=8)
def _codes(separators: bytes) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offset at which each begins, with the end last. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def _blocks(data: np.ndarray, codes: np.ndarray, block: int) -> Iterator[tuple[int, int]]:
    """Ranges of about `block` bytes that cut no word, however long it is."""
    at = 0
    while at < len(data):
        size, end = block, len(data)
        while at + size < len(data):
            gaps = np.flatnonzero(codes[data[at : at + size]] == 0)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            size *= 2
        yield at, end
        at = end


def hash_words(
    data: np.ndarray, offsets: np.ndarray, separators: bytes, prefixes: tuple[int, ...] = (), block: int = BLOCK
) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Hashes of all words, the index of each text's first word (with the end last), and hashes of leading parts.

    `prefixes` names lengths in bytes; a word shorter than a length gets 0 there.
    Some `block` bytes are hashed at once, a power of two: fewer take less memory and a little more time.
    """
    codes = _codes(separators)
    hashes, places, parts = [], [], {k: [] for k in prefixes}
    for at, end in _blocks(data, codes, block):
        power, inverse = _powers(block << max(0, (end - at - 1).bit_length() - block.bit_length() + 1))
        values = codes[data[at:end]]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        firsts = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        begins[firsts] = inside[firsts]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        values *= power[: end - at]
        hashes.append(mix(np.add.reduceat(values, starts) * inverse[starts]))
        places.append(starts + at)
        if prefixes:
            lengths = np.add.reduceat(inside, starts, dtype=np.int64)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
            for k in prefixes:
                stops = np.minimum(starts + k, end - at)
                part = mix((sums[stops] - sums[starts]) * inverse[starts] + np.uint64(k))
                parts[k].append(np.where(lengths >= k, part, np.uint64(0)))

    def joined(found: list[np.ndarray], kind: type) -> np.ndarray:
        return np.concatenate(found) if found else np.empty(0, kind)

    first_words = np.searchsorted(joined(places, np.int64), offsets)
    return joined(hashes, np.uint64), first_words, {k: joined(v, np.uint64) for k, v in parts.items()}


def hash_runs(words: np.ndarray, first_words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `length` consecutive words within a text, and the index of each text's first run.

    A text of fewer words, but not none, is one run.
    """
    counts = np.diff(first_words)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first_runs = np.concatenate([[0], np.cumsum(runs)])
    starts = np.repeat(first_words[:-1] - first_runs[:-1], runs) + np.arange(first_runs[-1])
    ends = np.repeat(first_words[1:], runs)
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        at = starts + k
        there = at < ends
        out = np.where(there, mix(out + words[np.minimum(at, max(len(words) - 1, 0))]), out) if len(words) else out
    return out, first_runs


def slices(offsets: np.ndarray, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about `size` bytes together, at least one text each."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)
