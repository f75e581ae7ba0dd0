"""64-bit hashes of the words of many texts at once, computed over Arrow's text buffer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, unless one text is longer.
SLICE = 1 << 22
STEP = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 3

# Letters, digits and all non-ASCII characters make up words; A-Z count as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[0] = 1
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 1 << 64))
        more = min(done, n - done)
        out[done:done + more] = out[:more] * step
        done += more
    return out


_POWER = {"up": _powers(BASE, STEP + 1), "down": _powers(pow(BASE, -1, 1 << 64), STEP + 1)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``h`` over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in runs of about ``SLICE`` bytes, each with its first row."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        upto = max(int(np.searchsorted(offsets, offsets[at] + SLICE, "right")) - 1, at + 1)
        yield at, texts.slice(at, upto - at)
        at = upto


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text.

    Words are runs of letters, digits and non-ASCII characters, in lower case for
    A-Z.  A word's hash depends on its bytes alone.  Null counts as empty.
    """
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    ends_at = offsets - offsets[0]
    inside = _IN_WORD[data]
    new = np.ones(len(data) + 1, bool)  # where a word cannot go on: after a separator or in the next text
    new[1:] = ~inside
    new[ends_at] = True
    starts = np.flatnonzero(inside & new[:-1])
    last = np.r_[~inside[1:], True] if len(data) else np.zeros(0, bool)
    last[ends_at[(ends_at > 0)] - 1] = True
    stops = np.flatnonzero(inside & last) + 1
    counts = np.searchsorted(starts, ends_at[1:]) - np.searchsorted(starts, ends_at[:-1])
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(int(np.searchsorted(stops, starts[at] + STEP, "right")), at + 1)
        base = starts[at]
        part = _VALUE[data[base:stops[upto - 1]]]
        if len(part) > STEP:  # one word longer than a step
            up, down = _powers(BASE, len(part)), _POWER["down"]
        else:
            up, down = _POWER["up"][:len(part)], _POWER["down"]
        total = np.empty(len(part) + 1, np.uint64)
        total[0] = 0
        np.cumsum(part * up, out=total[1:])
        a, b = starts[at:upto] - base, stops[at:upto] - base
        hashes[at:upto] = (total[b] - total[a]) * down[a]
        at = upto
    return mix(hashes), counts


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each position on; the last ``k - 1`` positions have none."""
    if len(words) < k:
        return np.empty(0, np.uint64)
    out = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        out = out * np.uint64(BASE) + words[i:len(words) - k + 1 + i]
    return mix(out)
