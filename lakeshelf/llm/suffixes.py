"""Sampled suffixes of byte strings: which ones are sorted, and what they stand for.

A window of ``length`` bytes is represented by the *anchor* inside it: the
position whose following ``GRAM`` bytes hash lowest.  Equal windows hold equal
bytes, so they choose the same anchor, and sorting anchors alone brings all
occurrences of a repeated window together.  Neighbouring windows mostly share
an anchor; such a *run* of windows is one suffix tuple.  About one position in
ninety becomes a tuple, and everything else is induced from those.

All work here is vectorised over one block of concatenated texts and needs
memory for a block only, however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GRAM = 16
BLOCK = 1 << 18
_POSITION_BITS = np.uint64(20)
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 2 * BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * BLOCK + 1)
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of polynomial hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any stretch of ``data`` follows."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _UP[:len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * _DOWN[start])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over every ``width`` neighbouring values, by doubling."""
    span, out = 1, values
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def suffix_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows that share an anchor, for texts lying one after another.

    ``bounds`` holds where each text starts and, last, where the data ends.
    Yields arrays (text, first, last, anchor, gram, content, before, after): the
    text's number, the first and last window start and the anchor within the text,
    the hash of the anchor's gram, the hash of all bytes that the run's windows
    cover, and the hashes of the gram with half a window before it, and after it.  Every window
    holds one of these halves whole; 0 stands for a half that no window of the
    run holds.
    """
    width = length - GRAM + 1
    half = (length - GRAM) // 2
    for at in range(0, max(0, len(data) - length + 1), BLOCK):
        block = data[at:at + BLOCK + length - 1]
        sums = prefix_hashes(block)
        n = len(block) - GRAM + 1
        gram = mixed((sums[GRAM:] - sums[:-GRAM]) * _DOWN[:n])
        ranked = ((gram >> _POSITION_BITS) << _POSITION_BITS) | np.arange(n, dtype=np.uint64)
        anchor = (sliding_min(ranked, width) & np.uint64((1 << 20) - 1)).astype(np.int64)
        starts = np.arange(at, at + len(anchor))
        text = np.searchsorted(bounds, starts, side="right") - 1 if len(bounds) > 2 else np.zeros(len(anchor), np.int64)
        inside = starts + length <= bounds[text + 1]
        new = np.empty(len(anchor), dtype=bool)
        new[:1] = True
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(anchor)) - 1
        first, last = first[inside[first]], last[inside[first]]
        if len(first):
            own, pos = text[first], anchor[first]
            base = at - bounds[own]
            held = pos - first >= half, pos - last <= length - GRAM - half
            halves = [np.where(here, stretch_hashes(sums, np.where(here, pos - left, 0), np.where(here, pos + GRAM + right, 0))
                               ^ np.uint64(side), np.uint64(0))
                      for side, here, left, right in ((1, held[0], half, 0), (2, held[1], 0, half))]
            yield own, first + base, last + base, pos + base, gram[pos], stretch_hashes(sums, first, last + length), *halves


def divided_runs(data: np.ndarray, bounds: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray,
                 length: int, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Divide runs into shorter ones of up to ``width`` windows.

    Row i of ``data`` holds the bytes under run i; ``first``, ``last`` and
    ``anchor`` are places in the run's text.  Runs are cut at multiples of
    ``width``, counted from the anchor, so that equal windows of any two runs end
    up in parts that correspond.  Yields arrays (run, first, last, core, content):
    the hash of the bytes that all windows of a whole part share, and that of
    all bytes under the part.
    """
    row = 0
    while row < len(first):
        until = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK, side="right")) - 1)
        sums = prefix_hashes(data[bounds[row]:bounds[until]])
        here = slice(row, until)
        low, high = (anchor[here] - last[here]) // width, (anchor[here] - first[here]) // width
        counts = high - low + 1
        run = np.repeat(np.arange(row, until), counts)
        part = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        nearest, farthest = anchor[run] - part * width, anchor[run] - part * width - width + 1
        begin, end = np.maximum(farthest, first[run]), np.minimum(nearest, last[run])
        shift = bounds[run] - bounds[row] - first[run]
        yield (run, begin, end, stretch_hashes(sums, nearest + shift, farthest + length + shift),
               stretch_hashes(sums, begin + shift, end + length + shift))
        row = until


def merged_spans(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join touching or overlapping spans of a text; input is in text and start order."""
    if not len(text):
        return text, start, end
    new = np.empty(len(text), dtype=bool)
    new[0] = True
    new[1:] = (text[1:] != text[:-1]) | (start[1:] > end[:-1])
    at = np.flatnonzero(new)
    return text[at], start[at], np.maximum.reduceat(end, at)
