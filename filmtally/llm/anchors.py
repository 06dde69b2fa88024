"""Cuts texts into overlapping strings by their content alone.

Of the 16-byte grams in each 50-byte window, the one with the smallest hash is
the window's anchor. Equal windows have equal anchors wherever they stand, so
windows that occur in several documents meet when strings are grouped by
anchor. Neighbouring windows mostly share one anchor and are cut out as one
string, about 68 bytes long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GRAM = 16
#: Positions within one stretch of bytes take this many bits beside the hash.
POSITION_BITS = 22
#: Bytes of documents that are cut together.
STRETCH = 1 << 19


def stretches(texts: list[bytes], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joins short texts and splits very long ones: bytes, and for each part
    in them its text's number, its start in the text and its end in the bytes.
    Parts of one text overlap by all but one byte of a window."""
    longest = (1 << POSITION_BITS) - STRETCH
    parts, numbers, starts, size = [], [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, max(1, len(text) - window + 1), longest - window + 1):
            part = text[start:start + longest]
            parts.append(part)
            numbers.append(number)
            starts.append(start)
            size += len(part)
            if size >= STRETCH:
                yield _joined(parts, numbers, starts)
                parts, numbers, starts, size = [], [], [], 0
    if parts:
        yield _joined(parts, numbers, starts)


def _joined(parts, numbers, starts):
    return (np.frombuffer(b"".join(parts), np.uint8), np.array(numbers), np.array(starts),
            np.cumsum([len(p) for p in parts]))


def cut(data: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, part number, first and last window start of each string cut
    from joined parts that end at ``ends``."""
    none = np.zeros(0, np.int64)
    if len(data) < window:
        return none.astype(np.uint64), none, none, none
    gram = data.astype(np.uint64)
    for width in (1, 2, 4):  # the number formed by the next 2, 4 and 8 bytes
        gram = gram[:-width] << np.uint64(8 * width) | gram[width:]
    mixed = gram[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (gram[8:] + np.uint64(0x7F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    place = np.uint64(POSITION_BITS)
    least = (mixed >> place << place) | np.arange(len(mixed), dtype=np.uint64)
    width, grams = 1, window - GRAM + 1
    while 2 * width <= grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < grams:
        least = np.minimum(least[:len(least) - (grams - width)], least[grams - width:])
    # A string starts where the anchor changes and with each part, and ends before windows that leave a part.
    begins = np.concatenate(([0], ends[:-1]))
    change = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    first = np.union1d(change, begins[begins < len(least)])
    part = np.searchsorted(ends, first, side="right")
    last = np.minimum(np.concatenate((first[1:], [len(least)])) - 1, ends[part] - window)
    whole = last >= first
    anchor = mixed[(least[first[whole]] & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)]
    return anchor, part[whole], first[whole], last[whole]
